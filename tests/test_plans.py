"""Compare each plan that has reference SQL against DuckDB on sample, edge-case and empty tables."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import topicyard.plans
from tests.builders import write_tables
from tests.compare import assert_results_equal, run_sql


def _plans_with_sql():
    for module_info in pkgutil.iter_modules(
        topicyard.plans.__path__, "topicyard.plans."
    ):
        module = importlib.import_module(module_info.name)
        for attr_name, sql in vars(module).items():
            if attr_name.endswith("_SQL"):
                plan_name = attr_name.removesuffix("_SQL").lower()
                yield pytest.param(getattr(module, plan_name), sql, id=plan_name)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("plan, sql", list(_plans_with_sql()))
def test_plan_matches_reference_sql(
    plan, sql, spark, strained, samples, awkward_dir, empty_dir
):
    def assert_matches_sql(session, data_dir):
        assert_results_equal(plan(session, data_dir), run_sql(sql, data_dir))

    # Run the cases concurrently, since most of their time is spent waiting on query planning.
    cases = [
        (spark, str(samples / "sf0.01")),
        (strained, awkward_dir),
        (spark, empty_dir),
    ]
    with ThreadPoolExecutor() as pool:
        for future in [pool.submit(assert_matches_sql, *case) for case in cases]:
            future.result()
