"""Compare Spark and DuckDB results by column names, types and rows, ignoring row order."""

import io
import math
import uuid
from collections.abc import Callable
from contextlib import redirect_stdout, suppress

import duckdb
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tests.builders import ALL_TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as db:
        for table in ALL_TABLES:
            db.read_parquet(table.path(data_dir)).create_view(table.name)
        return db.sql(sql).to_arrow_table()


def assert_results_equal(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(map(_is_close, row, expected_row)), (
            row,
            expected_row,
        )
    assert len(actual_rows) == len(expected_rows)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, selecting only ``columns`` if given."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=_nulls_first)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and count the rows its tasks read from files and checkpoints."""
    return _sum_task_metric(spark, action, "inputRecords")


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and count the shuffle records its tasks write."""
    return _sum_task_metric(spark, action, "shuffleWriteRecords")


def _sum_task_metric(
    spark: SparkSession, action: Callable[[], object], metric: str
) -> int:
    sc = spark.sparkContext
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    n_rows = 0
    for stage_id in stage_ids:
        # In long sessions the status store evicts skipped stages first. They read no rows.
        with suppress(Py4JJavaError):
            n_rows += getattr(jvm_sc.statusStore().lastStageAttempt(stage_id), metric)()
    assert n_rows > 0
    return n_rows


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "instant" if getattr(field.type, "tz", None) else str(field.type))
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_nulls_first)


def _nulls_first(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
