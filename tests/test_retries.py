"""Test that results are unchanged when Spark tasks fail mid-execution and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

from tests.compare import collect_sorted_rows
from topicyard import Route
from topicyard.operators.history import verdict_history
from topicyard.operators.reconcile import build_audit_sides
from topicyard.plans.audit import read_source_and_targets


@pytest.fixture
def flaky(tmp_path):
    """Yield a transform that fails a task's first attempt at the first offset ending in 7."""
    failure_marker = tmp_path / "a task died"

    @udf("boolean")
    def fail_on_first_attempt(offset):
        if offset % 10 == 7 and TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise OSError("made up for the test: the executor is lost")
        return True

    yield lambda df: df.filter(fail_on_first_attempt("msg_offset"))
    assert failure_marker.exists()


def test_sliced_verdict_history_is_unchanged_by_task_retries(
    spark, strained, awkward_dir, flaky
):
    expected_df = verdict_history(
        build_audit_sides(*read_source_and_targets(spark, awkward_dir), Route())
    )
    source_df, target_df = read_source_and_targets(strained, awkward_dir)
    retried_df = verdict_history(
        build_audit_sides(flaky(source_df), flaky(target_df), Route())
    )
    assert collect_sorted_rows(retried_df) == collect_sorted_rows(expected_df)
