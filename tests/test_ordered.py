import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id, zeroifnull

from tests.builders import create_large_data_session
from tests.compare import get_physical_plan, collect_sorted_rows
from topicyard.operators.joins import materialize_lookup, build_report_grid
from topicyard.operators.ordered import (
    MIN_SLICE_ROWS_SETTING,
    SlicedOrdering,
    add_row_numbers,
    running,
    running_max,
    running_min,
    running_sum,
)


def create_skewed_df(session, num_rows=3000):
    """Create a DataFrame split evenly among one hot key, a null key and many low-frequency keys."""
    return session.range(num_rows, numPartitions=4).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 500) END AS key",
        "timestamp_seconds(nullif(hash(id) % 50, 0)) AS ts",
        "xxhash64(id) AS position",
        "if(id % 7 = 0, NULL, hash(id, 1) % 1000) AS value",
    )


@pytest.mark.parametrize("session_name", ["spark", "strained"])
def test_running_aggregates_match_native_window_functions(request, session_name):
    df = create_skewed_df(request.getfixturevalue(session_name))
    window = Window.partitionBy("key").orderBy("ts", "position")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        zeroifnull(F.sum("value").over(window)),
        zeroifnull(F.sum("value").over(preceding_window)),
        F.max("value").over(preceding_window),
        F.min("value").over(window),
    )
    result_df = running(
        df,
        ["key"],
        ["ts", "position"],
        total=running_sum("value"),
        earlier=running_sum("value", before=True),
        highest=running_max("value", before=True),
        lowest=running_min("value"),
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)


def test_biased_sample_does_not_change_result(strained):
    df = create_skewed_df(strained)
    biased_df = df.filter("position > 0 AND key IS NOT NULL")
    numbered_df = SlicedOrdering(biased_df, ["key"], ["position"]).running(
        df, n=running_sum(lit(1))
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("position"))
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(
        df.select("*", row_number)
    )


@pytest.mark.parametrize(
    "position", ["id", "0L"], ids=["distinct rows", "identical rows"]
)
def test_hot_key_row_numbering_is_distributed_across_tasks(spark, position):
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, 500)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(40_000).selectExpr("'hot' AS key", f"{position} AS position")
    numbered_df = add_row_numbers(df, ["key"], ["position"], "n")
    assert collect_sorted_rows(numbered_df, "n") == [(n,) for n in range(1, 40_001)]
    by_task = numbered_df.select(spark_partition_id().alias("task"), "n").groupBy(
        "task"
    )
    assert (
        max(size for _, size, _ in by_task.agg(count("*"), F.max("n")).collect())
        < 12_000
    )


@pytest.mark.parametrize("kinds", [3, 10**9], ids=["repeated ties", "distinct ties"])
def test_ties_spanning_slices_preserve_tiebreaker_order_across_tasks(spark, kinds):
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, 500)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(40_000).selectExpr(
        "if(id % 10 = 0, string(id % 700), NULL) AS key",
        "if(id % 7 = 0, id % 2, NULL) AS position",
        f"repeat('é', 100) || nullif(pmod(hash(id), {kinds}), 0) AS name",
    )
    numbered_df = running(df, ["key"], ["position"], ["name"], n=running_sum(lit(1)))
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy("position", "name")
    )
    assert numbered_df.count() == 40_000
    assert df.select("*", row_number).exceptAll(numbered_df).count() == 0
    by_task = numbered_df.select(spark_partition_id().alias("task"), "n").groupBy(
        "task"
    )
    assert (
        max(size for _, size, _ in by_task.agg(count("*"), F.max("n")).collect())
        < 12_000
    )


def test_row_numbering_avoids_join_for_small_groups(spark):
    assert "Join" not in get_physical_plan(
        add_row_numbers(create_skewed_df(spark), ["key"], ["position"], "n")
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark, strained):
    def get_join_plan(session):
        return get_physical_plan(
            session.range(1000).join(materialize_lookup(session.range(10)), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(spark)
    assert "Broadcast" not in get_join_plan(strained)


def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(spark):
    session = create_large_data_session(spark)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    df = session.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    joined_df = df.join(materialize_lookup(session.range(90_000).toDF("key")), "key")
    by_task = joined_df.select(spark_partition_id().alias("task"), "id").groupBy("task")
    assert (
        max(size for _, size, _ in by_task.agg(count("*"), F.max("id")).collect())
        < 10_000
    )


def test_report_grid_contains_each_combination_once(spark):
    grid_df = build_report_grid(
        spark.range(7).toDF("row"), spark.range(100).toDF("column")
    )
    assert collect_sorted_rows(grid_df) == [
        (row, column) for row in range(7) for column in range(100)
    ]
