"""Derive status boards and unverified periods from the verdicts emitted by running verifiers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    max_by,
    min_by,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from topicyard.functions.keys import topic_name
from topicyard.functions.lines import format_verdict_line, verdict_time
from topicyard.functions.times import HOUR, floor_time
from topicyard.operators.joins import build_report_grid
from topicyard.operators.ordered import running, running_sum
from topicyard.workspace import materialize


def normalize_verdict_log(verdict_log: DataFrame, prefix: str) -> DataFrame:
    """Normalize the log to ``topic``, ``arrival_no``, ``verdict_ts`` and ``verified`` columns."""
    return verdict_log.select(
        topic_name(prefix, col("route_key")).alias("topic"),
        "arrival_no",
        timestamp_millis("verdict_ms").alias("verdict_ts"),
        "verified",
    )


def verdict_lines(verdicts: DataFrame) -> DataFrame:
    """Format each verdict's timestamp and report ``line``."""
    return verdicts.select(
        "arrival_no",
        "topic",
        verdict_time("verdict_ts").alias("verdict_time"),
        format_verdict_line("topic", col("verified"), "verdict_ts").alias("line"),
    )


def latest_status(verdicts: DataFrame) -> DataFrame:
    """Return the most recently received verdict for each topic.

    ``is_stale`` is true if a verdict with a later timestamp arrived before it.
    """
    last_verdict_ts = max_by("verdict_ts", "arrival_no")
    return verdicts.groupBy("topic").agg(
        F.max("arrival_no").alias("arrival_no"),
        last_verdict_ts.alias("verdict_ts"),
        max_by("verified", "arrival_no").alias("verified"),
        (F.max("verdict_ts") > last_verdict_ts).alias("is_stale"),
        count("*").alias("n_verdicts"),
    )


def find_unverified_periods(verdicts: DataFrame) -> DataFrame:
    """Find each topic's runs of consecutive failures, in arrival order, and their recovery times.

    Uses gaps-and-islands grouping: a run of failures and the passing verdict that ends it have the
    same number of preceding passes.
    """
    passed = col("verified")
    with_period_id = running(
        verdicts,
        ["topic"],
        ["arrival_no"],
        spell=running_sum(passed.cast("int"), before=True),
    )
    return (
        with_period_id.groupBy("topic", "spell")
        .agg(
            F.min("arrival_no").alias("first_arrival_no"),
            min_by("verdict_ts", "arrival_no").alias("started_at"),
            count_if(~passed).alias("n_verdicts"),
            F.max(when(passed, col("verdict_ts"))).alias("recovered_at"),
        )
        .filter(col("n_verdicts") > 0)
        .withColumn(
            "duration_ms", unix_millis("recovered_at") - unix_millis("started_at")
        )
        .drop("spell")
    )


def build_hourly_status_board(verdicts: DataFrame) -> DataFrame:
    """Return each topic's status at the end of every UTC hour that has a verdict.

    Topics with no verdict in an hour are forward-filled. Verdicts are bucketed by event time rather
    than arrival time. Each window partition holds only one row per hour.
    """
    hourly_stats = materialize(
        verdicts.groupBy(
            "topic", floor_time("verdict_ts", HOUR).alias("hour_start")
        ).agg(
            F.max(struct("verdict_ts", "arrival_no", "verified")).alias("last"),
            count("*").alias("n_verdicts"),
            count_if(~col("verified")).alias("n_unverified"),
        )
    )
    grid = build_report_grid(
        hourly_stats.select("topic").distinct(),
        hourly_stats.select("hour_start").distinct(),
    )
    topic_window = Window.partitionBy("topic").orderBy("hour_start")
    return (
        grid.join(hourly_stats, ["topic", "hour_start"], "left")
        .withColumn("standing", F.max("last").over(topic_window))
        .filter(isnotnull("standing"))
        .select(
            "hour_start",
            "topic",
            "standing.verdict_ts",
            "standing.verified",
            "n_verdicts",
            "n_unverified",
        )
        .fillna(0, ["n_verdicts", "n_unverified"])
    )
