"""Throughput and backlog metrics from a delivery log (one row per read, with a nullable write time).

Point-in-time metrics use a sweep-line algorithm: rows are expanded into signed events, aggregated
by timestamp and accumulated with a sliced running total. This distributes a single large job
across the cluster and avoids range joins.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    max_by,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from topicyard.functions.counts import sum_or_zero, totals
from topicyard.functions.lines import format_throughput_line
from topicyard.functions.payloads import payload_size
from topicyard.functions.times import MINUTE, floor_time, to_micros, micros_between
from topicyard.operators.joins import materialize_lookup
from topicyard.operators.ordered import (
    SlicedOrdering,
    RunningAggregate,
    running,
    running_max,
    running_min,
    running_sum,
)
from topicyard.operators.sessions import (
    IDLE_GAP,
    preceding_spans_window,
    label_sessions,
    rates,
    bucket_weighted_writes,
    bucket_writes,
)
from topicyard.workspace import materialize


def meter(log: DataFrame, *keys: str) -> DataFrame:
    """Aggregate read and write counts, bytes written, first read and last write by ``keys``."""
    return log.groupBy(*keys).agg(
        count("*").alias("n_read"),
        F.min("read_ts").alias("first_read"),
        count("write_ts").alias("n_written"),
        F.max("write_ts").alias("last_write"),
        sum_or_zero(when(isnotnull("write_ts"), payload_size())).alias("total_bytes"),
    )


def mean_bytes() -> Column:
    return try_divide("total_bytes", "n_written").alias("mean_bytes")


def throughput_lines(count_col: str = "n_written") -> list[Column]:
    """Format ``bytes_line`` and ``records_line`` from a message count and both rate columns."""
    return [
        format_throughput_line(count_col, col(f"{unit}_per_s"), unit).alias(
            f"{unit}_line"
        )
        for unit in ("bytes", "records")
    ]


def meter_totals(log: DataFrame) -> DataFrame:
    """Return the :func:`meter` metrics at each ``grain``: ``worker``, ``job`` and ``all``."""
    worker_metrics = meter(log, "job", "worker")

    def aggregate_to_grain(grain: str, *keys: str) -> DataFrame:
        return worker_metrics.groupBy(*keys).agg(
            lit(grain).alias("grain"),
            *totals("n_read", "n_written", "total_bytes"),
            F.min("first_read").alias("first_read"),
            F.max("last_write").alias("last_write"),
        )

    # A rollup would omit the grand total row for an empty log.
    return (
        worker_metrics.select(lit("worker").alias("grain"), "*")
        .unionByName(aggregate_to_grain("job", "job"), allowMissingColumns=True)
        .unionByName(aggregate_to_grain("all"), allowMissingColumns=True)
        .select("*", mean_bytes())
    )


def job_meters(log: DataFrame) -> DataFrame:
    """Return totals, ``backlog`` and overall rates per job. Supports batch and streaming input."""
    return meter(log, "job").select(
        "job",
        "n_read",
        "n_written",
        (col("n_read") - col("n_written")).alias("backlog"),
        "first_read",
        "last_write",
        "total_bytes",
        *rates("first_read", "last_write"),
    )


def catch_up_points(log: DataFrame) -> DataFrame:
    """Return the times a job's backlog reaches zero, with the count written since the last one."""
    timeline, by_time = _build_timeline(log)
    cumulative = by_time.running(
        timeline, backlog=_running_backlog(), n_written=running_sum("writes")
    )
    points = cumulative.filter(_is_caught_up()).select("job", "at", "n_written")
    with_previous = by_time.running(
        points, earlier=running_max("n_written", before=True)
    )
    return with_previous.select(
        "job",
        col("at").alias("write_ts"),
        "n_written",
        (col("n_written") - zeroifnull("earlier")).alias("n_cleared"),
    )


def throughput_reports(log: DataFrame, gap: timedelta = IDLE_GAP) -> DataFrame:
    """Return session throughput at each catch-up point, measured from the session's earliest read.

    The backlog carries over an idle gap; the count, size and start time are reset.
    """
    timeline, by_time = _build_timeline(
        log,
        F.sum(when(col("is_write"), payload_size())).alias("bytes"),
        F.min(when(col("is_write"), col("read_ts"))).alias("oldest_read"),
    )
    timeline = materialize(timeline)
    writes = timeline.filter(col("writes") > 0)
    buckets = bucket_weighted_writes(
        writes, "at", "oldest_read", col("writes"), col("bytes"), gap
    )
    by_session = Window.partitionBy("job", "session")
    buckets = label_sessions(buckets, gap).select(
        "job",
        "cell",
        "session",
        zeroifnull(F.sum("n_written").over(preceding_spans_window())).alias(
            "writes_before"
        ),
        zeroifnull(F.sum("total_bytes").over(preceding_spans_window())).alias(
            "bytes_before"
        ),
    )
    buckets = buckets.withColumns(
        {
            name: F.min(name).over(by_session)
            for name in ("writes_before", "bytes_before")
        }
    )

    sessionized = timeline.withColumn("cell", floor_time("at", gap)).join(
        materialize_lookup(buckets), ["job", "cell"], "left"
    )
    # The running max of this struct gives the current session and its earliest read.
    session_start = struct(
        "session", (-unix_micros("oldest_read")).alias("negated_read")
    )
    cumulative = by_time.running(
        sessionized,
        backlog=_running_backlog(),
        all_writes=running_sum("writes"),
        all_bytes=running_sum("bytes"),
        start=running_max(when(col("writes") > 0, session_start)),
    )
    points = cumulative.filter(_is_caught_up()).select(
        "job",
        col("at").alias("write_ts"),
        timestamp_micros(-col("start.negated_read")).alias("started_at"),
        (col("all_writes") - col("writes_before")).alias("n_written"),
        (col("all_bytes") - col("bytes_before")).alias("total_bytes"),
    )
    return points.select("*", mean_bytes(), *rates("started_at", "write_ts")).drop(
        "total_bytes"
    )


def backlog_by_minute(log: DataFrame) -> DataFrame:
    """Return reads, writes, and peak and closing backlog per job and active UTC minute."""
    timeline, by_time = _build_timeline(log)
    return (
        by_time.running(timeline, backlog=_running_backlog())
        .groupBy("job", floor_time("at", MINUTE).alias("minute_start"))
        .agg(
            sum_or_zero("reads").alias("n_read"),
            sum_or_zero("writes").alias("n_written"),
            F.max("backlog").alias("peak_backlog"),
            max_by("backlog", "at").alias("end_backlog"),
        )
    )


def peak_throughput(log: DataFrame, duration: timedelta = IDLE_GAP) -> DataFrame:
    """Return each job's sliding window with the most writes, choosing the earliest on ties.

    Windows are not clock-aligned. A write enters at its timestamp and exits ``duration`` later.
    """
    sign = col("sign")
    events = (
        log.filter(isnotnull("write_ts"))
        .select("job", "write_ts", payload_size().alias("size"))
        .withColumn("sign", explode(lit([1, -1])))
        .withColumn(
            "at",
            unix_micros("write_ts") + when(sign < 0, to_micros(duration)).otherwise(0),
        )
    )
    timeline = events.groupBy("job", "at").agg(
        F.sum(sign).alias("writes"), F.sum(sign * col("size")).alias("bytes")
    )
    windows = SlicedOrdering(events, ["job"], ["at"]).running(
        timeline, n_written=running_sum("writes"), total_bytes=running_sum("bytes")
    )
    # The earliest peak can only occur at a timestamp where the window's count increased.
    sort_key = struct("n_written", (-col("at")).alias("negated_end"), "total_bytes")
    peaks = (
        windows.filter(col("writes") > 0)
        .groupBy("job")
        .agg(F.max(sort_key).alias("peak"))
    )
    return peaks.select(
        "job",
        timestamp_micros(-col("peak.negated_end")).alias("window_end"),
        "peak.n_written",
        "peak.total_bytes",
        (col("peak.n_written") / duration.total_seconds()).alias("records_per_s"),
        (col("peak.total_bytes") / duration.total_seconds()).alias("bytes_per_s"),
    )


def write_stalls(log: DataFrame, gap: timedelta = IDLE_GAP) -> DataFrame:
    """Return the idle gaps during which messages had been waiting for longer than ``gap``.

    The sweep runs in reverse time order. A slow message enters the waiting set at its write time
    and exits at its read time plus ``gap``. The most recently read messages exit first, so whenever
    the set is non-empty, the running minimum read time belongs to a message still in it.
    """
    gaps = (
        bucket_writes(log, gap)
        .select(
            "job",
            F.max("ended_at").over(preceding_spans_window()).alias("gap_start"),
            col("first_write").alias("gap_end"),
        )
        .filter(micros_between("gap_start", "gap_end") > to_micros(gap))
        .withColumns({"ago": -unix_micros("gap_end"), "is_gap": lit(1)})
    )
    sign = col("sign")
    enter_us = unix_micros("write_ts")
    exit_us = unix_micros("read_ts") + to_micros(gap)
    wait_events = (
        log.filter(enter_us > exit_us)
        .withColumn("sign", explode(lit([1, -1])))
        .groupBy("job", (-when(sign > 0, enter_us).otherwise(exit_us)).alias("ago"))
        .agg(
            lit(0).alias("is_gap"),
            F.sum(sign).alias("messages"),
            F.sum(sign * payload_size()).alias("bytes"),
            F.min("read_ts").alias("read_ts"),
        )
    )
    cumulative = running(
        materialize(gaps.unionByName(wait_events, allowMissingColumns=True)),
        ["job"],
        ["ago", "is_gap"],
        n_waiting=running_sum("messages"),
        waiting_bytes=running_sum("bytes"),
        oldest_read=running_min("read_ts"),
    )
    return cumulative.filter((col("is_gap") == 1) & (col("n_waiting") > 0)).select(
        "job", "gap_start", "gap_end", "n_waiting", "waiting_bytes", "oldest_read"
    )


def _build_timeline(
    log: DataFrame, *extra_aggs: Column
) -> tuple[DataFrame, SlicedOrdering]:
    """Return read and write counts per job and timestamp ``at``, and their ordering by time.

    ``extra_aggs`` can reference the log's columns and ``is_write``.
    """
    is_write = col("is_write")
    events = (
        log.withColumn("is_write", explode(lit([False, True])))
        .withColumn("at", when(is_write, col("write_ts")).otherwise(col("read_ts")))
        .filter(isnotnull("at"))
    )
    timeline = events.groupBy("job", "at").agg(
        count_if(~is_write).alias("reads"),
        count_if(is_write).alias("writes"),
        *extra_aggs,
    )
    return timeline, SlicedOrdering(events, ["job"], ["at"])


def _running_backlog() -> RunningAggregate:
    return running_sum(col("reads") - col("writes"))


def _is_caught_up() -> Column:
    return (col("writes") > 0) & (col("backlog") == 0)
