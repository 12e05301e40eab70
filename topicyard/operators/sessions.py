"""Sessionize writes: a job starts a new session after being inactive for more than the idle gap.

Writes are pre-aggregated into time buckets one gap wide. A session boundary cannot fall inside a
bucket, so sessions can be computed from the buckets alone. At the default gap, this limits each
job's window partition to 2,880 rows per day, regardless of message volume.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when
from pyspark.sql.window import WindowSpec

from topicyard.functions.counts import totals
from topicyard.functions.payloads import payload_size
from topicyard.functions.times import (
    SECOND,
    floor_time,
    to_micros,
    micros_between,
    per_second,
)

IDLE_GAP = timedelta(seconds=30)


def bucket_writes(delivery_log: DataFrame, gap: timedelta = IDLE_GAP) -> DataFrame:
    """Aggregate completed writes into one span per ``job`` and time bucket (``cell``)."""
    writes = delivery_log.filter(isnotnull("write_ts"))
    return bucket_weighted_writes(
        writes, "write_ts", "read_ts", lit(1), payload_size(), gap
    )


def bucket_weighted_writes(
    writes: DataFrame,
    write_ts_col: str,
    read_ts_col: str,
    count: Column,
    size: Column,
    gap: timedelta,
) -> DataFrame:
    """Like :func:`bucket_writes`, but each row represents ``count`` writes and ``size`` bytes."""
    if gap < SECOND:
        raise ValueError("the idle gap must be at least one second")
    spans = writes.select(
        "job",
        floor_time(write_ts_col, gap).alias("cell"),
        col(write_ts_col).alias("first_write"),
        col(read_ts_col).alias("started_at"),
        col(write_ts_col).alias("ended_at"),
        count.alias("n_written"),
        size.alias("total_bytes"),
    )
    return spans.groupBy("job", "cell").agg(*_span_totals())


def preceding_spans_window() -> WindowSpec:
    """Return a window over the same job's preceding spans, excluding the current row."""
    job_window = Window.partitionBy("job").orderBy("first_write")
    return job_window.rowsBetween(Window.unboundedPreceding, -1)


def label_sessions(spans: DataFrame, gap: timedelta = IDLE_GAP) -> DataFrame:
    """Add ``session``, the first write timestamp of each span's session. Spans may overlap."""
    idle_us = micros_between(
        F.max("ended_at").over(preceding_spans_window()), "first_write"
    )
    session_start = when(
        idle_us.isNull() | (idle_us > to_micros(gap)), col("first_write")
    )
    job_window = Window.partitionBy("job").orderBy("first_write")
    return spans.withColumn("session", session_start).withColumn(
        "session", F.max("session").over(job_window)
    )


def merge_spans(spans: DataFrame, gap: timedelta = IDLE_GAP) -> DataFrame:
    """Merge time buckets, existing sessions or a mix of both into sessions."""
    return (
        label_sessions(spans, gap)
        .groupBy("job", "session")
        .agg(*_span_totals())
        .drop("session")
    )


def sessionize_writes(delivery_log: DataFrame, gap: timedelta = IDLE_GAP) -> DataFrame:
    """Return each job's sessions, with throughput from the earliest read to the last write."""
    return merge_spans(bucket_writes(delivery_log, gap), gap).select(
        "*", *rates("started_at", "ended_at")
    )


def rates(start_col: str, end_col: str) -> list[Column]:
    """Compute ``records_per_s`` and ``bytes_per_s`` from a span's record and byte totals."""
    return [
        per_second(col("n_written"), start_col, end_col).alias("records_per_s"),
        per_second(col("total_bytes"), start_col, end_col).alias("bytes_per_s"),
    ]


def _span_totals() -> list[Column]:
    return [
        F.min("first_write").alias("first_write"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *totals("n_written", "total_bytes"),
    ]
