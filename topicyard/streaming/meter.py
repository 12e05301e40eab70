"""Router metrics, observed within the router's own tasks to avoid an extra pass over the data."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from topicyard.functions.counts import sum_or_zero, totals
from topicyard.functions.payloads import payload_size
from topicyard.functions.times import to_micros, per_second
from topicyard.operators.metering import mean_bytes, throughput_lines
from topicyard.operators.routing import KEY_FAULTS, select_outgoing_messages
from topicyard.operators.sessions import IDLE_GAP
from topicyard.sources.reports import AppendLogTable

COUNT_COLUMNS = (
    "n_read",
    "n_undecodable",
    "n_bad_key",
    "n_unlisted",
    "n_written",
    "total_bytes",
)

_METRICS_SCHEMA = (
    ", ".join(f"{name} BIGINT" for name in COUNT_COLUMNS)
    + ", started_at TIMESTAMP, last_write TIMESTAMP, burst_messages BIGINT, burst_bytes BIGINT"
    + ", records_per_s DOUBLE, bytes_per_s DOUBLE, records_line STRING, bytes_line STRING"
    + ", batch_id BIGINT"
)
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class _Burst:
    """Write totals since the last idle gap. Timestamps are in epoch microseconds."""

    started_at: int | None = None
    last_write: int | None = None
    messages: int = 0
    bytes: int = 0


class RouterMeter:
    """Writes one metrics row per batch, with its counts and the current burst's throughput.

    Sinks do not acknowledge individual messages, so a batch counts as read when it starts and as
    written when its write returns. Metrics are persisted before the batch's offsets are committed,
    so a failure in between replays the batch, and the totals always match the stored data.
    """

    def __init__(
        self, spark: SparkSession, report_dir: str, gap: timedelta = IDLE_GAP
    ) -> None:
        self._spark = spark
        self._readings = AppendLogTable(spark, report_dir, _METRICS_SCHEMA)
        self._gap = gap

    def readings(self) -> DataFrame:
        """Return the per-batch metrics table."""
        return self._readings.read()

    def totals(self) -> DataFrame:
        """Return one row with the counts across all batches and the mean written payload size."""
        return self.readings().agg(*totals(*COUNT_COLUMNS)).select("*", mean_bytes())

    def lines(self) -> list[str]:
        """Return the latest throughput as report lines, or an empty list before the first write."""
        latest_metrics = self._readings.last_batch().filter(isnotnull("records_per_s"))
        return list(latest_metrics.select("bytes_line", "records_line").first() or ())

    def measure(
        self, batch_id: int, classified: DataFrame, write: Callable[[DataFrame], bool]
    ) -> None:
        """Write a batch's outgoing messages with ``write`` and record source and sink metrics.

        ``write`` returns whether it evaluated the rows. It may skip rows written before a restart.
        """
        fault = col("fault")
        source_metrics = Observation()
        sink_metrics = Observation()
        observed_input = classified.observe(
            source_metrics,
            count("*").alias("n_read"),
            count_if(~fault.isin(*KEY_FAULTS)).alias("n_undecodable"),
            count_if(fault.isin(*KEY_FAULTS)).alias("n_bad_key"),
            count_if(fault.isNull() & isnull("topic")).alias("n_unlisted"),
        )
        observed_output = select_outgoing_messages(observed_input).observe(
            sink_metrics,
            count_if(fault.isNull()).alias("n_written"),
            sum_or_zero(when(fault.isNull(), payload_size())).alias("total_bytes"),
        )
        read_at = datetime.now(timezone.utc)
        was_evaluated = write(observed_output)
        if self._readings.has(batch_id):
            return
        if not was_evaluated:
            observed_output.write.format("noop").mode("append").save()
        self.record(
            batch_id,
            source_metrics.get | sink_metrics.get,
            read_at,
            datetime.now(timezone.utc),
        )

    def record(
        self,
        batch_id: int,
        counts: Mapping[str, int],
        read_at: datetime,
        written_at: datetime,
    ) -> None:
        """Write the metrics row for one batch. Throughput measurement resets after an idle gap."""
        burst = self._burst_before(batch_id)
        if counts["n_written"]:
            now = to_micros(written_at - _EPOCH)
            if burst.last_write is None or now - burst.last_write > to_micros(
                self._gap
            ):
                burst = _Burst(started_at=to_micros(read_at - _EPOCH))
            burst = _Burst(
                burst.started_at,
                now,
                burst.messages + counts["n_written"],
                burst.bytes + counts["total_bytes"],
            )
        start, end = (
            timestamp_micros(lit(t)) for t in (burst.started_at, burst.last_write)
        )
        bigint_fields = {
            **counts,
            "batch_id": batch_id,
            "burst_messages": burst.messages,
            "burst_bytes": burst.bytes,
        }
        metrics = self._spark.range(1, numPartitions=1).select(
            *[
                lit(value).cast("bigint").alias(name)
                for name, value in bigint_fields.items()
            ],
            start.alias("started_at"),
            end.alias("last_write"),
            per_second(lit(burst.messages), start, end).alias("records_per_s"),
            per_second(lit(burst.bytes), start, end).alias("bytes_per_s"),
        )
        self._readings.append(
            batch_id, metrics.select("*", *throughput_lines("burst_messages"))
        )

    def _burst_before(self, batch_id: int) -> _Burst:
        timestamp_cols = [unix_micros("started_at"), unix_micros("last_write")]
        previous_metrics = self._readings.last_batch(before=batch_id)
        row = previous_metrics.select(
            *timestamp_cols, "burst_messages", "burst_bytes"
        ).first()
        return _Burst(*row) if row else _Burst()
