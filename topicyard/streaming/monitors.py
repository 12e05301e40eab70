"""Streaming report tables. None uses a watermark, so late data always updates the results."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    isnull,
    lit,
    sequence,
    unix_micros,
    when,
)

from topicyard.functions.times import to_micros, micros_between
from topicyard.operators.joins import broadcast_if_small
from topicyard.operators.metering import job_meters
from topicyard.operators.pairing import overdue_status, pair_copies, unpair_copies
from topicyard.operators.pruning import key_hash, build_key_hash_filter
from topicyard.operators.reconcile import (
    PAYLOAD_GROUP,
    build_audit_sides,
    with_payload_key,
)
from topicyard.operators.routing import Route
from topicyard.operators.sessions import IDLE_GAP, merge_spans, bucket_writes
from topicyard.operators.traffic import topic_rates
from topicyard.operators.verdicts import normalize_verdict_log, latest_status
from topicyard.sources.reports import UpsertTable, BalanceTable, VersionedTable
from topicyard.streaming.job import StreamJob
from topicyard.workspace import materialize

DELIVERY_DEADLINE = timedelta(seconds=30)

_NEVER_TIMESTAMP = 2**63 - 1
# ``settled_at`` is the pair's later timestamp in microseconds, or _NEVER_TIMESTAMP while unmatched.
_PAIR_TYPES = {
    "settled_at": "BIGINT",
    "key_hash": "BIGINT",
    "payload_key": "BINARY",
    "topic": "STRING",
    **{
        f"{side}_{name}": sql_type
        for side in ("source", "target")
        for name, sql_type in (
            ("partition", "BIGINT"),
            ("offset", "BIGINT"),
            ("ts", "TIMESTAMP"),
        )
    },
}


class StreamingAggregate(StreamJob):
    """Upserts the changed rows of a streaming aggregate into a report table after each batch."""

    output_mode = "update"

    def __init__(self, aggregate: DataFrame, keys: list[str], state_dir: str) -> None:
        super().__init__(aggregate, state_dir)
        schema = ", ".join(f"{name} {sql_type}" for name, sql_type in aggregate.dtypes)
        self._report = UpsertTable(self.spark, f"{state_dir}/report", schema, keys)

    def report(self) -> DataFrame:
        return self._report.read()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Spark commits aggregation state only when the batch is evaluated, so materialize it even
        # if it is a replay whose rows are already in the table.
        self._report.upsert(batch_id, materialize(batch))


class JobMeters(StreamingAggregate):
    """Tracks each job's totals, backlog and throughput from a stream of the delivery log."""

    def __init__(self, log: DataFrame, state_dir: str) -> None:
        super().__init__(job_meters(log), ["job"], state_dir)


class TopicRates(StreamingAggregate):
    """Tracks records and bytes per second by topic and minute from a stream of the targets."""

    def __init__(self, targets: DataFrame, state_dir: str) -> None:
        super().__init__(topic_rates(targets), ["topic", "minute_start"], state_dir)


class StatusBoard(StreamJob):
    """Tracks each topic's latest verdict by arrival order, writing a full snapshot per batch."""

    def __init__(self, verdict_log: DataFrame, prefix: str, state_dir: str) -> None:
        super().__init__(normalize_verdict_log(verdict_log, prefix), state_dir)
        self._boards = VersionedTable(
            self.spark,
            f"{state_dir}/boards",
            "topic STRING, arrival_no BIGINT, verdict_ts TIMESTAMP, verified BOOLEAN",
        )

    def board(self) -> DataFrame:
        return self._boards.latest()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        previous_board = self._boards.latest(before=batch_id)
        self._boards.write(batch_id, latest_status(previous_board.unionByName(batch)))


class SessionTracker(StreamJob):
    """Sessionizes each job's writes. A late write may extend a session or merge two sessions.

    Spark's session windows would send all of a job's writes to one task, and either drop late data
    or re-emit every session with each batch.
    """

    def __init__(
        self, log: DataFrame, state_dir: str, gap: timedelta = IDLE_GAP
    ) -> None:
        super().__init__(log, state_dir)
        self._gap = gap
        self._sessions = UpsertTable(
            self.spark,
            f"{state_dir}/sessions",
            "job STRING, first_write TIMESTAMP, started_at TIMESTAMP, ended_at TIMESTAMP, "
            "n_written BIGINT, total_bytes BIGINT",
            ["job", "first_write"],
        )

    def sessions(self) -> DataFrame:
        return self._sessions.read()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        buckets = materialize(bucket_writes(batch, self._gap).drop("cell"))
        earliest_writes = buckets.groupBy("job").agg(
            F.min("first_write").alias("earliest")
        )
        affected_sessions = materialize(
            self._sessions.read(
                batch_id, lambda df: df.join(earliest_writes, "job", "left_semi")
            )
            .join(earliest_writes, "job")
            .filter(micros_between("ended_at", "earliest") <= to_micros(self._gap))
            .drop("earliest")
        )
        merged = merge_spans(affected_sessions.unionByName(buckets), self._gap)
        self._sessions.upsert(batch_id, merged, delete=affected_sessions)


class OverdueAlerts(StreamJob):
    """Tracks alerts for source messages that are undelivered or were delivered after the deadline.

    Source and target messages with the same payload are paired in timestamp order, so a late
    message shifts only the pairs after it. A ledger stores all pairs, sorted by ``settled_at``. For
    each of its payloads, a batch recomputes the pairs that are unmatched or were settled at or
    after its earliest message. Cost scales with how late the data is, and no late row is dropped.
    """

    def __init__(
        self,
        source: DataFrame,
        targets: DataFrame,
        route: Route,
        state_dir: str,
        deadline: timedelta = DELIVERY_DEADLINE,
    ) -> None:
        super().__init__(
            with_payload_key(build_audit_sides(source, targets, route)), state_dir
        )
        self._deadline = deadline
        # ``balance`` counts identical pairs. A pair is retracted by appending a negative balance.
        schema = ", ".join([*map(" ".join, _PAIR_TYPES.items()), "balance BIGINT"])
        self._ledger = BalanceTable(
            self.spark, f"{state_dir}/ledger", schema, list(_PAIR_TYPES)
        )
        self._alerts = BalanceTable(
            self.spark, f"{state_dir}/alerts", schema, list(_PAIR_TYPES)
        )

    def alerts(self) -> DataFrame:
        """Return the currently active alerts."""
        return _explode_by_balance(self._alerts.read()).select(
            "topic",
            col("source_partition").alias("partition_id"),
            col("source_offset").alias("msg_offset"),
            col("source_ts").alias("ts"),
            overdue_status(self._deadline).alias("status"),
            col("target_ts").alias("delivered_ts"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_messages = materialize(batch.drop("payload"))
        affected_pairs = materialize(self._pairs_from(new_messages, batch_id))
        latest_us = unix_micros(greatest("source_ts", "target_ts"))
        new_pairs = pair_copies(
            unpair_copies(_explode_by_balance(affected_pairs)).unionByName(new_messages)
        ).select(
            "*",
            when(isnull("delay_us"), _NEVER_TIMESTAMP)
            .otherwise(latest_us)
            .alias("settled_at"),
            key_hash(*PAYLOAD_GROUP),
            lit(1).alias("balance"),
        )
        changes = materialize(
            affected_pairs.withColumn("balance", -col("balance"))
            .unionByName(new_pairs.select(affected_pairs.columns))
            .groupBy(*_PAIR_TYPES)
            .agg(F.sum("balance").alias("balance"))
            .filter(col("balance") != 0)
        )
        self._ledger.append(batch_id, changes)
        self._alerts.append(
            batch_id, changes.filter(overdue_status(self._deadline).isNotNull())
        )

    def _pairs_from(self, new_messages: DataFrame, batch_id: int) -> DataFrame:
        """Return the existing pairs that ``new_messages`` could change."""
        keyed = new_messages.select(
            key_hash(*PAYLOAD_GROUP), unix_micros("ts").alias("since")
        )
        affected_keys = materialize(
            keyed.groupBy("key_hash").agg(F.min("since").alias("since"))
        )

        def filter_affected_pairs(pairs: DataFrame) -> DataFrame:
            (earliest_us,) = affected_keys.agg(F.min("since")).first()
            candidates = build_key_hash_filter(affected_keys)(
                pairs.filter(col("settled_at") >= earliest_us)
            )
            with_cutoff = candidates.join(broadcast_if_small(affected_keys), "key_hash")
            return with_cutoff.filter(col("settled_at") >= col("since")).drop("since")

        return self._ledger.read(batch_id, filter_affected_pairs)


def _explode_by_balance(df: DataFrame) -> DataFrame:
    """Repeat each row ``balance`` times."""
    return df.withColumn("balance", explode(sequence(lit(1), "balance")))
