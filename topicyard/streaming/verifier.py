"""Continuously verify target topics, keeping only unmatched payloads as state.

The pending set is a table rather than operator state. Spark's streaming aggregations never evict a
key whose balance reaches zero, and custom state would pass every message through Python. A table
can grow with the backlog of an outage, appends only each batch's changes, and supports ad hoc
queries. It is sorted by hash, so a batch reads only the pages that may contain its payloads.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    isnull,
    lit,
    when,
    zeroifnull,
)

from topicyard.functions.counts import totals
from topicyard.functions.lines import format_verdict_line
from topicyard.functions.payloads import is_unhashed_key, payload_size
from topicyard.operators.history import pending_steps
from topicyard.operators.joins import broadcast_if_small, broadcast_if_size_fits
from topicyard.operators.pruning import HASH_ROW_BYTES, key_hash, build_key_hash_filter
from topicyard.operators.reconcile import (
    PAYLOAD_GROUP,
    SOURCE,
    TARGET,
    build_audit_sides,
    imbalance_columns,
    is_verified,
    value_for_side,
    pending_total,
    with_payload_key,
)
from topicyard.operators.routing import Route
from topicyard.sources.reports import AppendLogTable, BalanceTable
from topicyard.streaming.job import StreamJob
from topicyard.workspace import materialize

_BALANCE_KEY = ["key_hash", *PAYLOAD_GROUP]
_VERDICT_METADATA_SCHEMA = (
    "verified BOOLEAN, checked_at TIMESTAMP, line STRING, batch_id BIGINT"
)


class VerdictBoardStore(AppendLogTable):
    """Persisted verdict boards, readable without running the verifier."""

    def __init__(self, spark: SparkSession, verifier_dir: str) -> None:
        super().__init__(
            spark,
            f"{verifier_dir}/boards",
            "topic STRING, n_source BIGINT, n_target BIGINT, target_bytes BIGINT, missing BIGINT, "
            f"surplus BIGINT, parity_pending BIGINT, last_ts TIMESTAMP, {_VERDICT_METADATA_SCHEMA}",
        )

    def lines(self) -> Iterator[str]:
        """Return the latest board's verdict lines, ordered by topic."""
        return (
            row.line for row in self.last_batch().orderBy("topic").toLocalIterator()
        )

    def all_verified(self) -> bool:
        return self.last_batch().filter(~col("verified")).isEmpty()


class Verifier(StreamJob):
    """Reconciles a source stream with a stream of target topics and publishes a board per batch.

    Either side may arrive first and state never expires, so late messages are always matched.
    ``show`` is called with each line of each new board.
    """

    def __init__(
        self,
        source: DataFrame,
        targets: DataFrame,
        route: Route,
        state_dir: str,
        *,
        parity: bool = False,
        show: Callable[[str], None] | None = None,
    ) -> None:
        sides = with_payload_key(build_audit_sides(source, targets, route))
        super().__init__(sides.select("*", key_hash(*PAYLOAD_GROUP)), state_dir)
        self._parity = parity
        self._show = show
        self._boards = VerdictBoardStore(self.spark, state_dir)
        # ``payload`` is stored only where the key is a digest, and only when a balance opens.
        self._pending = BalanceTable(
            self.spark,
            f"{state_dir}/pending",
            "key_hash BIGINT, payload_key BINARY, topic STRING, payload BINARY, balance BIGINT",
            _BALANCE_KEY,
        )

    def pending(self) -> DataFrame:
        """Return each currently unmatched topic and payload with its ``balance``."""
        return self._pending.read().select("topic", _resolve_payload(), "balance")

    def board(self) -> DataFrame:
        """Return the current verdict for every topic seen so far."""
        return self._boards.last_batch().drop("batch_id")

    def boards(self) -> DataFrame:
        """Return the report table, which holds a full board snapshot for every batch."""
        return self._boards.read()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch to avoid fetching, decoding and hashing it again on every read.
        long_payload = when(~is_unhashed_key(col("payload_key")), col("payload"))
        projected = batch.select(
            *PAYLOAD_GROUP, "sign", "ts", long_payload.alias("payload")
        )
        self._settle(materialize(projected), batch_id, opening=None)

    def _opening(self, keys: DataFrame, batch_id: int) -> DataFrame:
        """Read the opening balances from earlier batches for the materialized ``keys``."""
        return self._pending.read(batch_id, build_key_hash_filter(keys)).drop("payload")

    def _settle(
        self, batch: DataFrame, batch_id: int, opening: DataFrame | None
    ) -> None:
        """Apply the materialized ``batch`` to the pending set and publish the board."""
        aggregates = materialize(_aggregate_balance_changes(batch))
        changes = aggregates.filter(col("change") != 0).select(*_BALANCE_KEY, "change")
        opening = self._opening(changes, batch_id) if opening is None else opening
        metrics = Observation()
        n_opened = count_if(_opens_long_payload()).alias("n_opened")
        updates = materialize(
            changes.join(opening, _BALANCE_KEY, "left").observe(metrics, n_opened)
        )
        self._pending.append(
            batch_id, _build_pending_changes(updates, batch, metrics.get["n_opened"])
        )

        prev_balance = zeroifnull("balance")
        old = imbalance_columns(prev_balance)
        new = imbalance_columns(prev_balance + col("change"))
        deltas = updates.select(
            "topic", *[(new[name] - old[name]).alias(name) for name in new]
        )
        board = (
            self._boards.last_batch(before=batch_id)
            .unionByName(aggregates, allowMissingColumns=True)
            .unionByName(deltas, allowMissingColumns=True)
            .groupBy("topic")
            .agg(*_traffic_aggregates(), *totals(*new))
            .withColumn("verified", is_verified(parity=self._parity))
        )
        self._boards.append(batch_id, _with_verdict_metadata(board, batch_id))
        if self._show:
            for line in self._boards.lines():
                self._show(line)


class VerdictFeed(Verifier):
    """A verifier that also publishes a verdict for every message, with the time of the check.

    Within a batch, messages are processed in timestamp order.
    """

    def verdicts(self) -> DataFrame:
        """Return all verdicts so far. ``step_no`` numbers a topic's messages across batches."""
        return self._feed.read()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        opening = materialize(self._opening(batch, batch_id))
        prev_totals = self._boards.last_batch(before=batch_id).select(
            "topic",
            (col("n_source") + col("n_target")).alias("steps_before"),
            pending_total(parity=self._parity).alias("pending_before"),
        )
        steps = (
            pending_steps(
                batch, parity=self._parity, opening=opening, carried=["payload"]
            )
            .join(broadcast_if_small(prev_totals), "topic", "left")
            .withColumn("step_no", col("step_no") + zeroifnull("steps_before"))
            .withColumn("pending", col("pending") + zeroifnull("pending_before"))
            .withColumn("verified", col("pending") == 0)
        )
        self._feed.append(batch_id, _with_verdict_metadata(steps, batch_id))
        self._settle(batch, batch_id, opening)

    @property
    def _feed(self) -> AppendLogTable:
        return AppendLogTable(
            self.spark,
            f"{self._state_dir}/feed",
            "topic STRING, step_no BIGINT, ts TIMESTAMP, side STRING, payload BINARY, "
            f"pending BIGINT, {_VERDICT_METADATA_SCHEMA}",
        )


def _aggregate_balance_changes(sides: DataFrame) -> DataFrame:
    """Aggregate each key's balance ``change`` and traffic without shuffling long payloads.

    Keys with a net change of zero collapse to one row per topic, so the result is small when
    delivery is healthy.
    """
    agg_exprs = [*totals("change"), *_traffic_aggregates()]
    changed_key = when(col("change") != 0, col("payload_key"))
    return (
        sides.select(
            *PAYLOAD_GROUP,
            col("sign").alias("change"),
            value_for_side(SOURCE, lit(1)).alias("n_source"),
            value_for_side(TARGET, lit(1)).alias("n_target"),
            value_for_side(TARGET, payload_size(_resolve_payload())).alias(
                "target_bytes"
            ),
            col("ts").alias("last_ts"),
        )
        .groupBy(*PAYLOAD_GROUP)
        .agg(*agg_exprs)
        .groupBy("topic", changed_key.alias("payload_key"))
        .agg(*agg_exprs)
        .select("*", key_hash(*PAYLOAD_GROUP))
    )


def _build_pending_changes(
    updates: DataFrame, batch: DataFrame, n_opened: int
) -> DataFrame:
    """Build the pending set's new rows, rereading the batch only for newly pending long payloads."""
    changes = updates.select(*_BALANCE_KEY, lit(None).cast("binary"), "change")
    if n_opened:
        newly_pending = updates.filter(_opens_long_payload())
        hashes = broadcast_if_size_fits(
            newly_pending.select("key_hash"), HASH_ROW_BYTES * n_opened
        )
        long_payloads = batch.filter(~is_unhashed_key(col("payload_key")))
        long_payloads = long_payloads.withColumn("key_hash", key_hash(*PAYLOAD_GROUP))
        payloads = long_payloads.join(hashes, "key_hash", "left_semi").select(
            *_BALANCE_KEY, "payload", lit(0)
        )
        changes = changes.union(payloads.distinct())
    return changes.toDF(*_BALANCE_KEY, "payload", "balance")


def _opens_long_payload() -> Column:
    """Return whether an update opens a new balance for a hashed payload key."""
    return isnull("balance") & ~is_unhashed_key(col("payload_key"))


def _resolve_payload() -> Column:
    """Return a row's ``payload``, taking short payloads from the unhashed key."""
    key = col("payload_key")
    return when(is_unhashed_key(key), key).otherwise(col("payload")).alias("payload")


def _traffic_aggregates() -> list[Column]:
    return [
        *totals("n_source", "n_target", "target_bytes"),
        F.max("last_ts").alias("last_ts"),
    ]


def _with_verdict_metadata(verdicts: DataFrame, batch_id: int) -> DataFrame:
    now = current_timestamp()
    return verdicts.withColumns(
        {
            "checked_at": now,
            "line": format_verdict_line("topic", col("verified"), now),
            "batch_id": lit(batch_id).cast("bigint"),
        }
    )
