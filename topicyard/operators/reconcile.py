"""Reconcile each topic's actual messages against those expected from the source.

Messages are matched one to one on the full payload, so a duplicate cannot mask a lost message.
Matching uses a signed count per topic and payload instead of a join. This needs a single shuffle,
distributed by payload rather than by topic, and partial aggregation collapses repeated payloads
before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when

from topicyard.functions.counts import sum_or_zero, totals
from topicyard.functions.payloads import payload_key
from topicyard.operators.routing import Route, route_messages

SOURCE = 1
TARGET = -1

# The payload key comes first because sorting is fastest with a high-cardinality leading column.
PAYLOAD_GROUP = ("payload_key", "topic")

_SIDE_COLUMNS = ("topic", "partition_id", "msg_offset", "ts", "payload")


def select_audit_messages(
    source: DataFrame, targets: DataFrame, route: Route
) -> tuple[DataFrame, DataFrame]:
    """Return ``(expected, actual)`` messages for the route's topics, or all if it lists none.

    Target messages are selected by topic rather than by content, so a misrouted or corrupt message
    counts against the topic it was written to.
    """
    actual = (
        targets
        if route.topics is None
        else targets.filter(col("topic").isin(route.topics))
    )
    return route_messages(source, route), actual


def union_sides(expected: DataFrame, actual: DataFrame, *extra_cols: str) -> DataFrame:
    """Union both sides, keeping duplicates, with ``sign`` +1 for source and -1 for target."""
    columns = [*_SIDE_COLUMNS, *extra_cols]
    return expected.select(*columns, lit(SOURCE).alias("sign")).unionByName(
        actual.select(*columns, lit(TARGET).alias("sign"))
    )


def build_audit_sides(source: DataFrame, targets: DataFrame, route: Route) -> DataFrame:
    """Build the ``sides`` input for the audit operators from batch or streaming DataFrames."""
    return union_sides(*select_audit_messages(source, targets, route))


def with_payload_key(df: DataFrame) -> DataFrame:
    """Add ``payload_key``, so that rows can be grouped or joined by ``PAYLOAD_GROUP``."""
    return df.select("*", payload_key())


def side_name() -> Column:
    """Return a ``side`` column that labels each row as ``source`` or ``target``."""
    return when(col("sign") == SOURCE, "source").otherwise("target").alias("side")


def value_for_side(sign: int, value: Column | str) -> Column:
    """Return ``value`` for rows with the given ``sign``, and null otherwise."""
    return when(col("sign") == sign, col(value) if isinstance(value, str) else value)


def side_counts() -> list[Column]:
    """Return the ``n_source`` and ``n_target`` count aggregates."""
    return [
        count_if(col("sign") == SOURCE).alias("n_source"),
        count_if(col("sign") == TARGET).alias("n_target"),
    ]


def compute_balances(sides: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute each group's side counts, time range and ``balance`` (source minus target)."""
    counts = sides.groupBy(*group_cols).agg(
        *side_counts(), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return counts.withColumn("balance", col("n_source") - col("n_target"))


def missing_copies(balance: Column) -> Column:
    return greatest(balance, lit(0))


def surplus_copies(balance: Column) -> Column:
    return greatest(-balance, lit(0))


def pending_copies(balance: Column, *, parity: bool = False) -> Column:
    """Return the number of unmatched copies of a payload.

    With ``parity``, any two copies cancel out regardless of side.
    """
    return F.abs(balance) % 2 if parity else F.abs(balance)


def imbalance_columns(balance: Column) -> dict[str, Column]:
    """Return the per-payload ``missing``, ``surplus`` and ``parity_pending`` expressions."""
    return {
        "missing": missing_copies(balance),
        "surplus": surplus_copies(balance),
        "parity_pending": pending_copies(balance, parity=True),
    }


def pending_total(*, parity: bool = False) -> Column:
    """Return a topic's unmatched copy count from its summed :func:`imbalance_columns`."""
    return col("parity_pending") if parity else col("missing") + col("surplus")


def is_verified(*, parity: bool = False) -> Column:
    return pending_total(parity=parity) == 0


def reconcile(sides: DataFrame, keys: Sequence[str] = ("topic",)) -> DataFrame:
    """Return the verdict and reconciliation counts for each topic.

    ``matched`` counts source-target pairs, ``missing`` counts unmatched source copies and
    ``surplus`` counts unmatched target copies.
    """
    return reconcile_balances(compute_balances(sides, *keys, payload_key()), keys)


def reconcile_balances(
    balances: DataFrame, keys: Sequence[str] = ("topic",)
) -> DataFrame:
    """Aggregate per-payload :func:`compute_balances` output into the :func:`reconcile` result."""
    topic_totals = balances.groupBy(*keys).agg(
        *totals("n_source", "n_target"),
        *[
            sum_or_zero(n_copies).alias(name)
            for name, n_copies in imbalance_columns(col("balance")).items()
        ],
        F.max("last_ts").alias("last_ts"),
    )
    return topic_totals.withColumns(
        {"matched": col("n_source") - col("missing"), "verified": is_verified()}
    )


def reconcile_by_parity(sides: DataFrame) -> DataFrame:
    """Return each topic's verdict using a parity check, which does not need to track sides.

    The check misses two lost copies, or one copy delivered three times. ``overlooked`` counts these
    undetected copies.
    """
    return reconcile(sides).select(
        "topic",
        (col("n_source") + col("n_target")).alias("n_seen"),
        col("parity_pending").alias("pending"),
        is_verified(parity=True).alias("verified"),
        (col("missing") + col("surplus") - col("parity_pending")).alias("overlooked"),
    )


def get_unmatched_balances(sides: DataFrame) -> DataFrame:
    """Return :func:`compute_balances` rows for each topic and payload with a nonzero balance."""
    return compute_balances(sides, "topic", "payload").filter(col("balance") != 0)
