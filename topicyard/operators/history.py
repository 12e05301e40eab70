"""Verification history per topic, after each message or at the end of each day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, isnotnull, lead, lit, zeroifnull

from topicyard.functions.counts import totals
from topicyard.functions.payloads import payload_key
from topicyard.functions.times import utc_date
from topicyard.operators.ordered import SlicedOrdering, running, running_sum
from topicyard.operators.reconcile import (
    PAYLOAD_GROUP,
    TARGET,
    compute_balances,
    is_verified,
    missing_copies,
    pending_copies,
    side_name,
    surplus_copies,
)
from topicyard.workspace import materialize

_ARRIVAL_ORDER = ("ts", "is_target", "partition_id", "msg_offset")


def verdict_history(messages: DataFrame, *, parity: bool = False) -> DataFrame:
    """Return :func:`pending_steps` with no opening balances, plus a ``verified`` flag."""
    return pending_steps(messages, parity=parity).withColumn(
        "verified", col("pending") == 0
    )


def pending_steps(
    messages: DataFrame,
    *,
    parity: bool = False,
    opening: DataFrame | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return each message's ``step_no``, ``side`` and its topic's cumulative ``pending`` change.

    Messages are ordered by timestamp, source first on ties. ``opening`` holds the opening
    ``balance`` per ``topic`` and ``payload_key``. The ``carried`` columns are passed through.

    A running balance per payload determines whether a message adds or clears a pending copy.
    ``pending`` is the running sum of those deltas per topic.
    """
    arrivals = messages.select(
        "topic",
        payload_key(),
        "sign",
        "ts",
        (col("sign") == TARGET).cast("int").alias("is_target"),
        "partition_id",
        "msg_offset",
        *carried,
    )
    if opening is not None:
        # Seed the running sum with one row per opening balance. Its null timestamp sorts first.
        opening_rows = opening.select(*PAYLOAD_GROUP, col("balance").alias("sign"))
        arrivals = arrivals.unionByName(opening_rows, allowMissingColumns=True)
    arrivals = materialize(arrivals)
    steps = running(
        arrivals, PAYLOAD_GROUP, _ARRIVAL_ORDER, balance=running_sum("sign")
    )
    steps = steps.filter(isnotnull("is_target"))

    balance, sign = col("balance"), col("sign")
    delta = pending_copies(balance, parity=parity) - pending_copies(
        balance - sign, parity=parity
    )
    # Duplicate rows must keep their order from the first window. `copy_rank` increments per copy.
    copy_rank = (balance * sign).alias("copy_rank")
    delta = delta.alias("change")
    steps = steps.select("topic", "sign", *_ARRIVAL_ORDER, *carried, copy_rank, delta)
    by_topic = SlicedOrdering(
        arrivals.withColumn("copy_rank", lit(0)),
        ["topic"],
        [*_ARRIVAL_ORDER, "copy_rank"],
    )
    history = by_topic.running(
        steps, step_no=running_sum(lit(1)), pending=running_sum("change")
    )
    return history.select("topic", "step_no", "ts", side_name(), *carried, "pending")


def daily_balances(messages: DataFrame, opening: DataFrame) -> DataFrame:
    """Return each payload's counts and end-of-day ``balance`` per UTC ``msg_date``.

    ``opening`` holds the ``topic``, ``payload_key`` and ``balance`` from earlier dates; its rows
    are returned with a null date. ``is_closing`` marks each payload's last row. Each window
    partition has one row per date, regardless of how often the payload was sent.
    """
    daily = compute_balances(
        messages, "topic", payload_key(), utc_date("ts").alias("msg_date")
    )
    deltas = daily.drop("first_ts", "last_ts").unionByName(
        opening, allowMissingColumns=True
    )
    by_date = Window.partitionBy(*PAYLOAD_GROUP).orderBy(asc_nulls_first("msg_date"))
    return deltas.withColumns(
        {
            "balance": F.sum("balance").over(by_date),
            "is_closing": lead("msg_date").over(by_date).isNull(),
        }
    )


def daily_verdicts(balances: DataFrame) -> DataFrame:
    """Aggregate :func:`daily_balances` into an end-of-day verdict per topic and active date."""
    metrics = {
        "missing": missing_copies,
        "surplus": surplus_copies,
        "n_open": lambda balance: (balance != 0).cast("bigint"),
    }
    closing = col("balance")
    opening = zeroifnull(closing - col("n_source") + col("n_target"))
    deltas = balances.groupBy("topic", "msg_date").agg(
        *totals("n_source", "n_target"),
        *[F.sum(fn(closing) - fn(opening)).alias(name) for name, fn in metrics.items()],
    )
    by_date = Window.partitionBy("topic").orderBy(asc_nulls_first("msg_date"))
    return (
        deltas.withColumns({name: F.sum(name).over(by_date) for name in metrics})
        .filter(isnotnull("msg_date"))
        .withColumn("verified", is_verified())
    )
