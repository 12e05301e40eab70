"""Repair target topics by resending missing messages and removing surplus ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from topicyard.functions.counts import sum_or_zero
from topicyard.functions.payloads import payload_key
from topicyard.operators.pairing import split_excess_copies
from topicyard.operators.reconcile import (
    PAYLOAD_GROUP,
    SOURCE,
    TARGET,
    build_audit_sides,
    compute_balances,
    missing_copies,
)
from topicyard.operators.routing import Route, gather
from topicyard.sources.reports import write_report
from topicyard.sources.topics import MESSAGE_COLUMNS, Topics
from topicyard.workspace import materialize


class RepairError(RuntimeError):
    """Raised when the target topics are still missing messages after a repair."""


def resend_missing(source: DataFrame, route: Route, targets: Topics) -> DataFrame:
    """Append only the missing copies, verify the result and return the resent messages."""
    existing = targets.as_found()
    sides = build_audit_sides(source, existing.read(route.topics), route)
    # Materialize first: a lazy plan over the targets would give different results after the append.
    balances = materialize(compute_balances(sides, "topic", payload_key()))
    _, missing = split_excess_copies(sides, SOURCE, balances)
    resent = materialize(missing.select(*MESSAGE_COLUMNS))
    targets.append(gather(resent, "topic"))

    actual = existing.read(route.topics).select(
        "topic", payload_key(), lit(-1).alias("n_source")
    )
    by_payload = balances.select(actual.columns).union(actual).groupBy(*PAYLOAD_GROUP)
    missing_counts = by_payload.agg(missing_copies(F.sum("n_source")).alias("missing"))
    (still_missing,) = missing_counts.agg(sum_or_zero("missing")).first()
    if still_missing:
        raise RepairError(
            f"{still_missing} messages are still missing after the repair"
        )
    return resent


def remove_surplus(
    source: DataFrame,
    targets: DataFrame,
    route: Route,
    output: Topics,
    quarantine_dir: str,
) -> DataFrame:
    """Copy the route's topics to ``output`` without surplus rows, and return the removed rows.

    Keeps the earliest copies, up to the source count. The rest are written to ``quarantine_dir``
    with ``reason`` set to ``extra_copy`` or ``not_expected``. The original topics are not modified.
    """
    matched, surplus = split_excess_copies(
        build_audit_sides(source, targets, route), TARGET
    )
    reason = when(col("n_opposite") > 0, "extra_copy").otherwise("not_expected")
    removed = surplus.select(*MESSAGE_COLUMNS, reason.alias("reason"))
    quarantined = write_report(removed, quarantine_dir, "surplus")
    output.append(gather(matched, "topic"))
    return quarantined
