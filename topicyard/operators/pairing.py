"""Trace individual messages by pairing the k-th source and k-th target copy of each payload."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from topicyard.functions.counts import sum_or_zero
from topicyard.functions.payloads import payload_key
from topicyard.functions.times import to_micros, micros_between, utc_date
from topicyard.operators.joins import materialize_lookup
from topicyard.operators.ordered import (
    add_row_numbers,
    running,
    running_min,
    running_sum,
)
from topicyard.operators.reconcile import (
    PAYLOAD_GROUP,
    SOURCE,
    TARGET,
    compute_balances,
    value_for_side,
    side_counts,
    with_payload_key,
)
from topicyard.operators.skew import SkewProfile, sample_for_skew
from topicyard.workspace import materialize

_COPY_ORDER = ("ts", "partition_id", "msg_offset")
_SIDES = {"source": SOURCE, "target": TARGET}
_POSITION_NAMES = {"partition_id": "partition", "msg_offset": "offset", "ts": "ts"}


def number_copies(keyed_sides: DataFrame, *, sliced: bool = True) -> DataFrame:
    """Add ``copy_no``, a row number per topic, payload and side, ordered by time and position.

    Disable ``sliced`` when no payload is skewed to preserve the existing partitioning.
    """
    order_cols = [column for column in _COPY_ORDER if column in keyed_sides.columns]
    df = materialize(keyed_sides) if sliced else keyed_sides
    return add_row_numbers(
        df, [*PAYLOAD_GROUP, "sign"], order_cols, "copy_no", sliced=sliced
    )


def pair_copies(keyed_sides: DataFrame) -> DataFrame:
    """Pair source and target copies into one row per topic, ``payload_key`` and ``copy_no``.

    Each row has both sides' position and timestamp, or nulls for a missing side. ``delay_us`` is
    the target timestamp minus the source timestamp. ``payload``, ``partition_id`` and
    ``msg_offset`` are passed through, so drop them first if they are not needed.

    Both sides of a payload are numbered and paired in the same task. Only skewed payloads that are
    too large for one task need a second shuffle for pairing.
    """
    passthrough_cols = ["payload"] if "payload" in keyed_sides.columns else []

    def aggregate_pairs(copies: DataFrame) -> DataFrame:
        return copies.groupBy(*PAYLOAD_GROUP, "copy_no", *passthrough_cols).agg(
            *_position_aggregates(copies)
        )

    materialized = materialize(keyed_sides)
    skew = SkewProfile(sample_for_skew(materialized), PAYLOAD_GROUP)
    pairs = aggregate_pairs(
        number_copies(skew.light_groups(materialized), sliced=False)
    )
    if skew.heavy_hashes:
        pairs = pairs.unionByName(
            aggregate_pairs(number_copies(materialized.filter(skew.is_heavy())))
        )
    return pairs.withColumn("delay_us", micros_between("source_ts", "target_ts"))


def unpair_copies(pairs: DataFrame) -> DataFrame:
    """Unpivot ``pairs`` back into one keyed row per source or target copy."""
    side_structs = [
        struct(
            *[
                col(f"{side}_{name}").alias(column)
                for column, name in _POSITION_NAMES.items()
            ],
            lit(sign).alias("sign"),
        )
        for side, sign in _SIDES.items()
    ]
    return pairs.select(*PAYLOAD_GROUP, inline(array(*side_structs))).filter(
        isnotnull("ts")
    )


def overdue_status(deadline: timedelta) -> Column:
    """Classify a pair as ``undelivered`` or ``late``, or null if it is neither."""
    is_late = micros_between("source_ts", "target_ts") > to_micros(deadline)
    return when(isnull("target_ts"), "undelivered").when(is_late, "late")


def delay_report(sides: DataFrame, percents: Sequence[int] = (50, 99)) -> DataFrame:
    """Compute delivery counts and exact delay percentiles per topic and UTC source date.

    The built-in exact percentile holds an entire group in memory. This instead counts each distinct
    delay and finds the percentile ranks with a sliced running sum of those counts.
    """
    group_cols = ["topic", "msg_date"]
    # Partition and offset only break timestamp ties, which does not affect the delays.
    timestamps = with_payload_key(sides).select(*PAYLOAD_GROUP, "sign", "ts")
    pairs = pair_copies(timestamps).filter(isnotnull("source_ts"))
    delay_counts = materialize(
        pairs.groupBy(
            "topic", utc_date("source_ts").alias("msg_date"), "delay_us"
        ).count()
    )
    daily_totals = materialize_lookup(
        delay_counts.groupBy(*group_cols).agg(
            sum_or_zero("count").alias("n_source"),
            sum_or_zero(when(isnotnull("delay_us"), col("count"))).alias("n_delivered"),
        )
    )
    delivered = delay_counts.filter(isnotnull("delay_us"))
    ranked = running(
        delivered, group_cols, ["delay_us"], last_place=running_sum("count")
    )
    undelivered = delay_counts.filter(isnull("delay_us"))

    def percentile(percent: int) -> Column:
        reaches_rank = col("last_place") * 100 >= col("n_delivered") * percent
        return F.min(when(reaches_rank, col("delay_us"))).alias(f"p{percent}_us")

    return (
        ranked.unionByName(undelivered, allowMissingColumns=True)
        .join(daily_totals, group_cols)
        .groupBy(*group_cols, "n_source", "n_delivered")
        .agg(*map(percentile, percents), F.max("delay_us").alias("max_us"))
    )


def order_violations(sides: DataFrame) -> DataFrame:
    """Count messages per topic that arrived after a later one from the same source partition.

    Only payloads with exactly one copy on each side are checked, since only those match
    unambiguously. Order is checked within each target partition, since offsets are not comparable
    across partitions.
    """
    unique_pairs = materialize(
        sides.groupBy("topic", payload_key())
        .agg(*side_counts(), *_position_aggregates(sides))
        .filter((col("n_source") == 1) & (col("n_target") == 1))
        .select(
            "topic",
            "source_partition",
            "target_partition",
            "target_offset",
            bitwise_not("source_offset").alias("newest_first"),
        )
    )
    with_min_offset = running(
        unique_pairs,
        ["topic", "source_partition", "target_partition"],
        ["newest_first"],
        earliest_landing=running_min("target_offset"),
    )
    n_out_of_order = count_if(col("earliest_landing") < col("target_offset"))
    return with_min_offset.groupBy("topic").agg(
        count("*").alias("n_checked"),
        n_out_of_order.alias("n_overtaken"),
        (n_out_of_order == 0).alias("in_order"),
    )


def split_excess_copies(
    sides: DataFrame, sign: int, balances: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split one side's rows into ``(matched, excess)``, treating the latest copies as excess.

    Excess rows include ``n_opposite``, the payload's count on the other side. Only unbalanced
    payloads are sorted and numbered. Pass ``balances`` to reuse precomputed balances of ``sides``.
    """
    opposite_col = "n_target" if sign == SOURCE else "n_source"
    balances = (
        compute_balances(sides, "topic", payload_key())
        if balances is None
        else balances
    )
    unbalanced = balances.filter(col("balance") * sign > 0)
    unbalanced = materialize_lookup(
        unbalanced.select(*PAYLOAD_GROUP, col(opposite_col).alias("n_opposite"))
    )
    side_rows = with_payload_key(sides.filter(col("sign") == sign))
    copies = number_copies(side_rows.join(unbalanced, list(PAYLOAD_GROUP)))
    is_excess = col("copy_no") > col("n_opposite")
    fully_matched = side_rows.join(unbalanced, list(PAYLOAD_GROUP), "left_anti").select(
        sides.columns
    )
    matched = fully_matched.unionByName(copies.filter(~is_excess).select(sides.columns))
    return matched, copies.filter(is_excess).select(*sides.columns, "n_opposite")


def _position_aggregates(sides: DataFrame) -> list[Column]:
    return [
        F.min(value_for_side(sign, column)).alias(f"{side}_{name}")
        for side, sign in _SIDES.items()
        for column, name in _POSITION_NAMES.items()
        if column in sides.columns
    ]
