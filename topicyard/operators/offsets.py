"""Committed offsets, consumer lag, offset gaps and delivery coverage."""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    getbit,
    isnotnull,
    length,
    lit,
    sequence,
    shiftleft,
    struct,
    when,
)

from topicyard.functions.counts import sum_or_zero, totals
from topicyard.functions.payloads import payload_size
from topicyard.functions.times import floor_to_multiple
from topicyard.operators.joins import broadcast_if_small, build_report_grid
from topicyard.operators.ordered import running, running_max, running_min, running_sum
from topicyard.workspace import materialize

_MIN_OFFSET = -(2**63)
_LAG_BLOCK_SIZE = 1024
_POSITION_RANGES = 64
_MAX_PUSHDOWN_POSITIONS = 100_000


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest non-null ``next_offset`` per consumer and partition, even if it rewinds."""
    return (
        commits.filter(isnotnull("next_offset"))
        .groupBy("consumer_id", "partition_id")
        .agg(
            F.max(struct("commit_ts", "next_offset"))["next_offset"].alias(
                "next_offset"
            )
        )
    )


def filter_from_offsets(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Keep messages at or after their partition's ``next_offset``, or all if it has none.

    Predicate pushdown (:func:`build_offset_pushdown_filter`) skips most consumed messages, and an
    anti join removes the rest.
    """
    offsets = materialize(positions.select("partition_id", "next_offset").dropna())
    lookup = broadcast_if_small(offsets.toDF("_partition", "_next"))
    is_consumed = (col("partition_id") == col("_partition")) & (
        col("msg_offset") < col("_next")
    )
    return messages.filter(build_offset_pushdown_filter(offsets)).join(
        lookup, is_consumed, "left_anti"
    )


def build_offset_pushdown_filter(
    positions: DataFrame, offset_col: str = "msg_offset"
) -> str:
    """Build a Parquet pushdown predicate that keeps all rows at or after each ``next_offset``.

    Consecutive partition ids are grouped into ranges that share their minimum offset. This keeps
    the predicate small for any partition count, but may let some earlier rows through. It uses at
    most 100,000 positions and the 256 longest ranges. Other partitions are scanned in full.
    """
    by_partition = positions.select("partition_id", "next_offset").orderBy(
        "partition_id"
    )
    rows = by_partition.take(_MAX_PUSHDOWN_POSITIONS)
    range_size = len(rows) // _POSITION_RANGES + 1
    # Gaps and islands: partition id minus list index is constant within a consecutive run.
    runs = groupby(
        enumerate(rows), lambda item: (item[1][0] - item[0], item[0] // range_size)
    )
    ranges = sorted(
        ([position for _, position in run] for _, run in runs), key=len, reverse=True
    )
    predicates = [
        f"({offset_col} >= {min(start for _, start in members)}L "
        f"OR partition_id < {members[0][0]}L OR partition_id > {members[-1][0]}L)"
        for members in ranges[: 4 * _POSITION_RANGES]
    ]
    return " AND ".join(predicates) or "true"


def consumer_lag(source: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute lag per consumer and source partition, counting distinct unconsumed messages.

    To avoid replicating messages per consumer, they are pre-aggregated into offset blocks. A
    running total from the end of the log covers the blocks after a committed offset, and only the
    block containing that offset is joined at message level.
    """
    keys = ["consumer_id", "partition_id"]
    start_offset = coalesce("next_offset", lit(_MIN_OFFSET))
    consumers = commits.select("consumer_id")
    partitions = source.select("partition_id")
    positions = materialize(
        build_report_grid(consumers.distinct(), partitions.distinct())
        .join(get_committed_offsets(commits), keys, "left")
        .withColumn("block", _descending_block_id(start_offset))
    )
    min_offsets = positions.groupBy("partition_id").agg(
        F.min(start_offset).alias("next_offset")
    )
    unconsumed = materialize(
        filter_from_offsets(source, min_offsets)
        .select("partition_id", "msg_offset", "ts", payload_size().alias("size"))
        .distinct()
    ).withColumn("block", _descending_block_id(col("msg_offset")))
    lag_aggs = [
        count("*").alias("lag_messages"),
        sum_or_zero("size").alias("lag_bytes"),
        F.min("ts").alias("oldest_ts"),
    ]

    current_block_lag = (
        unconsumed.join(broadcast_if_small(positions), ["partition_id", "block"])
        .filter(col("msg_offset") >= start_offset)
        .groupBy(*keys, "next_offset")
        .agg(*lag_aggs)
    )
    blocks = unconsumed.groupBy("partition_id", "block").agg(
        lit(1).alias("is_block"), *lag_aggs
    )
    position_markers = positions.withColumn("is_block", lit(0))
    later_blocks_lag = running(
        materialize(blocks.unionByName(position_markers, allowMissingColumns=True)),
        ["partition_id"],
        ["block", "is_block"],
        lag_messages=running_sum("lag_messages"),
        lag_bytes=running_sum("lag_bytes"),
        oldest_ts=running_min("oldest_ts"),
    ).filter(col("is_block") == 0)
    return (
        current_block_lag.unionByName(
            later_blocks_lag.select(current_block_lag.columns)
        )
        .groupBy(*keys, "next_offset")
        .agg(
            *totals("lag_messages", "lag_bytes"), F.min("oldest_ts").alias("oldest_ts")
        )
    )


def bitmap_base_offset() -> Column:
    """Return ``base``, the first offset of the 64-bit bitmap word containing ``msg_offset``."""
    return floor_to_multiple(col("msg_offset"), 64).alias("base")


def offset_bitmask() -> Column:
    """Return the bitmask for ``msg_offset`` within its bitmap word."""
    return expr("shiftleft(1L, int(pmod(msg_offset, 64)))")


def offset_gaps(
    messages: DataFrame, log_keys: Sequence[str] = ("partition_id",)
) -> DataFrame:
    """Return the missing offset ranges between the first and last fetched offset of each log.

    Offsets are packed into 64-bit bitmaps before the shuffle, which also deduplicates them. A gap
    ends at every set bit that does not directly follow another.
    """
    base, bits = col("base"), col("bits")
    bitmaps = materialize(
        messages.groupBy(*log_keys, bitmap_base_offset()).agg(
            bit_or(offset_bitmask()).alias("bits")
        )
    )
    with_previous = running(
        bitmaps,
        log_keys,
        ["base"],
        before_word=running_max(base + _highest_set_bit(bits), before=True),
    )
    run_starts = bits.bitwiseAND(bitwise_not(shiftleft(bits, 1)))
    runs = with_previous.withColumn(
        "bit", explode(sequence(lit(0), _highest_set_bit(run_starts)))
    ).filter(getbit(run_starts, "bit") == 1)
    lower_bits = expr("bits & ~shiftleft(-1L, bit)")
    prev_offset = when(lower_bits != 0, base + _highest_set_bit(lower_bits)).otherwise(
        col("before_word")
    )
    next_offset = base + col("bit")
    return runs.filter(prev_offset + 1 < next_offset).select(
        *log_keys,
        (prev_offset + 1).alias("first_missing"),
        (next_offset - 1).alias("last_missing"),
        (next_offset - prev_offset - 1).alias("n_missing"),
    )


def delivery_coverage(expected: DataFrame, log: DataFrame) -> DataFrame:
    """Count the ``expected`` offsets per partition that were written zero, one or multiple times.

    ``n_unknown`` counts logged offsets that were not expected. ``first_unserved`` is the lowest
    expected offset without a write, where a backfill would start.
    """
    keys = ["partition_id", "msg_offset"]
    combined = expected.select(*keys, lit(True).alias("is_due")).unionByName(
        log.select(*keys, lit(False).alias("is_due"), "write_ts"),
        allowMissingColumns=True,
    )
    positions = combined.groupBy(*keys).agg(
        bool_or("is_due").alias("is_due"),
        bool_or(~col("is_due")).alias("was_read"),
        count("write_ts").alias("writes"),
    )
    is_expected = col("is_due")
    was_read = col("was_read")
    writes = col("writes")
    return positions.groupBy("partition_id").agg(
        count_if(is_expected).alias("n_due"),
        count_if(is_expected & ~was_read).alias("n_unread"),
        count_if(is_expected & was_read & (writes == 0)).alias("n_unwritten"),
        count_if(is_expected & (writes == 1)).alias("n_once"),
        count_if(is_expected & (writes > 1)).alias("n_repeated"),
        count_if(~is_expected).alias("n_unknown"),
        F.min(when(is_expected & (writes == 0), col("msg_offset"))).alias(
            "first_unserved"
        ),
    )


def _descending_block_id(offset: Column) -> Column:
    """Return a block id that decreases as offsets increase."""
    return bitwise_not(floor_to_multiple(offset, _LAG_BLOCK_SIZE))


def _highest_set_bit(bits: Column) -> Column:
    return length(F.bin(bits)) - 1
