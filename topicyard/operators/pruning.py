"""Look up a few keys in a large table sorted by key hash, without a full scan."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright, xxhash64

from topicyard.operators.joins import broadcast_if_size_fits

# A function that filters the rows of a DataFrame.
RowFilter = Callable[[DataFrame], DataFrame]

HASH_ROW_BYTES = 16

_RANGE_BITS = 8
# Scanning a gap this narrow is cheaper than evaluating another range predicate on every row.
_NARROW_GAP = 1 << (64 - _RANGE_BITS - 1)


def key_hash(*keys: str) -> Column:
    return xxhash64(*keys).alias("key_hash")


def build_key_hash_filter(keys: DataFrame) -> RowFilter:
    """Build a filter that keeps rows whose ``key_hash`` appears in the materialized ``keys``.

    The hashes are summarized as at most 256 ranges for Parquet page skipping. A few keys produce
    point lookups, while many keys merge into a few wide ranges. A semi join then removes the false
    positives.
    """

    def filter_rows(df: DataFrame) -> DataFrame:
        bucket_stats = keys.groupBy(shiftright("key_hash", 64 - _RANGE_BITS)).agg(
            F.min("key_hash"), F.max("key_hash"), F.count("*")
        )
        ranges, n_keys = [], 0
        for _, low, high, count in sorted(bucket_stats.collect()):
            if ranges and low - ranges[-1][1] < _NARROW_GAP:
                low = ranges.pop()[0]
            ranges.append((low, high))
            n_keys += count
        hashes = broadcast_if_size_fits(
            keys.select("key_hash"), HASH_ROW_BYTES * n_keys
        )
        return df.filter(_build_range_predicate(ranges)).join(
            hashes, "key_hash", "left_semi"
        )

    return filter_rows


def _build_range_predicate(ranges: list[tuple[int, int]]) -> str:
    """Build a SQL binary search over sorted ranges, using comparisons that support pushdown."""
    if not ranges:
        return "false"
    if len(ranges) == 1:
        return "(key_hash >= {}L AND key_hash <= {}L)".format(*ranges[0])
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    split_point = f"{upper[0][0]}L"
    return (
        f"(key_hash < {split_point} AND {_build_range_predicate(lower)} "
        f"OR key_hash >= {split_point} AND {_build_range_predicate(upper)})"
    )
