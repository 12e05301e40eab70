"""Bloom filter joins that avoid shuffling unmatched rows when the match rate is low.

The join keys of the smaller side go into a bounded-size Bloom filter, implemented with built-in
functions only. Its false positive rate is about 1 in 200 at three million keys, and approaches 100%
beyond a hundred million. The subsequent join is exact regardless.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from topicyard.llm.documents import join_null_safe
from topicyard.operators.joins import fits_broadcast

# The filter has at most this many rows of two longs, regardless of the number of keys.
_FILTER_CELLS = 1 << 20
_SPLITS_PER_SHUFFLE_PARTITION = 8


def prefilter_by_hash(
    df: DataFrame, build_side: DataFrame, key_hash: Column, how: str = "left_semi"
) -> DataFrame:
    """Filter ``df`` to rows whose 64-bit ``key_hash`` may occur in ``build_side``.

    ``df`` is not shuffled. With ``how="left_anti"``, returns rows whose hash is definitely absent.
    """
    cell_index = pmod(key_hash, lit(_FILTER_CELLS))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (20, 26, 32)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in bit_positions
    )
    bits = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
    bloom_filter = build_side.groupBy(cell_index.alias("cell")).agg(
        bit_or(bits).alias("bits")
    )
    might_contain = (cell_index == bloom_filter["cell"]) & (
        bloom_filter["bits"].bitwiseAND(bits) == bits
    )
    return df.join(broadcast(bloom_filter), might_contain, how)


def join_sparse(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join of a wide ``df`` to a materialized ``lookup``.

    A small lookup is broadcast. Otherwise only rows that pass its Bloom filter are shuffled; a join
    that preserves unmatched rows scans ``df`` a second time to recover the rest.
    """
    if fits_broadcast(lookup):
        return join_null_safe(df, broadcast(lookup), join_keys, how)
    key_hash = xxhash64(
        *(col(key).cast(lookup.schema[key].dataType) for key in join_keys)
    )
    joined = join_null_safe(
        prefilter_by_hash(df, lookup, key_hash), lookup.hint("merge"), join_keys, how
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        prefilter_by_hash(df, lookup, key_hash, "left_anti"), allowMissingColumns=True
    )


def join_wide_lookup(
    df: DataFrame, lookup: DataFrame, join_key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join a narrow, materialized ``df`` to a wide ``lookup``. Null keys never match.

    Most unreferenced lookup rows are filtered out before the shuffle. Hot keys are salted: their
    lookup rows are replicated, and ``df`` rows are assigned to replicas by hashing ``spread_by``.
    Adaptive query execution would not split these keys, as it detects skew from the size of the
    join input rather than the output.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_split = 1 + df.count() // (_SPLITS_PER_SHUFFLE_PARTITION * n_partitions)
    replica_counts = df.groupBy(join_key).agg(
        ceil(count("*") / rows_per_split).alias("_copies")
    )
    # Safe to broadcast: each hot key exceeds one split, so there are fewer hot keys than splits.
    hot_keys = broadcast(replica_counts.filter("_copies > 1"))
    n_replicas = coalesce("_copies", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(hot_keys, join_key, "left")
            .withColumn("_salt", salt)
            .drop("_copies")
        )

    filtered_lookup = prefilter_by_hash(
        lookup, df, xxhash64(col(join_key).cast(lookup.schema[join_key].dataType))
    )
    salted_lookup = add_salt(filtered_lookup, explode(sequence(lit(0), n_replicas - 1)))
    salted_df = add_salt(df, pmod(xxhash64(spread_by), n_replicas))
    return salted_df.join(salted_lookup.hint("merge"), [join_key, "_salt"], how).drop(
        "_salt"
    )
