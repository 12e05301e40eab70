"""Low-cost alternatives to a full audit: fingerprints, Bloom filters, samples and sketches.

Each summary is built from one side independently and can be merged by a sum or union, so partial
aggregation keeps the shuffle small.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    concat_ws,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    pmod,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from topicyard.functions.counts import totals
from topicyard.functions.payloads import payload_size
from topicyard.functions.times import micros_between, utc_date
from topicyard.operators.joins import broadcast_if_small
from topicyard.operators.reconcile import compute_balances
from topicyard.workspace import materialize

EMPTY_FINGERPRINT = "0:0:0:0:0"

_BLOOM_WORDS_PER_BLOCK = 4
_BLOOM_MESSAGES_PER_BLOCK = 8
_BUCKETS_PER_FREQUENT_PAYLOAD = 16


def fingerprints(messages: DataFrame) -> DataFrame:
    """Compute ``n_messages`` and an order-independent payload fingerprint (``print``) per topic.

    The fingerprint is the row count and the sums of the four 16-bit chunks of each payload hash.
    Unlike XOR, a sum detects a payload that is duplicated or lost twice. The accidental collision
    probability is about 1 in 2**64, and the sums cannot overflow below 2**47 messages.
    """
    count = F.count("*")
    chunk_sums = [
        F.sum(shiftright("hash", shift).bitwiseAND(0xFFFF)) for shift in (0, 16, 32, 48)
    ]
    return (
        messages.select("topic", _payload_hash().alias("hash"))
        .groupBy("topic")
        .agg(
            count.alias("n_messages"), concat_ws(":", count, *chunk_sums).alias("print")
        )
    )


def compare_fingerprints(
    source_fingerprints: DataFrame, target_fingerprints: DataFrame
) -> DataFrame:
    """Join both sides' :func:`fingerprints` by topic and mark matching topics as ``verified``."""

    def rename_for_side(df: DataFrame, side: str) -> DataFrame:
        return df.withColumnsRenamed(
            {"n_messages": f"n_{side}", "print": f"{side}_print"}
        )

    joined = rename_for_side(source_fingerprints, "source").join(
        rename_for_side(target_fingerprints, "target"), "topic", "full"
    )
    return (
        joined.select("topic", "n_source", "n_target", "source_print", "target_print")
        .fillna(0, ["n_source", "n_target"])
        .fillna(EMPTY_FINGERPRINT, ["source_print", "target_print"])
        .withColumn("verified", col("source_print") == col("target_print"))
    )


def build_bloom_filter(messages: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter over the topics and payloads in ``messages``.

    Each row is a 256-bit block for about eight messages, each of which sets two bits per word. This
    uses four bytes per message, with a false positive rate of about 1 in 10,000. The filter is a
    DataFrame, so it is not limited by the memory of a single machine.
    """
    n_blocks = max(1, math.ceil(messages.count() / _BLOOM_MESSAGES_PER_BLOCK))
    words = [
        bit_or(_bloom_mask(n)).alias(f"word{n}") for n in range(_BLOOM_WORDS_PER_BLOCK)
    ]
    blocks = _with_bloom_hashes(messages, n_blocks).groupBy("block").agg(*words)
    return blocks.withColumn("n_blocks", lit(n_blocks).cast("bigint"))


def find_definitely_missing(expected: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return ``n_source`` per topic and payload absent from a :func:`build_bloom_filter` result."""
    (n_blocks,) = bloom_filter.select("n_blocks").first() or (1,)
    word_matches = [
        col(f"word{n}").bitwiseAND(_bloom_mask(n)).eqNullSafe(_bloom_mask(n))
        for n in range(_BLOOM_WORDS_PER_BLOCK)
    ]
    return (
        _with_bloom_hashes(expected, n_blocks)
        .join(broadcast_if_small(bloom_filter.drop("n_blocks")), "block", "left")
        .filter(~reduce(and_, word_matches))
        .groupBy("topic", "payload")
        .agg(F.count("*").alias("n_source"))
    )


def sampled_balances(sides: DataFrame, fraction: float) -> DataFrame:
    """Compute exact balances for a ``fraction`` of the payloads, sampled by payload hash.

    Sampling is deterministic across both sides and reruns, so it cannot be mistaken for data loss.
    """
    if not 0 < fraction <= 1:
        raise ValueError("the fraction must be above 0 and at most 1")
    normalized_hash = shiftrightunsigned(_payload_hash(), 11) / 2.0**53
    return compute_balances(
        sides.filter(normalized_hash < fraction), "topic", "payload"
    )


def build_payload_sketches(targets: DataFrame) -> DataFrame:
    """Compute a count and HyperLogLog ``sketch`` (up to 16 KB) per topic and UTC ``msg_date``."""
    # Hash the payloads first because the sketch ignores empty values.
    payload_hash = when(isnotnull("payload"), xxhash64("payload"))
    return targets.groupBy("topic", utc_date("ts").alias("msg_date")).agg(
        F.count("*").alias("n_messages"),
        hll_sketch_agg(payload_hash, 14).alias("sketch"),
    )


def estimate_distinct_payloads(sketches: DataFrame) -> DataFrame:
    """Estimate distinct payloads per topic and ``period`` (a date or ``all``).

    ``sketches`` is the output of :func:`build_payload_sketches`.
    """
    periods = array(col("msg_date").cast("string"), lit("all"))
    estimate = hll_sketch_estimate(hll_union_agg("sketch", True))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("topic", "period")
        .agg(*totals("n_messages"), estimate.alias("approx_distinct"))
    )


def meter_quantiles(
    delivery_log: DataFrame, percents: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate ``payload_bytes`` and ``write_us`` percentiles per job, within 0.1% rank error."""
    metrics = delivery_log.filter(isnotnull("write_ts")).select(
        "job",
        payload_size().alias("payload_bytes"),
        micros_between("read_ts", "write_ts").alias("write_us"),
    )
    estimates = percentile_approx(
        "value", [percent / 100 for percent in percents], 1000
    )
    return (
        metrics.unpivot("job", ["payload_bytes", "write_us"], "measure", "value")
        .groupBy("job", "measure")
        .agg(
            F.count("*").alias("n_written"),
            F.max("value").alias("max_value"),
            *[estimates[i].alias(f"p{percent}") for i, percent in enumerate(percents)],
        )
    )


def frequent_payloads(messages: DataFrame, min_share: float) -> DataFrame:
    """Find exact heavy hitters with at least ``min_share`` of the ``n_total`` non-null payloads.

    The first pass counts rows per hash bucket. A frequent payload must be in a frequent bucket, and
    there are at most ``1 / min_share`` of those, so the second pass shuffles only a small fraction
    of the payloads.
    """
    if not 0 < min_share <= 1:
        raise ValueError("the share must be above 0 and at most 1")
    n_buckets = math.ceil(_BUCKETS_PER_FREQUENT_PAYLOAD / min_share)
    bucketed = messages.filter(isnotnull("payload")).select(
        "payload", pmod(xxhash64("payload"), lit(n_buckets)).alias("bucket")
    )
    bucket_counts = materialize(
        bucketed.groupBy("bucket").agg(F.count("*").alias("n_copies"))
    )
    is_frequent = col("n_copies") / col("n_total") >= min_share
    n_total = bucket_counts.agg(F.sum("n_copies")).scalar()
    frequent_buckets = bucket_counts.withColumn("n_total", n_total).filter(is_frequent)
    return (
        bucketed.join(broadcast_if_small(frequent_buckets.drop("n_copies")), "bucket")
        .groupBy("payload", "n_total")
        .agg(F.count("*").alias("n_copies"))
        .filter(is_frequent)
    )


def _payload_hash() -> Column:
    """Return a 64-bit payload hash that treats null as a distinct value."""
    return xxhash64("payload", isnull("payload"))


def _with_bloom_hashes(messages: DataFrame, n_blocks: int) -> DataFrame:
    message_hash = xxhash64("topic", "payload")
    return messages.withColumns(
        {"block": pmod(message_hash, lit(n_blocks)), "_bits": xxhash64(message_hash)}
    )


def _bloom_mask(word_index: int) -> Column:
    """Return a message's bitmask for one word: two bits, each selected by six bits of its hash."""
    bit_exprs = (
        f"shiftleft(1L, int((_bits >> {12 * word_index + shift}) & 63))"
        for shift in (0, 6)
    )
    return expr(" | ".join(bit_exprs))
