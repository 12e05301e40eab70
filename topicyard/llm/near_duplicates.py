"""Cluster near-duplicate documents with min-max LSH, verified on their full shingle sets.

The algorithm avoids all-pairs comparison within buckets:

1. Documents with identical shingle sets are deduplicated, keeping the lowest id.
2. Each member of an LSH bucket is compared with one leader. This resolves most buckets in linear
   time, regardless of size.
3. A bucket whose other members still span several components may contain undetected matches, or
   just shared boilerplate. Its documents are re-bucketed by their rarest shingles, which loses no
   matches (the prefix and positional filters of Xiao, Wang, Lin and Yu, 2008). More leaders are
   sampled from outside each bucket's largest component and compared across components, until no
   members remain outside it.

Per-bucket aggregates are materialised before being joined back to the members, so that the join is
either a broadcast or one where adaptive query execution can split a skewed bucket. The shingle set
of a leader with very many followers is replicated across several tasks.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    nvl2,
    rank,
    struct,
)

from topicyard.llm.batches import (
    Batches,
    map_batches,
    map_text_batches,
    sizes_to_offsets,
    split_batches,
)
from topicyard.llm.components import connected_components
from topicyard.llm.documents import select_clean_texts, uniform
from topicyard.llm.minmax import MinMaxHash, shingle_sets
from topicyard.llm.screening import join_wide_lookup, join_sparse
from topicyard.operators.joins import broadcast_if_small, materialize_lookup
from topicyard.workspace import Scratch, materialize

_INITIAL_LEADERS = 32
_LEADER_GROWTH_FACTOR = 8


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    hashing: MinMaxHash = MinMaxHash(),
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in the connected component)
    and ``kept`` (whether the two ids are equal) for each row. Rows with a null id or no words are
    never matched and are kept. Duplicate rows get the same result. An id shared by different texts
    may be matched through any of them.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    docs = select_clean_texts(docs)
    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        compute_signatures = partial(
            _compute_signatures, shingle_words=shingle_words, hashing=hashing
        )
        schema = (
            "doc_id BIGINT, n_shingles BIGINT, digest BINARY, buckets ARRAY<BIGINT>"
        )
        signatures = scratch.store(map_text_batches(docs, compute_signatures, schema))
        distinct_sets = scratch.store(
            signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
            .groupBy("digest", "buckets")
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        )
        labels = _cluster_similar_sets(
            docs, distinct_sets, shingle_words, min_jaccard, scratch
        )

        canonical_ids = distinct_sets.filter("copies > 1").select(
            "digest", col("doc_id").alias("original")
        )
        result = (
            signatures.join(broadcast_if_small(canonical_ids), "digest", "left")
            .withColumn(
                "high", nvl2("doc_id", coalesce("original", "doc_id"), lit(None))
            )
            .join(broadcast_if_small(labels), "high", "left")
            .select(
                "doc_id", "n_shingles", coalesce("low", "high").alias("component_id")
            )
        )
        return materialize(
            result.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that :func:`near_duplicates` marks as ``kept``, unchanged.

    Rows sharing an id are deduplicated to the one that sorts first. They are compared as strings,
    which works for any column type.
    """
    clusters = near_duplicates(docs, **options).filter("doc_id IS NOT NULL")
    status_by_id = clusters.groupBy("doc_id").agg(
        bool_and("kept").alias("kept"), count("*").alias("n")
    )
    affected_ids = materialize(status_by_id.filter("NOT kept OR n > 1"))
    unaffected_docs = join_sparse(
        docs, affected_ids.select("doc_id"), ["doc_id"], "left_anti"
    )
    duplicate_ids = affected_ids.filter("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    duplicate_groups = join_sparse(
        docs, duplicate_ids, ["doc_id"], "left_semi"
    ).groupBy("doc_id")
    min_row = min_by(struct("*"), struct("*").cast("string"))
    return unaffected_docs.union(
        duplicate_groups.agg(min_row.alias("row")).select("row.*")
    )


def _cluster_similar_sets(
    docs: DataFrame,
    distinct_sets: DataFrame,
    shingle_words: int,
    min_jaccard: Fraction,
    scratch: Scratch,
) -> DataFrame:
    """Map each distinct set's id (``high``) to its component id (``low``), where they differ."""
    doc_buckets = distinct_sets.select("doc_id", explode("buckets").alias("bucket"))
    leaders = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    leaders = materialize_lookup(leaders.filter("leader < last").drop("last"))
    members = scratch.store(doc_buckets.join(leaders, "bucket"))
    member_ids = materialize(members.select("doc_id").distinct())
    candidates = join_sparse(docs, member_ids, ["doc_id"], "left_semi")
    pack_sets = partial(_pack_shingle_sets, shingle_words=shingle_words)
    sets = scratch.store(
        map_text_batches(candidates, pack_sets, "doc_id BIGINT, shingles BINARY")
    )

    followers = members.filter("doc_id > leader")
    pairs = scratch.store(followers.select("leader", "doc_id").distinct())
    labels = connected_components(
        _verify_candidate_pairs(pairs, sets, min_jaccard), scratch
    )

    unresolved_ids = materialize_lookup(
        _filter_multi_component_buckets(followers, labels).select("doc_id").distinct()
    )
    if unresolved_ids.isEmpty():
        return labels
    pending = scratch.store(
        _build_prefix_filter_buckets(
            sets.join(unresolved_ids, "doc_id", "left_semi"), min_jaccard
        )
    )
    n_leaders = _INITIAL_LEADERS
    while not (
        unresolved := scratch.store(_filter_multi_component_buckets(pending, labels))
    ).isEmpty():
        is_leader = (col("component") != col("largest")) & (
            uniform("doc_id") * col("n_outside") < n_leaders
        )
        pairs = scratch.store(
            _generate_candidate_pairs(
                unresolved.filter(is_leader), unresolved, min_jaccard
            )
        )
        edges = scratch.store(_verify_candidate_pairs(pairs, sets, min_jaccard))
        if not edges.isEmpty():
            labels = connected_components(labels.union(edges), scratch)
        pending = unresolved.filter(~is_leader).select(pending.columns)
        n_leaders *= _LEADER_GROWTH_FACTOR
    return labels


def _filter_multi_component_buckets(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Adds each member's ``component``, the bucket's ``largest`` component and ``n_outside``, the
    number of members outside it.
    """
    members = members.join(
        broadcast_if_small(labels.toDF("doc_id", "component")), "doc_id", "left"
    ).withColumn("component", coalesce("component", "doc_id"))
    bucket_stats = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "component"))["component"].alias("largest"),
            (F.sum("count") - F.max("count")).alias("n_outside"),
        )
    )
    return members.join(
        materialize_lookup(bucket_stats.filter("n_outside > 0")), "bucket"
    )


def _build_prefix_filter_buckets(sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Bucket sets by shingle so each similar pair shares the bucket of its rarest common shingle.

    ``rest`` counts the set's shingles that rank at least as frequent as the bucket's, which is an
    upper bound on the overlap of such a pair.
    """
    shingles = map_batches(
        sets, _unpack_shingle_sets, "doc_id BIGINT, size BIGINT, bucket BIGINT"
    )
    shared_shingles = materialize_lookup(
        shingles.groupBy("bucket").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        desc("count"), desc("bucket")
    )
    frequency_rank = rank().over(frequency_window).cast("bigint")
    return (
        shingles.join(shared_shingles, "bucket")
        .select("bucket", "doc_id", "size", frequency_rank.alias("rest"))
        .filter(
            col("rest") * min_jaccard.denominator >= col("size") * min_jaccard.numerator
        )
    )


def _generate_candidate_pairs(
    leaders: DataFrame, members: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Pair leaders with same-bucket members of other components that pass the positional filter.

    Pairs are deduplicated, even if both documents are leaders or they share several buckets.
    """
    leaders = leaders.select(
        "bucket", struct("doc_id", "component", "size", "rest").alias("l")
    )
    max_overlap = least("rest", "l.rest")
    return (
        members.join(leaders, "bucket")
        .filter(col("component") != col("l.component"))
        .filter(_is_similar(max_overlap, col("size") + col("l.size"), min_jaccard))
        .groupBy(greatest("doc_id", "l.doc_id"), least("doc_id", "l.doc_id"))
        .agg(F.min("l.doc_id").alias("leader"), F.max("doc_id").alias("doc_id"))
        .select("leader", "doc_id")
    )


def _is_similar(overlap, sum_of_sizes, min_jaccard: Fraction):
    """Check the Jaccard threshold using integer arithmetic. Accepts columns or scalars."""
    return (
        overlap * min_jaccard.denominator
        >= (sum_of_sizes - overlap) * min_jaccard.numerator
    )


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return edges for materialised (``leader``, ``doc_id``) pairs whose full sets are similar."""
    id_cols = "leader", "doc_id"

    def is_similar_pair(a: bytes, b: bytes) -> bool:
        merged = np.sort(np.frombuffer(a + b, np.uint64))
        return _is_similar(
            np.count_nonzero(merged[1:] == merged[:-1]), len(merged), min_jaccard
        )

    def filter_similar_pairs(batches: Batches):
        for batch in split_batches(batches, "a"):
            is_match = map(
                is_similar_pair, batch["a"].to_pylist(), batch["b"].to_pylist()
            )
            is_match = np.fromiter(is_match, bool)
            yield {name: batch[name].filter(is_match) for name in id_cols}

    with_leader_set = join_wide_lookup(
        pairs, sets.toDF("leader", "a"), "leader", spread_by="doc_id"
    )
    with_both_sets = with_leader_set.join(sets.toDF("doc_id", "b"), "doc_id")
    return map_batches(
        with_both_sets, filter_similar_pairs, "leader BIGINT, doc_id BIGINT"
    ).select(greatest(*id_cols).alias("high"), least(*id_cols).alias("low"))


def _compute_signatures(
    batch: pa.RecordBatch, shingle_words: int, hashing: MinMaxHash
) -> dict:
    sets = shingle_sets(batch["text"], shingle_words)
    offsets = sizes_to_offsets(np.full(len(sets), hashing.bands))
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": [len(shingles) for shingles in sets],
        "digest": [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
        "buckets": pa.ListArray.from_arrays(offsets, hashing.buckets(sets).ravel()),
    }


def _pack_shingle_sets(batch: pa.RecordBatch, shingle_words: int) -> dict:
    sets = shingle_sets(batch["text"], shingle_words)
    return {
        "doc_id": batch["doc_id"],
        "shingles": [shingles.tobytes() for shingles in sets],
    }


def _unpack_shingle_sets(batches: Batches):
    for batch in split_batches(batches, "shingles"):
        sets = [
            np.frombuffer(packed, np.int64) for packed in batch["shingles"].to_pylist()
        ]
        sizes = np.array([len(shingles) for shingles in sets])
        yield {
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), sizes),
            "size": np.repeat(sizes, sizes),
            "bucket": np.concatenate(sets),
        }
