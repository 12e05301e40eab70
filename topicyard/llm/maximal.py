"""Extend the repeat fragments found per bucket into maximal repeats across the whole corpus.

A bucket covers only short spans of text, so a long repeat is fragmented across several buckets.
Adjacent or overlapping fragments with the same occurrence pattern are merged. Each is then extended
in both directions by the bytes common to all its occurrences, with a larger context window on every
pass. The lexicographic minimum and maximum of the contexts determine their common prefix, so the
occurrences never need to be collected in a single task.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    collect_set,
    count,
    greatest,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from topicyard.llm.batches import Batches, map_batches, split_batches
from topicyard.llm.documents import TEXT_KEY, merge_spans
from topicyard.llm.screening import join_sparse
from topicyard.llm.suffix_array import common_prefix_length
from topicyard.operators.joins import materialize_lookup
from topicyard.workspace import Scratch

_CONTEXT_GROWTH_FACTOR = 16
_BATCH_BYTES = 1 << 22
# Groups fragments that occur in the same texts, at the same offsets from their first occurrence.
_OCCURRENCE_KEY = ("places", "n_occurrences")


def maximal_repeats(
    fragments: DataFrame, docs: DataFrame, reach: int, scratch: Scratch
) -> DataFrame:
    """Extend each fragment to the maximal repeat with the same occurrences, and deduplicate.

    ``fragments`` has one row per occurrence: ``piece`` (the fragment id), ``length``, the
    ``TEXT_KEY`` columns and the offset ``at``. ``docs`` has that key and a binary ``text``.
    ``reach`` is the initial context size in bytes on each side. Returns one row per occurrence,
    with the repeat's representative ``piece``, ``length`` and ``n_occurrences``, and the
    occurrence's ``doc_id`` and ``start``.
    """
    start, end = col("start"), col("end")
    base_offsets = fragments.groupBy("piece").agg(
        F.min(struct(*TEXT_KEY, "at"))["at"].alias("start")
    )
    occurrences = scratch.store(
        fragments.join(materialize_lookup(base_offsets), "piece").withColumn(
            "shift", col("at") - start
        )
    )
    shifts = occurrences.select("piece", *TEXT_KEY, "shift")

    def merge_and_store(spans: DataFrame) -> DataFrame:
        # A span that cannot be extended is maximal, so it contains every span it merges with.
        aggregates = F.min("piece").alias("piece"), bool_and("growing").alias("growing")
        return scratch.store(merge_spans(spans, _OCCURRENCE_KEY, *aggregates))

    repeats = merge_and_store(
        occurrences.groupBy("piece", "start", (start + col("length")).alias("end")).agg(
            F.sum(xxhash64(*TEXT_KEY, "shift").cast("decimal(28)")).alias("places"),
            count("*").alias("n_occurrences"),
            lit(True).alias("growing"),
        )
    )
    finished = repeats.filter("NOT growing")
    while not (active := repeats.filter("growing")).isEmpty():
        extensions = _common_context_lengths(
            shifts.join(active, "piece"), docs, reach, scratch
        )
        span_updates = {
            "start": start - col("before"),
            "end": end + col("after"),
            "growing": greatest("before", "after") == reach,
        }
        repeats = merge_and_store(
            active.join(extensions, "piece").withColumns(span_updates)
        )
        finished = finished.union(repeats.filter("NOT growing"))
        reach *= _CONTEXT_GROWTH_FACTOR
    return shifts.join(finished, "piece").select(
        "piece",
        (end - start).alias("length"),
        "n_occurrences",
        "doc_id",
        (start + col("shift")).alias("start"),
    )


def _common_context_lengths(
    occurrences: DataFrame, docs: DataFrame, reach: int, scratch: Scratch
) -> DataFrame:
    """Count the bytes ``before`` and ``after`` each ``piece`` that all its occurrences share."""
    span = struct(
        "piece", *((col(c) + col("shift")).alias(c) for c in ("start", "end"))
    )
    spans = occurrences.groupBy(*TEXT_KEY).agg(
        sort_array(collect_set(span)).alias("spans")
    )
    contexts = map_batches(
        join_sparse(docs, scratch.store(spans), TEXT_KEY).select("text", "spans"),
        partial(_extract_shared_context, reach=reach),
        "piece BINARY, before BINARY, after BINARY",
    )
    sides = ("before", "after")
    bounds = contexts.groupBy("piece").agg(
        *(array(F.min(s), F.max(s)).alias(s) for s in sides)
    )

    def compute_prefix_lengths(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            lengths = {
                s: [common_prefix_length(*pair) for pair in batch[s].to_pylist()]
                for s in sides
            }
            yield {"piece": batch["piece"], **lengths}

    return map_batches(
        bounds, compute_prefix_lengths, "piece BINARY, before INT, after INT"
    )


def _extract_shared_context(batches: Batches, reach: int) -> Iterator[dict]:
    """Yield the context shared by a fragment's occurrences in each text; ``before`` is reversed."""

    def iter_contexts(text: bytes, spans: list[dict]) -> Iterator[tuple]:
        for fragment_id, fragment_spans in groupby(spans, itemgetter("piece")):
            starts, ends = zip(*map(itemgetter("start", "end"), fragment_spans))
            before = _longest_common_prefix(
                text[max(pos - reach, 0) : pos][::-1] for pos in starts
            )
            yield fragment_id, before, _longest_common_prefix(
                text[pos : pos + reach] for pos in ends
            )

    rows = (
        row
        for batch in split_batches(batches)
        for doc in batch.to_pylist()
        for row in iter_contexts(**doc)
    )
    while chunk := list(islice(rows, max(1, _BATCH_BYTES // reach))):
        yield dict(zip(("piece", "before", "after"), zip(*chunk)))


def _longest_common_prefix(strings: Iterable[bytes]) -> bytes:
    return reduce(lambda a, b: a[: common_prefix_length(a, b)], strings)
