"""Split texts into stretches so that identical byte windows always hash to the same bucket.

The *anchor* of a window is its minimizer: the n-gram with the smallest hash, which depends only on
the window's bytes. A *stretch* is a run of consecutive windows with the same anchor, and its
*bucket* is that n-gram's hash. Every window of every text belongs to exactly one stretch.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from topicyard.llm.batches import flatten_to_bytes, map_text_batches, mix64, run_starts
from topicyard.llm.documents import TEXT_KEY
from topicyard.llm.screening import join_sparse
from topicyard.operators.joins import materialize_lookup
from topicyard.workspace import Scratch

MIN_WINDOW = 8

_MAX_GRAM = 64
_CHUNK_SIZE = 1 << 16
# ``lead`` is the anchor's offset in the stretch. Periodic text repeats the same stretch every
# ``n_windows`` bytes; these repeats are collapsed into one row and counted in ``copies``.
_LOCATION_SCHEMA = "doc_id BIGINT, text_hash BIGINT, start INT, n_windows INT, lead INT, copies INT, bucket BIGINT"


def shared_stretches(docs: DataFrame, window: int, scratch: Scratch) -> DataFrame:
    """Return the stretches whose bucket occurs more than once, with their ``bytes``.

    ``docs`` must have the ``TEXT_KEY`` columns and a binary ``text`` column. Buckets are counted
    before any bytes are extracted, because most of a corpus is not duplicated.
    """
    locations = scratch.store(
        map_text_batches(
            docs, partial(_locate_stretches, window=window), _LOCATION_SCHEMA
        )
    )
    shared_buckets = (
        locations.groupBy("bucket").agg(F.sum("copies").alias("n")).filter("n > 1")
    )
    # Materialize first: joining directly to the aggregate would prevent splitting skewed buckets.
    shared_buckets = materialize_lookup(shared_buckets.select("bucket"))
    location = struct("start", "n_windows", "lead", "copies", "bucket")
    locations_by_text = scratch.store(
        locations.join(shared_buckets, "bucket", "left_semi")
        .groupBy(*TEXT_KEY)
        .agg(collect_set(location).alias("places"))
    )

    def with_bytes(location):
        size = location["n_windows"] + (window - 1)
        return location.withField(
            "bytes", substring("text", location["start"] + 1, size)
        )

    return join_sparse(docs, locations_by_text, TEXT_KEY).select(
        *TEXT_KEY, inline(transform("places", with_bytes))
    )


def subdivide(stretches: DataFrame, window: int, width: int) -> DataFrame:
    """Split stretches into parts of up to ``width`` windows and assign finer-grained buckets.

    Windows are grouped by how far they start before the anchor. All windows in a part share
    ``window - width + 1`` bytes, whose hash refines the bucket, so identical windows still share a
    bucket. ``shift`` is the part's offset in its stretch.
    """
    lead, min_lead = col("lead"), col("nearest")
    last_lead = lead - (length("bytes") - window)
    parts = stretches.withColumn(
        "nearest", explode(sequence(last_lead - last_lead % width, lead, lit(width)))
    )
    start_lead = least(min_lead + (width - 1), lead)
    end_lead = greatest(min_lead, last_lead)
    shared_bytes = substring("bytes", lead - min_lead + 1, window - width + 1)
    return parts.withColumns(
        {
            "bucket": xxhash64("bucket", min_lead, shared_bytes),
            "bytes": substring(
                "bytes", lead - start_lead + 1, start_lead - end_lead + window
            ),
            "lead": start_lead,
            "shift": lead - start_lead,
        }
    ).drop("nearest")


def _locate_stretches(batch: pa.RecordBatch, window: int) -> dict:
    """Return the locations of all stretches in a batch of texts."""
    data, offsets = flatten_to_bytes(batch["text"])
    ngram_size = min(_MAX_GRAM, max(MIN_WINDOW, 1 << (window // 4).bit_length() - 1))
    starts, anchors = _anchor_runs(data, window, ngram_size)

    # The texts were concatenated for the scan, so keep only windows inside the anchor's own text.
    row_ids = np.searchsorted(offsets, anchors, "right") - 1
    ends = np.minimum(
        np.append(starts, len(data))[1:], offsets[row_ids + 1] - window + 1
    )
    starts = np.maximum(starts, offsets[row_ids])
    row_ids, starts, ends, anchors = (
        a[starts < ends] for a in (row_ids, starts, ends, anchors)
    )

    buckets = np.zeros(len(anchors), np.uint64)
    for offset in range(0, ngram_size, 8):
        buckets = mix64(buckets + _sliding_uint64_view(data)[anchors + offset])
    sizes, leads = ends - starts, anchors - starts

    is_repeat = np.zeros(len(starts), bool)
    is_repeat[1:] = np.all(
        [a[1:] == a[:-1] for a in (row_ids, buckets, sizes, leads)], axis=0
    )
    raw = data.tobytes()
    is_repeat[is_repeat] = [
        raw[start - size : start + window - 1] == raw[start : start + size + window - 1]
        for start, size in zip(starts[is_repeat].tolist(), sizes[is_repeat].tolist())
    ]
    first_indices = np.flatnonzero(~is_repeat)
    return {
        **{name: batch[name].take(row_ids[first_indices]) for name in TEXT_KEY},
        "start": (starts - offsets[row_ids])[first_indices],
        "n_windows": sizes[first_indices],
        "lead": leads[first_indices],
        "copies": np.diff(first_indices, append=len(starts)),
        "bucket": buckets[first_indices].view(np.int64),
    }


def _anchor_runs(
    data: np.ndarray, window: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and anchor positions of each run of windows that share an anchor."""
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    for base in range(0, len(data) - window + 1, _CHUNK_SIZE):
        chunk_anchors = _anchors(
            data[base : base + _CHUNK_SIZE + window - 1], window, ngram_size
        )
        first_indices = run_starts(chunk_anchors)
        starts.append(first_indices + base)
        anchors.append(chunk_anchors[first_indices].astype(np.int64) + base)
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    first_indices = run_starts(anchors)
    return starts[first_indices], anchors[first_indices]


def _anchors(data: np.ndarray, window: int, ngram_size: int) -> np.ndarray:
    """Return the position of each window's minimizer, taking the leftmost on ties."""
    keys = mix64(_sliding_uint64_view(data).copy())
    span = 8
    while span < ngram_size:
        keys = keys[:-span] * (2 * span + 1) + keys[span:]
        span *= 2
    keys = keys & 0xFFFFFFFF00000000 | np.arange(len(keys), dtype=np.uint64)
    span = 1
    ngrams_per_window = window - ngram_size + 1
    while span < ngrams_per_window:
        step = min(span, ngrams_per_window - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span += step
    return keys.astype(np.uint32)


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view that reads the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
