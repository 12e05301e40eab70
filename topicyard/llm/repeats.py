"""Find and remove repeated passages in a corpus using suffix arrays.

A single suffix array would be many times the size of the corpus. Instead, suffixes are partitioned
so that any two with ``min_bytes`` in common share a bucket (:mod:`.stretches`). Identical stretches
are pre-aggregated before the shuffle, so duplicates collapse into one entry. Each bucket then gets
an enhanced suffix array, whose interval tree gives its maximal repeats (:mod:`.suffix_array`).
A bucket with too many distinct stretches is subdivided recursively. Hashes are used only for
partitioning; repeats are found by exact byte comparison.

Texts are UTF-8 bytes, null is treated as empty, and a repeat never crosses a document boundary.
Every row is a separate text: duplicate rows count as repeats, and ids may be null.
"""

import hashlib
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    format_string,
    greatest,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    struct,
    unhex,
    when,
    zip_with,
)

from topicyard.llm.batches import (
    Batches,
    Tokens,
    map_batches,
    map_text_batches,
    sizes_to_offsets,
    split_batches,
)
from topicyard.llm.documents import (
    TEXT_KEY,
    merge_spans,
    text_key_columns,
    select_clean_texts,
)
from topicyard.llm.maximal import maximal_repeats
from topicyard.llm.screening import join_sparse
from topicyard.llm.stretches import MIN_WINDOW, shared_stretches, subdivide
from topicyard.llm.suffix_array import anchored_repeats
from topicyard.operators.joins import materialize_lookup
from topicyard.workspace import Scratch, materialize

MAX_BUCKET = 1024

_FAN_OUT = 8
_ROWS_PER_BATCH = 10_000
_WORD_CODE = np.dtype("<u4")

# A repeat found in a bucket: its bytes, and the (variant, offset) of each occurrence. A variant is
# the digest of a distinct stretch.
_Repeat = tuple[bytes, set[tuple[bytes, int]]]
# Converts a bucket's repeats into rows of (variant, offset, length, piece).
_RepeatReporter = Callable[[Iterable[_Repeat]], Iterator[tuple]]


def repeat_groups(
    docs: DataFrame, min_bytes: int, max_bucket_size: int = MAX_BUCKET
) -> DataFrame:
    """Find maximal repeats of at least ``min_bytes``, with one row per occurrence in the corpus.

    Returns ``repeat_id``, ``length``, ``n_occurrences``, ``doc_id`` and the byte offset ``start``.
    No repeat can be extended on either side without losing an occurrence. Every repeated substring
    of ``min_bytes`` is contained in a group with exactly its occurrences, so all repeated bytes are
    covered. A repeat that only chains more frequent repeats may be omitted, because n
    near-duplicates can produce O(n^2) of them.
    """
    with Scratch(docs.sparkSession, "repeats") as scratch:
        matches = _find_repeats(
            _keyed_bytes(docs), min_bytes, max_bucket_size, _report_occurrences, scratch
        )
        last_start = col("start") + (col("copies") - 1) * col("n_windows")
        start_offsets = explode(sequence("start", last_start, "n_windows"))
        pieces = scratch.store(
            matches.select("piece", "length", *TEXT_KEY, start_offsets.alias("at"))
        )
        groups = maximal_repeats(pieces, _keyed_bytes(docs), min_bytes, scratch)
        return materialize(
            groups.select(F.hex("piece").alias("repeat_id"), *groups.columns[1:])
        )


def remove_repeats(
    docs: DataFrame, min_bytes: int, max_bucket_size: int = MAX_BUCKET
) -> DataFrame:
    """Remove every byte covered by a repeated substring of at least ``min_bytes``.

    All occurrences are removed, including overlapping ones and those within a single text. Returns
    for each row:

    - ``doc``: the original row, as a struct;
    - ``spans``: the maximal removed runs, as sorted byte ranges [``start``, ``end``);
    - ``kept_bytes``: the exact remaining bytes;
    - ``kept_text``: the same without partially removed characters; null if the text was null.

    ``max_bucket_size`` limits the stretches a task holds at once. It does not affect the result.
    """
    spans = _repeated_spans(_keyed_bytes(docs), min_bytes, max_bucket_size)
    df = docs.select(*text_key_columns(), struct("*").alias("doc"))
    df = join_sparse(df, spans, TEXT_KEY, "left").select(
        "doc",
        coalesce("spans", array()).alias("spans"),
        _to_utf8_bytes("doc.text").alias("bytes"),
    )
    is_unchanged = size("spans") == 0
    return df.select(
        "doc",
        "spans",
        _remove_spans(whole_characters=False).cast("binary").alias("kept_bytes"),
        when(is_unchanged, col("doc.text"))
        .otherwise(_remove_spans(whole_characters=True))
        .alias("kept_text"),
    )


def repeated_words(
    docs: DataFrame, min_words: int, max_bucket_size: int = MAX_BUCKET
) -> DataFrame:
    """Find every word covered by a repeated sequence of at least ``min_words`` words.

    Words are split on ASCII whitespace; word length and spacing are ignored. Returns one row per
    ``TEXT_KEY`` that has such words, with ``spans``: their maximal runs, as sorted word index
    ranges [``start``, ``end``). Words are compared by 32-bit hashes, so there are no false
    negatives, and different words at the same position collide about once in four billion times.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    _, text_hash = text_key_columns()
    schema = "doc_id BIGINT, text_hash BIGINT, text BINARY"
    encoded_docs = map_text_batches(
        select_clean_texts(docs, text_hash), _hash_words, schema
    )
    return _repeated_spans(
        encoded_docs, min_words, max_bucket_size, unit=_WORD_CODE.itemsize
    )


def _hash_words(batch: pa.RecordBatch) -> dict:
    """Encode each text as the concatenation of its word hashes."""
    words = Tokens.words(batch["text"])
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.array(
        [xxhash.xxh32_intdigest(word) for word in vocabulary], _WORD_CODE
    )[words.ids]
    offsets = sizes_to_offsets(np.bincount(words.owners, minlength=len(batch)))
    return {
        **{name: batch[name] for name in TEXT_KEY},
        "text": [word_hashes[start:end].tobytes() for start, end in pairwise(offsets)],
    }


def _repeated_spans(
    keyed_docs: DataFrame, min_units: int, max_bucket_size: int, unit: int = 1
) -> DataFrame:
    """Materialize the ``spans`` of each text that has repeats, in whole units of ``unit`` bytes."""
    with Scratch(keyed_docs.sparkSession, "repeats") as scratch:
        matches = _find_repeats(
            keyed_docs,
            min_units * unit,
            max_bucket_size,
            _report_outermost_occurrences,
            scratch,
        )
        end = col("start") + col("length") + (col("copies") - 1) * col("n_windows")
        spans = matches.select(
            *TEXT_KEY,
            ceil(col("start") / unit).cast("int").alias("start"),
            floor(end / unit).cast("int").alias("end"),
        )
        return materialize(
            merge_spans(spans, TEXT_KEY)
            .groupBy(*TEXT_KEY)
            .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
        )


def _to_utf8_bytes(text_col: str) -> Column:
    return coalesce(text_col, lit("")).cast("binary")


def _keyed_bytes(docs: DataFrame) -> DataFrame:
    return docs.select(*text_key_columns(), _to_utf8_bytes("text").alias("text"))


def _remove_spans(*, whole_characters: bool) -> Column:
    """Return the ``bytes`` column as a string, with the ranges in ``spans`` removed."""
    starts = concat(array(lit(0)), col("spans.end"))
    ends = concat(col("spans.start"), array(F.length("bytes")))

    def align_to_char_boundary(offset: Column, step: int) -> Column:
        """Return the nearest offset in direction ``step`` that is not a UTF-8 continuation byte."""
        candidates = [greatest(offset + step * n, lit(0)) for n in range(4)]
        is_continuation = [
            F.substring("bytes", pos + 1, 1).between(b"\x80", b"\xbf")
            for pos in candidates
        ]
        return coalesce(
            *(when(~flag, pos) for flag, pos in zip(is_continuation, candidates)),
            offset,
        )

    def extract_segment(start: Column, end: Column) -> Column:
        if whole_characters:
            start = align_to_char_boundary(start, 1)
            end = align_to_char_boundary(end, -1)
        return F.substring("bytes", start + 1, end - start).cast("string")

    return array_join(zip_with(starts, ends, extract_segment), "")


def _find_repeats(
    keyed_docs: DataFrame,
    min_bytes: int,
    max_bucket_size: int,
    report: _RepeatReporter,
    scratch: Scratch,
) -> DataFrame:
    """Find repeats, convert them to rows with ``report`` and join them to their stretches."""
    if min_bytes < MIN_WINDOW:
        raise ValueError(f"min_bytes must be at least {MIN_WINDOW}")
    variant_hash = unhex(
        md5(concat(format_string("%d ", "lead").cast("binary"), "bytes"))
    )
    scan_fn = partial(_scan_buckets, min_bytes=min_bytes, report=report)

    def search_stretches(stretches: DataFrame, max_windows: int) -> DataFrame:
        """Add ``offset``, ``length`` and ``piece`` to stretches of up to ``max_windows``."""
        stretches = scratch.store(stretches.withColumn("variant", variant_hash))
        variants = scratch.store(
            stretches.groupBy("bucket", "variant", "lead", "bytes").agg(
                F.sum("copies").alias("copies")
            )
        )
        bucket_sizes = variants.groupBy("bucket").count()
        skewed_buckets = scratch.store(
            bucket_sizes.filter(col("count") > max_bucket_size).select("bucket")
        )
        if max_windows == 1 or skewed_buckets.isEmpty():
            matches = _map_sorted_buckets(variants, scan_fn)
        else:
            skewed_buckets = materialize_lookup(skewed_buckets)
            max_windows = math.ceil(max_windows / _FAN_OUT)
            splits = subdivide(
                variants.join(skewed_buckets, "bucket", "left_semi"),
                min_bytes,
                max_windows,
            )
            split_matches = search_stretches(
                splits.withColumnRenamed("variant", "parent"), max_windows
            ).select("parent", col("shift") + col("offset"), "length", "piece")
            matches = _map_sorted_buckets(
                variants.join(skewed_buckets, "bucket", "left_anti"), scan_fn
            ).union(split_matches)
        return stretches.drop("bytes").join(matches, "variant")

    matches = search_stretches(
        shared_stretches(keyed_docs, min_bytes, scratch), min_bytes
    )
    return matches.withColumn("start", col("start") + col("offset"))


def _map_sorted_buckets(
    variants: DataFrame, scan_fn: Callable[[Batches], Iterator[dict]]
) -> DataFrame:
    sorted_variants = variants.repartition("bucket").sortWithinPartitions("bucket")
    return map_batches(
        sorted_variants, scan_fn, "variant BINARY, offset INT, length INT, piece BINARY"
    )


def _scan_buckets(
    batches: Batches, min_bytes: int, report: _RepeatReporter
) -> Iterator[dict]:
    """Search each bucket for repeats. Input rows must be sorted by bucket."""
    columns = ("bucket", "variant", "lead", "bytes", "copies")
    rows = (
        row
        for batch in split_batches(batches, "bytes")
        for row in zip(*(batch[name].to_pylist() for name in columns))
    )
    matches = (
        row
        for _, bucket_rows in groupby(rows, itemgetter(0))
        for row in report(_bucket_repeats(bucket_rows, min_bytes))
    )
    while chunk := list(islice(matches, _ROWS_PER_BATCH)):
        yield dict(zip(("variant", "offset", "length", "piece"), zip(*chunk)))


def _bucket_repeats(bucket_rows: Iterable[tuple], min_bytes: int) -> Iterator[_Repeat]:
    # Cap duplicates at two entries: further copies do not change the shape of the interval tree.
    entries = [
        entry for _, *entry, copies in bucket_rows for _ in range(min(copies, 2))
    ]
    variants, anchor_offsets, strings = zip(*entries)
    for length, distance, members in anchored_repeats(
        strings, anchor_offsets, min_bytes
    ):
        start = anchor_offsets[members[0]] - distance
        occurrences = {
            (variants[member], anchor_offsets[member] - distance) for member in members
        }
        yield strings[members[0]][start : start + length], occurrences


def _report_occurrences(repeats: Iterable[_Repeat]) -> Iterator[tuple]:
    """Yield every occurrence with the digest of the repeat's bytes."""
    for substring, occurrences in repeats:
        digest = hashlib.blake2b(substring, digest_size=16).digest()
        for variant, offset in occurrences:
            yield variant, offset, len(substring), digest


def _report_outermost_occurrences(repeats: Iterable[_Repeat]) -> Iterator[tuple]:
    """Yield only occurrences not contained in another, which is sufficient for removal."""
    end_offsets = defaultdict(int)
    for substring, occurrences in repeats:
        for occurrence in occurrences:
            end_offsets[occurrence] = max(
                end_offsets[occurrence], occurrence[1] + len(substring)
            )
    max_end_by_variant = defaultdict(int)
    for (variant, offset), end in sorted(end_offsets.items()):
        if end > max_end_by_variant[variant]:
            max_end_by_variant[variant] = end
            yield variant, offset, end - offset, None
