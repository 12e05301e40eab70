"""Text statistics used by the quality rules and the quality model.

A word is a run of characters other than the space and U+0009 to U+000D. Lines end at U+000A, and
blank lines are ignored. Lengths are in code points. Null text is treated as empty.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, try_divide

from topicyard.llm.batches import Tokens, flatten_to_bytes, map_text_batches
from topicyard.llm.documents import select_clean_texts

REPEAT_WINDOW = 8

# Maps each output column to the characters it counts.
CHARACTER_COUNTS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": string.punctuation,
}
COUNTS = (
    "n_words",
    "word_chars",  # Characters in words.
    "n_distinct_words",
    "n_stutters",  # Words equal to the previous word.
    "n_repeat_words",  # Words in an n-gram (n = REPEAT_WINDOW) that repeats within the text.
    "n_lines",
    "n_dup_lines",  # Lines equal to an earlier line.
    *CHARACTER_COUNTS,
)


def text_counts(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Return ``doc_id``, ``passthrough_cols`` and all ``COUNTS`` for each row, in a single scan."""
    df = select_clean_texts(docs, *passthrough_cols)
    passthrough_schema = df.drop("text").schema
    passthrough_names = passthrough_schema.names

    def compute_counts(batch: pa.RecordBatch) -> dict:
        texts = batch["text"]
        counts = _word_counts(texts) | _line_counts(texts) | _character_counts(texts)
        return {name: batch[name] for name in passthrough_names} | counts

    return map_text_batches(
        df,
        compute_counts,
        ", ".join([passthrough_schema.toDDL(), *(f"{c} BIGINT" for c in COUNTS)]),
    )


def share(numerator: str, denominator: str) -> Column:
    """Return the ratio of two count columns, or 0 if the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def _word_counts(texts: pa.Array) -> dict:
    words, n_texts = Tokens.words(texts), len(texts)
    ids = _factorize_pairs(words.owners, words.ids)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    return {
        "n_words": np.bincount(words.owners, minlength=n_texts),
        "word_chars": np.bincount(words.owners, lengths, n_texts).astype(np.int64),
        "n_distinct_words": np.bincount(
            words.owners[_is_first_occurrence(ids)], minlength=n_texts
        ),
        "n_stutters": np.bincount(
            words.owners[1:][ids[1:] == ids[:-1]], minlength=n_texts
        ),
        "n_repeat_words": np.bincount(
            words.owners[_in_repeated_window(ids)], minlength=n_texts
        ),
    }


def _line_counts(texts: pa.Array) -> dict:
    lines = Tokens.of(pc.split_pattern(texts, "\n"))
    n_texts = len(texts)
    is_non_blank = ~pc.ascii_is_space(lines.vocabulary).to_numpy(zero_copy_only=False)[
        lines.ids
    ]
    row_indices = lines.owners[is_non_blank]
    is_duplicate = ~_is_first_occurrence(
        _factorize_pairs(row_indices, lines.ids[is_non_blank])
    )
    return {
        "n_lines": np.bincount(row_indices, minlength=n_texts),
        "n_dup_lines": np.bincount(row_indices[is_duplicate], minlength=n_texts),
    }


def _character_counts(texts: pa.Array) -> dict:
    data, offsets = flatten_to_bytes(texts)
    raw_bytes, counts = data.tobytes(), {}
    for name, characters in CHARACTER_COUNTS.items():
        mask = raw_bytes.translate(
            bytes(chr(byte) in characters for byte in range(256))
        )
        counts[name] = np.diff(
            np.searchsorted(np.flatnonzero(np.frombuffer(mask, bool)), offsets)
        )
    return counts


def _factorize_pairs(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    """Encode each distinct pair of ids as an integer, in order of first appearance."""
    return (
        pa.array(left_ids.astype(np.int64) << 32 | right_ids)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _is_first_occurrence(ids: np.ndarray) -> np.ndarray:
    """Return a mask of first occurrences. Ids must be assigned in order of first appearance."""
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0


def _in_repeated_window(word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of words in a repeated window, using prefix doubling for exact window ids.

    No two texts share a word id, so a window that crosses a text boundary is unique.
    """
    window_ids, window_size = word_ids, 1
    while window_size < REPEAT_WINDOW:
        step = min(window_size, REPEAT_WINDOW - window_size)
        window_ids = _factorize_pairs(window_ids[:-step], window_ids[step:])
        window_size += step
    starts = np.flatnonzero(np.bincount(window_ids)[window_ids] > 1)
    is_covered = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return is_covered
