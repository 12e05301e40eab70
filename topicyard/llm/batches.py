"""Helpers for vectorised, memory-bounded processing of Arrow text batches on executors."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterable[pa.RecordBatch]

_BATCH_BYTES = 1 << 20


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields dicts mapping column names to values."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each size-limited batch of texts. Individual texts are never split."""
    return map_batches(df, lambda batches: map(func, split_batches(batches)), schema)


def split_batches(batches: Batches, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into non-empty slices with about 1 MiB of ``column`` each."""
    for batch in batches:
        for start, end in split_by_size(
            pc.binary_length(batch[column]).to_numpy(), _BATCH_BYTES
        ):
            yield batch.slice(start, end - start)


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each within ``target_size`` excluding its last item."""
    starts = run_starts(sizes_to_offsets(sizes)[:-1] // target_size)
    return pairwise([*starts.tolist(), len(sizes)])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated item, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges [start, start + size)."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def flatten_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' bytes and the offsets of the string boundaries."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Tokens:
    """The non-empty tokens (e.g. words) of a batch of texts, dictionary-encoded and in order."""

    vocabulary: pa.Array  # Distinct tokens.
    ids: np.ndarray  # Vocabulary index of each token.
    owners: np.ndarray  # Row index of each token's text within the batch.

    @classmethod
    def of(cls, token_lists: pa.ListArray) -> "Tokens":
        encoded = token_lists.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy().astype(np.int64)
        non_empty = pc.binary_length(encoded.dictionary).to_numpy()[ids] > 0
        row_indices = pc.list_parent_indices(token_lists).to_numpy()
        return cls(encoded.dictionary, ids[non_empty], row_indices[non_empty])

    @classmethod
    def words(cls, strings: pa.Array) -> "Tokens":
        """Tokenize on ASCII whitespace (space and U+0009 to U+000D)."""
        return cls.of(pc.ascii_split_whitespace(strings))
