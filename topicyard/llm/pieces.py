"""Encode and decode text with SentencePiece, deduplicating chunks before tokenising them.

Normalisation replaces spaces with the marker U+2581. If no piece contains a marker after another
character, a text can be split before each run of markers and the *chunks* tokenised independently.

1. Texts are grouped into blocks. Each block is dictionary-encoded as its distinct chunks and a
   layout that maps positions to chunks. A word is thus shuffled once per block, however frequent.
2. The chunks are hash-partitioned into shards. Each shard tokenises every distinct chunk once for
   the whole corpus, and serves the requests of all blocks from that cache.
3. The responses are joined to their block's layout, which is bucketed to avoid shuffling it, and
   the token ids are reassembled in order.

Chunks, ids and layouts are serialised as compressed arrays: one row per word would shuffle several
times the size of the corpus.
"""

import os
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, length, posexplode, struct
from sentencepiece import SentencePieceProcessor

from topicyard.llm.batches import (
    Batches,
    split_by_size,
    expand_ranges,
    flatten_to_bytes,
    map_batches,
    sizes_to_offsets,
    split_batches,
)
from topicyard.llm.documents import doc_id, select_clean_texts
from topicyard.workspace import new_run_dir

WORD_BOUNDARY_MARKER = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"

# Delimiter for packed chunks. This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"
# Appended to a model, this Protocol Buffers field overrides its normaliser: no character map, no
# dummy prefix and no removal of extra whitespace. Chunks have been normalised already.
_NO_NORMALIZATION = bytes.fromhex("1a06 1200 1800 2000")
# A shard's cache is reset when it exceeds this size. That repeats work but does not affect results.
_MAX_TABLE_CHUNKS = 1_000_000
_ITEMS_PER_BATCH = 200_000
_ENCODED_SCHEMA = "doc_id BIGINT, ids ARRAY<INT>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text STRING"
# ``sizes`` counts each document's chunks, and ``requests`` holds the distinct chunks by shard.
_BLOCK_SCHEMA = "block STRING, doc_ids ARRAY<BIGINT>, sizes ARRAY<INT>, layout BINARY, requests ARRAY<BINARY>"


def default_model_path() -> str:
    """Return the default model's path, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def encode(
    docs: DataFrame,
    model_path: str,
    *,
    round_trip: bool = False,
    block_bytes: int = 16 << 20,
    shards: int | None = None,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, exactly matching the model's ``encode``.

    No BOS or EOS ids are added. A null or empty text yields no ids, and duplicate rows and null
    document ids are processed normally. The model file is read on the driver. Raises ``ValueError``
    if its pieces can cross word boundary markers. ``shards`` defaults to the session's number of
    shuffle partitions.

    With ``round_trip``, also decodes in the same tasks and returns the output of :func:`decode`.
    """
    model = Path(model_path).read_bytes()
    id_type = _check_model(model)
    shards = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    # Blocks depend on row order, which a retry may change. Write them so they are built only once.
    build_blocks = partial(
        _split_into_blocks, model=model, block_bytes=block_bytes, shards=shards
    )
    blocks = _write_bucketed(
        map_batches(select_clean_texts(docs), build_blocks, _BLOCK_SCHEMA),
        "block",
        shards,
    )
    requests = blocks.select("block", posexplode("requests").alias("shard", "packed"))
    responses = map_batches(
        requests.filter(length("packed") > 0)
        .repartition("shard")
        .sortWithinPartitions("shard"),
        partial(_encode_requests, model=model, id_type=id_type),
        "block STRING, shard INT, packed BINARY",
    )
    responses = (
        responses.repartition(shards, "block")
        .groupBy("block")
        .agg(collect_list(struct("shard", "packed")).alias("answers"))
    )
    encoded_blocks = blocks.drop("requests").join(
        responses.hint("merge"), "block", "left"
    )
    assemble_ids = partial(_assemble_token_ids, shards=shards, id_type=id_type)
    if round_trip:
        return map_batches(
            encoded_blocks,
            lambda batches: _decode(assemble_ids(batches), model),
            _DECODED_SCHEMA,
        )
    return map_batches(encoded_blocks, assemble_ids, _ENCODED_SCHEMA)


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode token ids with the model's ``decode``, returning ``doc_id``, ``ids`` and ``text``.

    A null ``ids`` array yields an empty text. A null or out-of-vocabulary token id raises an error.
    """
    model = Path(model_path).read_bytes()

    def split_by_token_count(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            sizes = batch["ids"].value_lengths().fill_null(0).to_numpy()
            for start, end in split_by_size(sizes, _ITEMS_PER_BATCH):
                yield {name: batch[name][start:end] for name in ("doc_id", "ids")}

    input_df = encoded.select(doc_id(), col("ids").cast("array<int>"))
    return map_batches(
        input_df,
        lambda batches: _decode(split_by_token_count(batches), model),
        _DECODED_SCHEMA,
    )


def _decode(batches: Iterable[dict], model: bytes) -> Iterator[dict]:
    processor = SentencePieceProcessor(model_proto=model)
    for batch in batches:
        ids = batch["ids"].flatten().to_numpy()
        bounds = pairwise(
            sizes_to_offsets(batch["ids"].value_lengths().fill_null(0).to_numpy())
        )
        decoded = [
            processor.decode(ids[a:b].tolist()) if a < b else "" for a, b in bounds
        ]
        yield batch | {"text": decoded}


def _check_model(model: bytes) -> np.dtype:
    """Check that chunks tokenise independently. Return a dtype that fits all ids and a sentinel."""
    processor = SentencePieceProcessor(model_proto=model)
    pieces = [processor.id_to_piece(i) for i in range(processor.vocab_size())]
    if WORD_BOUNDARY_MARKER not in pieces or any(
        WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER) for piece in pieces
    ):
        raise ValueError("the model's pieces can cross whitespace markers")
    return np.min_scalar_type(len(pieces))


def _write_bucketed(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Write ``df`` to shared storage, bucketed so that a join on ``key`` need not shuffle it."""
    spark = df.sparkSession
    table_name = f"topicyard_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(n_buckets, key).option(
        "path", new_run_dir(spark, "blocks")
    )
    writer.saveAsTable(table_name, "parquet")
    bucketed_df = spark.table(table_name)
    # Bucketing requires a catalog table. The entry is not needed once the plan has been resolved.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def _split_into_blocks(
    batches: Batches, model: bytes, block_bytes: int, shards: int
) -> Iterator[dict]:
    processor = SentencePieceProcessor(model_proto=model)
    pending, pending_bytes = [], 0
    for batch in split_batches(batches):
        normalized = [
            processor.normalize(text)
            for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        chunks, chunk_counts = _split_into_chunks(pa.array(normalized, pa.binary()))
        pending.append((batch["doc_id"].to_pylist(), chunk_counts, chunks))
        pending_bytes += batch.nbytes
        if pending_bytes >= block_bytes:
            yield _pack_block(pending, shards)
            pending, pending_bytes = [], 0
    if pending:
        yield _pack_block(pending, shards)


def _split_into_chunks(normalized: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split normalised texts into chunks. Return the chunks in order and the count per text."""
    data, offsets = flatten_to_bytes(normalized)
    first, second, third = WORD_BOUNDARY_MARKER.encode()
    markers = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[markers] = True
    is_boundary[markers + 3] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    chunks = pa.Array.from_buffers(pa.binary(), len(boundaries) - 1, buffers)
    return chunks, np.diff(np.searchsorted(boundaries, offsets))


def _pack_block(batches: list[tuple], shards: int) -> dict:
    """Pack batches of document ids, chunk counts and chunks into one ``_BLOCK_SCHEMA`` row.

    The layout encodes the n-th chunk of shard s as slot n * shards + s. Frequent chunks come first,
    so the high bytes of most slots are zero and compress well when stored as separate byte planes.
    """
    doc_ids, chunk_counts, chunks = zip(*batches)
    encoded = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
    indices = encoded.indices.to_numpy()
    dictionary = encoded.dictionary
    shard_ids = np.array(
        [xxhash.xxh3_64_intdigest(c) % shards for c in dictionary.to_pylist()], np.int64
    )
    keys = {"home": shard_ids, "rarity": -np.bincount(indices), "chunk": dictionary}
    order = pc.sort_indices(
        pa.table(keys), [(key, "ascending") for key in keys]
    ).to_numpy()

    bounds = np.searchsorted(shard_ids[order], np.arange(shards + 1))
    slots = np.empty(len(order), "<u4")
    slots[order] = (
        np.arange(len(order)) - bounds[shard_ids[order]]
    ) * shards + shard_ids[order]
    layout = slots[indices].view(np.uint8).reshape(-1, 4).T.tobytes()
    requests = [
        (
            zstandard.compress(_SEPARATOR.join(dictionary.take(order[a:b]).to_pylist()))
            if a < b
            else b""
        )
        for a, b in pairwise(bounds)
    ]
    return {
        "block": [uuid.uuid4().hex],
        "doc_ids": [[id_ for ids in doc_ids for id_ in ids]],
        "sizes": [np.concatenate(chunk_counts).tolist()],
        "layout": [zstandard.compress(layout, 1)],
        "requests": [requests],
    }


def _encode_requests(
    batches: Batches, model: bytes, id_type: np.dtype
) -> Iterator[dict]:
    """Encode each request's chunks as token ids, terminating each chunk with a sentinel."""
    processor = SentencePieceProcessor(model_proto=model + _NO_NORMALIZATION)
    sentinel = np.iinfo(id_type).max
    cache, cached_shard = {}, None
    for batch in split_batches(batches, "packed"):
        responses = []
        for shard, packed in zip(
            batch["shard"].to_pylist(), batch["packed"].to_pylist()
        ):
            if shard != cached_shard or len(cache) > _MAX_TABLE_CHUNKS:
                cache, cached_shard = {}, shard
            chunks = zstandard.decompress(packed).split(_SEPARATOR)
            if uncached := [chunk for chunk in chunks if chunk not in cache]:
                encoded = processor.encode(
                    [chunk.decode() for chunk in uncached], num_threads=1
                )
                for chunk, ids in zip(uncached, encoded):
                    cache[chunk] = np.array([*ids, sentinel], id_type).tobytes()
            responses.append(
                zstandard.compress(b"".join([cache[chunk] for chunk in chunks]))
            )
        yield {"block": batch["block"], "shard": batch["shard"], "packed": responses}


def _assemble_token_ids(
    batches: Batches, shards: int, id_type: np.dtype
) -> Iterator[dict]:
    """Reassemble each document's token ids from its block's layout and shard responses."""
    for block in (
        row for batch in split_batches(batches, "layout") for row in batch.to_pylist()
    ):
        ids, starts, lengths = _build_slot_table(
            block["answers"] or [], shards, id_type
        )
        byte_planes = np.frombuffer(zstandard.decompress(block["layout"]), np.uint8)
        slots = byte_planes.reshape(4, -1).T.ravel().view("<u4")
        chunk_counts = np.array(block["sizes"])
        offsets = sizes_to_offsets(chunk_counts)
        for start, end in split_by_size(chunk_counts, _ITEMS_PER_BATCH):
            batch_slots = slots[offsets[start] : offsets[end]]
            bounds = sizes_to_offsets(lengths[batch_slots])[
                offsets[start : end + 1] - offsets[start]
            ]
            ordered_ids = ids[expand_ranges(starts[batch_slots], lengths[batch_slots])]
            yield {
                "doc_id": block["doc_ids"][start:end],
                "ids": pa.ListArray.from_arrays(bounds, ordered_ids),
            }


def _build_slot_table(
    responses: list[dict], shards: int, id_type: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all token ids in a block's responses, with each slot's start offset and length."""
    packed = [zstandard.decompress(response["packed"]) for response in responses]
    ids = np.frombuffer(b"".join(packed), id_type)
    ends = np.flatnonzero(ids == np.iinfo(id_type).max)
    offsets = np.searchsorted(
        ends, sizes_to_offsets([len(p) // id_type.itemsize for p in packed])
    )
    shard_ids = np.repeat(
        np.array([response["shard"] for response in responses], np.int64),
        np.diff(offsets),
    )
    slots = (
        np.arange(len(ends)) - np.repeat(offsets[:-1], np.diff(offsets))
    ) * shards + shard_ids
    starts, lengths = np.zeros((2, slots.max(initial=0) + 1), np.int64)
    lengths[slots] = np.diff(ends, prepend=-1) - 1
    starts[slots] = ends - lengths[slots]
    return ids.astype(np.int32), starts, lengths
