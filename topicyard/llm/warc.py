"""Read the HTTP captures in WARC files (ISO 28500), plain or gzipped."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from topicyard.llm.batches import Batches, map_batches, split_batches

MALFORMED = "malformed"

RECORD_COLUMNS = {
    "record_id": "STRING",
    "warc_type": "STRING",
    "target_uri": "STRING",
    "warc_date": "TIMESTAMP",
    "profile": "STRING",
    "payload_digest": "STRING",
    "truncated": "BOOLEAN",
    "status": "INT",
    "headers": "ARRAY<STRUCT<name STRING, value STRING>>",
    "payload": "BINARY",
}
RECORD_SCHEMA = ", ".join(
    f"{name} {sql_type}" for name, sql_type in RECORD_COLUMNS.items()
)

_BATCH_BYTES = 4 << 20
_RECORD_OVERHEAD = 1024
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_LINE_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_HEADER_FIELD_PATTERN = re.compile(r"^([^:\s]+):(.*)", re.MULTILINE)
_STATUS_LINE_PATTERN = re.compile(rb"HTTP/\S+ +(\d{3})")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files under ``path`` and parse them with :func:`parse_records`.

    A task loads each whole file into memory as stored, before any decompression.
    """
    return parse_records(spark.read.format("binaryFile").load(path))


def parse_records(archives: DataFrame) -> DataFrame:
    """Parse the binary ``content`` column into one row of ``RECORD_COLUMNS`` per WARC record.

    ``status`` and ``headers`` are null unless the record contains an HTTP response. Null or empty
    content yields no records. On corrupt data, parsing of that archive stops and one final row of
    type ``malformed`` is emitted.
    """
    content = archives.filter(col("content").isNotNull()).select("content")
    return map_batches(content, _parse_batches, RECORD_SCHEMA)


def _parse_batches(batches: Batches) -> Iterator[dict]:
    buffer, buffered_bytes = [], 0
    for batch in split_batches(batches, "content"):
        for content in batch["content"].to_pylist():
            for record in _iter_records(content):
                buffer.append(record)
                buffered_bytes += _RECORD_OVERHEAD + len(record.get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES:
                    yield _records_to_columns(buffer)
                    buffer, buffered_bytes = [], 0
    yield _records_to_columns(buffer)


def _records_to_columns(records: list[dict]) -> dict:
    return {name: [record.get(name) for record in records] for name in RECORD_COLUMNS}


def _iter_records(content: bytes) -> Iterator[dict]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield _read_record(stream)
            elif line.strip():
                raise ValueError("not the start of a record")
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error):
        yield {"warc_type": MALFORMED}


def _read_record(stream: BinaryIO) -> dict:
    lines = []
    while (line := stream.readline()).strip():
        lines.append(line)
    warc_header = b"".join(lines).decode(errors="replace")
    fields = {name.lower(): value for name, value in _parse_header_fields(warc_header)}
    block = _read_block(stream, int(fields.get("content-length", "")))
    record = {
        "record_id": fields.get("warc-record-id"),
        "warc_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri", "").strip("<>") or None,
        "warc_date": _parse_timestamp(fields.get("warc-date", "")),
        "profile": fields.get("warc-profile"),
        "payload_digest": fields.get("warc-payload-digest"),
        "truncated": "warc-truncated" in fields or "warc-segment-number" in fields,
        "payload": block,
    }
    if status_match := _STATUS_LINE_PATTERN.match(block):
        http_header, *body = _BLANK_LINE_PATTERN.split(block, maxsplit=1)
        headers = _parse_header_fields(http_header.decode("latin-1"))
        record |= {
            "status": int(status_match[1]),
            "headers": headers,
            "payload": b"".join(body),
        }
    return record


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so a corrupt Content-Length cannot over-allocate memory."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise ValueError("the record does not have its stated length")
    return b"".join(chunks)


def _parse_header_fields(header: str) -> list[tuple[str, str]]:
    return [
        (name, value.strip(" \t\r"))
        for name, value in _HEADER_FIELD_PATTERN.findall(
            _LINE_FOLD_PATTERN.sub(" ", header)
        )
    ]


def _parse_timestamp(text: str) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
