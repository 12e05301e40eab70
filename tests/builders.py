"""Builders for small test tables. All payloads, including the corrupt ones, are synthetic."""

import random
import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from topicyard.operators.joins import MAX_BROADCAST_BYTES_SETTING
from topicyard.operators.ordered import MIN_SLICE_ROWS_SETTING
from topicyard.sources import tables
from topicyard.sources.tables import Table

ALL_TABLES = (
    tables.SOURCE_MESSAGES,
    tables.TARGET_MESSAGES,
    tables.DELIVERY_LOG,
    tables.VERDICT_LOG,
    tables.OFFSET_COMMITS,
    tables.ROUTER_SETTINGS,
)
START = datetime(2025, 3, 8, tzinfo=timezone.utc)
TRUNCATED_PAYLOAD = bytes.fromhex("02020A61")

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def create_large_data_session(spark: SparkSession) -> SparkSession:
    """Create a session that forces large-data paths on tiny tables: many slices, no broadcast."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, 3)
    session.conf.set(MAX_BROADCAST_BYTES_SETTING, -1)
    return session


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def encode_varint(value: int) -> bytes:
    remaining = (value << 1) ^ (value >> 31)
    encoded = bytearray()
    while remaining > 0x7F:
        encoded.append(remaining & 0x7F | 0x80)
        remaining >>= 7
    return bytes([*encoded, remaining])


def record(*fields: int | str | bytes) -> bytes:
    """Encode ints and strings as an Avro record with no header."""
    encoded = [field.encode() if isinstance(field, str) else field for field in fields]
    return b"".join(
        encode_varint(f) if isinstance(f, int) else encode_varint(len(f)) + f
        for f in encoded
    )


def source_rows(
    payloads: Iterable[bytes | None], first_offset: int = 0, partition: int = 0
) -> list:
    """Build messages at consecutive offsets, with offset n timestamped at ``START`` + n seconds."""
    return [
        (partition, n, at(n), payload)
        for n, payload in enumerate(payloads, first_offset)
    ]


def target_rows(
    topic: str, payloads: Iterable[bytes | None], first_offset: int = 0
) -> list:
    return [(*row, topic) for row in source_rows(payloads, first_offset)]


def log_rows(*entries: tuple[float, float | None, int], job: str = "job") -> list:
    """Build delivery log rows from ``(read second, write second, payload size)`` tuples."""
    return [
        (
            job,
            "w",
            0,
            n,
            bytes(size),
            at(read_sec),
            None if write_sec is None else at(write_sec),
        )
        for n, (read_sec, write_sec, size) in enumerate(entries)
    ]


def create_table_df(
    spark: SparkSession, table: Table, rows: Sequence[tuple]
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, rows), table.schema)


def append_parquet_file(data_dir: Path, table: Table, rows: Sequence[tuple]) -> None:
    """Append one Parquet file to a table stored as a directory."""
    table_dir = Path(table.path(data_dir))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def write_tables(data_dir: Path, **table_rows: Sequence[tuple]) -> str:
    """Write each table as a single Parquet file. Unspecified tables are written empty."""
    for table in ALL_TABLES:
        pq.write_table(
            _to_arrow_table(table, table_rows.get(table.name, [])), table.path(data_dir)
        )
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    """Write tables with ties, duplicates, nulls, extreme values and skewed keys."""
    rng = random.Random(seed)
    source, targets = _make_edge_case_messages(rng)
    keys = ["1", "1", "01", " 2", ""]
    verdicts = [
        (
            3 * n,
            rng.choice(keys),
            _to_epoch_millis(_make_edge_case_timestamp(rng)),
            rng.random() < 0.4,
        )
        for n in range(-5, 200)
    ]
    commits = [
        (
            rng.choice(["relay_main", "relay_main", "Relay_main", "other"]),
            rng.choice([partition, partition, 99]),
            rng.choice([offset, offset, offset + 1, -5, 2**50, None]),
            at(rng.randrange(4)),
        )
        for partition, offset, _, _ in rng.sample(source, 30)
    ]
    return write_tables(
        data_dir,
        source_messages=source,
        target_messages=targets,
        delivery_log=_make_edge_case_log(rng, source),
        verdict_log=rng.sample(verdicts, len(verdicts)) + [(999, "old", -1, True)],
        offset_commits=commits + [("never_saved", 0, None, at(0))],
        router_settings=_EDGE_CASE_ROUTERS,
    )


_EDGE_CASE_ROUTERS = [
    ("main", "listed", None, None, None, "1,2,,2, 3,01,-1", "TRUE", None),
    ("twin", "listed", "inbound", "random", "random", "1", "true", "true"),
    ("by_id", "listed", "inbound", "random", "id", "1,64", "true", None),
    ("numbers", "all", None, "n/=%", "data", "7", "true", None),
    ("bare", "listed", None, "", "data", "alert,007", "true ", None),
    ("", "listed", None, "nameless", None, "2", None, None),
    ("typo", "listed", None, None, "Random", "1", "true", None),
    ("mode", "ALL", None, None, None, "1", "true", None),
    ("commas", "listed", None, None, None, ",,", "true", None),
    ("hop", "all", "random1", "hop", "random", None, None, None),
    ("loop", "listed", "hop1", "random", "random", "1", "true", None),
    ("far", "listed", "hop1", "", "data", "alert,ping", None, None),
    ("home", "listed", "ping", "inboun", "data", "d,ping", None, None),
]


def _make_edge_case_messages(rng: random.Random) -> tuple[list, list]:
    texts = [
        "",
        "alert",
        "Alert",
        "order",
        "7",
        "007",
        "7\n",
        "٣",
        "é",
        b"\xe1\x80",
        "x" * 200,
    ]
    corrupt_payloads = [
        None,
        b"",
        b"\x02",
        TRUNCATED_PAYLOAD,
        b"\x02\x02\x01",
        b"\xff" * 5,
    ]
    offsets = {0: 0, 1: 2**32 - 20, 2: 1000, 7: -3}
    source, deliveries = [], []
    for _ in range(300):
        key = rng.choice([1, 1, 2, 3, 0, 300, -1, 2**31 - 1])
        record_id = rng.choice([rng.randrange(-70, 70), 64, -(2**31), 2**31 - 1])
        payload = record(record_id, key, rng.choice(texts)) + rng.choice(
            [b"", b"", b"\x00"]
        )
        partition = rng.choice([0, 0, 1, 2, 7])
        if rng.random() < 0.33:
            key, payload = 1, record(0, 1, "ping")
        elif partition == 2:
            key, payload = 3, record(len(source), 3, "fine")
        elif rng.random() < 0.1:
            payload = rng.choice(corrupt_payloads)
        offsets[partition] += rng.choice([1, 1, 1, 1, 2, 63, 64, 700])
        sent_at = _make_edge_case_timestamp(rng)
        source += [(partition, offsets[partition], sent_at, payload)] * rng.choice(
            [1] * 9 + [2]
        )
        for _ in range(rng.choice([1] * 7 + [0, 2, 3])):
            topic = rng.choice(
                [f"random{key}"] * 25 + ["random2", "Random1", "random01", ""]
            )
            modified_payloads = [(payload or b"") + b"!", record(record_id, key, "?")]
            delivered_payload = rng.choice([payload] * 15 + modified_payloads)
            delay = timedelta(
                seconds=rng.choice([0, 0, -1, 0.5, 30, 30.000001, 90_000])
            )
            deliveries.append((sent_at + delay, delivered_payload, topic))
    targets = [(n % 2, n + n // 40, *row) for n, row in enumerate(deliveries)]
    hot_payload = record(0, 1, "ping")
    source += [next(row for row in source if row[3] == hot_payload)] * 40
    targets += [
        next(row for row in targets if row[3:] == (hot_payload, "random1"))
    ] * 25
    return rng.sample(source, len(source)), rng.sample(targets, len(targets))


def _make_edge_case_log(rng: random.Random, source: list) -> list:
    clocks = dict.fromkeys(["steady", "Steady", "lossy", ""], 86_000.0)
    log = []
    for partition, offset, _, payload in rng.choices(source, k=400):
        job = rng.choice(["steady", *clocks])
        clocks[job] += rng.choice([0, 0, 0.25, 1, 1, 15, 30, 30.000001, 100])
        written_at = at(
            clocks[job] + rng.choice([0] * 6 + [0.25] * 6 + [-1, 1, 30, 45, 130])
        )
        if job == "lossy" and rng.random() < 0.2:
            written_at = None
        worker = rng.choice(["a", "b", None])
        position = (partition, offset + (rng.random() < 0.05))
        row = (job, worker, *position, payload or b"", at(clocks[job]), written_at)
        log += [row] * rng.choice([1, 1, 2])
    log += [log[0]] * 30 + log_rows((0, None, 5), job="stuck")
    log += log_rows((0, 0.5, 5), (1, 1.25, 5), job="same sizes")
    log += log_rows((0, 0.5, 5), (1, 1.5, 9), job="same times")
    return rng.sample(log, len(log))


def _make_edge_case_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp near a day, hour or DST boundary. Ties are frequent."""
    hour = rng.choice([0, 1, 24, 26, 29, 30, 72])
    return at(3600 * hour + rng.choice([0, 0, -0.000001, 0.0405, 59, 60, 1800]))


def _to_epoch_millis(timestamp: datetime) -> int:
    return int(timestamp.timestamp() * 1000)


def _to_arrow_table(table: Table, rows: Sequence[tuple]) -> pa.Table:
    columns = [column.split() for column in table.schema.split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
