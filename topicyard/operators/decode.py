"""Decode raw Avro records with built-in column expressions.

A payload is a single record with no header. Fields are encoded in order: an int as a zig-zag varint
of one to five bytes, a string as a varint length followed by that many UTF-8 bytes. The schema is
compiled into projections when the plan is built, so decoding runs in generated JVM code for both
batch and streaming, needs no connector package, and can report why a payload is invalid.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    expr,
    format_string,
    inline,
    isnotnull,
    isnull,
    lit,
    raise_error,
    spark_partition_id,
    struct,
    substring,
    when,
)

from topicyard.functions.keys import field_text, is_digits
from topicyard.functions.payloads import payload_text

SUPPORTED_TYPES = ("int", "string")

_DECODED_COLUMNS = ("record", "fault", "trailing_bytes")

# Masks for the value bits in each byte of a 32-bit varint, least significant group first.
_GROUP_MASKS = (0x7F, 0x7F, 0x7F, 0x7F, 0x0F)
_MAX_WIDTH = len(_GROUP_MASKS)


@dataclass(frozen=True)
class RecordSchema:
    """The names and Avro types of a flat record's fields, in wire order."""

    fields: tuple[tuple[str, str], ...]

    def __post_init__(self) -> None:
        if not self.fields or len({name.lower() for name in self.names}) < len(
            self.fields
        ):
            raise ValueError(
                "a record needs at least one field, and distinct field names"
            )
        for name, avro_type in self.fields:
            if avro_type not in SUPPORTED_TYPES:
                raise ValueError(
                    f"field {name!r} has unsupported type {avro_type!r}; use {SUPPORTED_TYPES}"
                )

    @classmethod
    def from_avro(cls, schema_json: str) -> "RecordSchema":
        """Parse a schema from the contents of an ``.avsc`` file."""
        schema = json.loads(schema_json)
        if not isinstance(schema, dict) or schema.get("type") != "record":
            raise ValueError("the schema must describe an Avro record")
        return cls(tuple((field["name"], field["type"]) for field in schema["fields"]))

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.fields)

    def require(self, *names: str) -> None:
        """Raise ``ValueError`` if any name does not exactly match a schema field."""
        for name in names:
            if name not in self.names:
                raise ValueError(f"unknown field {name!r}; the record has {self.names}")


MESSAGE_RECORD = RecordSchema((("id", "int"), ("random", "int"), ("data", "string")))


def decode_records(
    messages: DataFrame,
    schema: RecordSchema = MESSAGE_RECORD,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Decode the ``payload`` column, adding ``record``, ``fault`` and ``trailing_bytes``.

    ``record`` contains the selected ``fields`` (all by default). The whole payload is validated
    regardless of the selection. ``fault`` is null on success, and otherwise the first error found:
    ``null_payload``, ``long_number``, ``negative_length`` or ``truncated``; the record's fields and
    ``trailing_bytes`` are then null. Trailing bytes, padded varints and invalid UTF-8 are accepted.
    """
    selected_fields = schema.names if fields is None else tuple(fields)
    schema.require(*selected_fields)
    passthrough_cols = [
        name for name in messages.columns if name not in _DECODED_COLUMNS
    ]

    parsed = messages
    end = "0"
    fault = "if(payload IS NULL, 'null_payload', NULL)"
    exprs, values = [], []
    for i, (name, avro_type) in enumerate(schema.fields):
        for projection in _build_field_projections(i, avro_type, end, fault):
            parsed = parsed.selectExpr("*", *projection)
        end, fault = f"_end{i}", f"_fault{i}"
        if name in selected_fields:
            exprs += [f"_number{i}", end]
            value = when(isnull("fault"), _field_value(i, avro_type))
            values.append(value.alias(name))

    # Catalyst pushes a filter through a projection by inlining its expressions, which here would
    # grow exponentially with the number of fields. A single-row generator acts as an optimization
    # barrier. Filters on the passthrough columns are still pushed down to the scan.
    exprs += [f"{fault} AS fault", f"length(payload) - {end} AS _rest"]
    with_barrier = parsed.select(
        *passthrough_cols, expr(f"inline_outer(array(struct({', '.join(exprs)})))")
    )
    return with_barrier.select(
        *passthrough_cols,
        struct(*values).alias("record"),
        "fault",
        when(isnull("fault"), col("_rest")).alias("trailing_bytes"),
    )


def decodable_records(
    messages: DataFrame,
    schema: RecordSchema = MESSAGE_RECORD,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Return the messages that decode successfully, with their ``record``."""
    decoded = decode_records(messages, schema, fields)
    return decoded.filter(isnull("fault")).drop("fault", "trailing_bytes")


def fail_on(messages: DataFrame, reason: Column) -> DataFrame:
    """Fail the job at the first message with a non-null ``reason``, reporting its position.

    The error also includes the Spark partition id. Catalyst therefore treats the check as
    non-deterministic and won't push a later filter below it, which could hide an invalid message.
    """
    position = [
        format_string(f"{name}=%s", name)
        for name in ("partition_id", "msg_offset")
        if name in messages.columns
    ]
    task = format_string("task=%s", spark_partition_id())
    error = raise_error(concat_ws(" ", lit("bad message:"), reason, *position, task))
    return messages.filter(when(reason.isNull(), True).otherwise(error))


def require_decodable(decoded: DataFrame) -> DataFrame:
    """Pass through the output of :func:`decode_records`, failing on any undecodable message."""
    return fail_on(decoded, col("fault"))


def require_numeric_key(keyed: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing on any ``route_key`` that is not all digits."""
    return fail_on(keyed, when(~is_digits(col("route_key")), "bad_key"))


def with_route_key(
    messages: DataFrame, field: str, schema: RecordSchema = MESSAGE_RECORD
) -> DataFrame:
    """Add ``route_key`` (``field`` as a string) and ``fault``. One of the two is always null."""
    decoded = decode_records(messages, schema, [field])
    return decoded.withColumn("route_key", field_text(field)).drop(
        "record", "trailing_bytes"
    )


def route_keys(
    messages: DataFrame,
    fields: Sequence[str],
    schema: RecordSchema = MESSAGE_RECORD,
    *,
    enforce_digits: bool = False,
) -> DataFrame:
    """Return one row per decodable message and field.

    Adds the ``field_name``, ``route_key`` and ``is_numeric`` columns.
    """
    keys = [
        struct(lit(field).alias("field_name"), field_text(field).alias("route_key"))
        for field in fields
    ]
    records = decodable_records(messages, schema, fields)
    keyed = records.select("*", inline(array(*keys))).drop("record")
    if enforce_digits:
        keyed = require_numeric_key(keyed)
    return keyed.withColumn("is_numeric", is_digits(col("route_key")))


def filter_by_field(
    messages: DataFrame, field: str, value: str, schema: RecordSchema = MESSAGE_RECORD
) -> DataFrame:
    """Keep decodable messages whose ``field`` equals ``value`` as a string (``01`` is not 1)."""
    return filter_by_fields(messages, [(field, value)], schema).drop(
        "field_name", "wanted"
    )


def filter_by_fields(
    messages: DataFrame,
    filters: Sequence[tuple[str, str]],
    schema: RecordSchema = MESSAGE_RECORD,
) -> DataFrame:
    """Apply several ``(field, value)`` filters in one pass, returning one row per match."""
    match_structs = [
        when(
            field_text(field) == value,
            struct(lit(field).alias("field_name"), lit(value).alias("wanted")),
        )
        for field, value in filters
    ]
    records = decodable_records(messages, schema, [field for field, _ in filters])
    exploded = records.select("*", inline(array(*match_structs)))
    return exploded.filter(isnotnull("field_name")).drop("record")


def select_payload(messages: DataFrame) -> DataFrame:
    """Select only the ``payload`` column for a sink, dropping keys and positions."""
    return messages.select("payload")


def _build_field_projections(
    i: int, avro_type: str, start: str, previous_fault: str
) -> list[list[str]]:
    """Build the sequence of SQL projections that decodes field ``i`` at byte offset ``start``.

    They add ``_number`` (the field's leading varint), ``_end`` (its end offset) and ``_fault`` (the
    first error so far), each suffixed with ``i``.
    """
    width = f"_width{i}"
    word = f"_word{i}"
    number = f"_number{i}"
    remaining = f"length(payload) - {start} - {width}"

    # A varint ends at its first byte below 0x80. A missing byte is empty and also compares lower.
    width_cases = " ".join(
        f"WHEN substring(payload, {start} + {n}, 1) < x'80' THEN {n}"
        for n in range(1, _MAX_WIDTH + 1)
    )
    # Left-align the bytes in a 40-bit word. Most varints are a single byte and can skip `conv`.
    raw = f"substring(payload, {start} + 1, {width})"
    packed = f"if({width} = 1, ascii(string({raw})), bigint(conv(hex({raw}), 16, 10)))"
    unsigned = " | ".join(
        f"((({word} >> {32 - 8 * n}) & {mask}) << {7 * n})"
        for n, mask in enumerate(_GROUP_MASKS)
    )

    fault_cases = f"WHEN {width} > {_MAX_WIDTH} THEN 'long_number' WHEN {remaining} < 0 THEN 'truncated'"
    end = f"{start} + {width}"
    if avro_type == "string":
        fault_cases += f" WHEN {number} < 0 THEN 'negative_length'"
        fault_cases += f" WHEN {number} > {remaining} THEN 'truncated'"
        end += f" + greatest(0, least({number}, {remaining}))"
    return [
        [f"CASE {width_cases} ELSE {_MAX_WIDTH + 1} END AS {width}"],
        [f"coalesce({packed}, 0) << (40 - 8 * {width}) AS {word}"],
        [f"int((({unsigned}) >> 1) ^ -(({word} >> 32) & 1)) AS {number}"],
        [
            f"coalesce({previous_fault}, CASE {fault_cases} END) AS _fault{i}",
            f"{end} AS _end{i}",
        ],
    ]


def _field_value(i: int, avro_type: str) -> Column:
    number = col(f"_number{i}")
    if avro_type == "int":
        return number
    return payload_text(substring("payload", col(f"_end{i}") - number + 1, number))
