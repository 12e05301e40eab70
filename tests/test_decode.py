import json
import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, explode, lit, sha2

from tests.builders import (
    TRUNCATED_PAYLOAD,
    create_table_df,
    record,
    source_rows,
    write_tables,
)
from tests.compare import get_physical_plan, collect_sorted_rows
from topicyard.functions.keys import is_digits
from topicyard.functions.payloads import payload_key
from topicyard.operators.decode import (
    MESSAGE_RECORD,
    RecordSchema,
    decode_records,
    filter_by_field,
    require_decodable,
    route_keys,
    with_route_key,
)
from topicyard.sources.tables import SOURCE_MESSAGES

# Expected values match how the Apache Avro Java library encodes or decodes these payloads.
VALID_PAYLOAD_CASES = {
    "02020261": (1, 1, "a"),
    "0404046263": (2, 2, "bc"),
    "060600": (3, 3, ""),
    "0000027A": (0, 0, "z"),
    "0A01026E": (5, -1, "n"),
    "8001020261": (64, 1, "a"),
    "8201020261": (65, 1, "a"),
    "FEFFFFFF0F0404C3A9": (2147483647, 2, "é"),
    "FFFFFFFF0F060278": (-2147483648, 3, "x"),
    "0CD8040279": (6, 300, "y"),
    "0E028001" + "61" * 64: (7, 1, "a" * 64),
    "02020261FF": (1, 1, "a"),
    "8200020261": (1, 1, "a"),
    "020202FF": (1, 1, "�"),
}

# Synthetic, intentionally corrupt payloads.
MALFORMED_PAYLOAD_CASES = {
    "": "truncated",
    "02": "truncated",
    "02020A61": "truncated",
    "0202FEFFFFFF0F": "truncated",
    "FFFFFFFF": "truncated",
    "020201": "negative_length",
    "0202FFFFFFFF0F": "negative_length",
    "FFFFFFFFFF": "long_number",
    "FFFFFFFFFF01020261": "long_number",
}


def decode(spark, payloads, schema=MESSAGE_RECORD):
    decoded_df = decode_records(
        create_table_df(spark, SOURCE_MESSAGES, source_rows(payloads)), schema
    )
    rows = decoded_df.orderBy("msg_offset").collect()
    return [(tuple(row.record), row.fault, row.trailing_bytes) for row in rows]


def decode_byte_by_byte(payload, schema):
    def make_error_result(error):
        return (None,) * len(schema.fields), error, None

    remaining, values = list(payload), []
    for _, avro_type in schema.fields:
        varint_bytes = []
        while not varint_bytes or varint_bytes[-1] > 127:
            if len(varint_bytes) == 5:
                return make_error_result("long_number")
            if not remaining:
                return make_error_result("truncated")
            varint_bytes.append(remaining.pop(0))
        unsigned = (
            sum(
                byte % 128 * 128**position for position, byte in enumerate(varint_bytes)
            )
            % 2**32
        )
        value = -(unsigned + 1) // 2 if unsigned % 2 else unsigned // 2
        if avro_type == "string":
            if not 0 <= value <= len(remaining):
                return make_error_result(
                    "negative_length" if value < 0 else "truncated"
                )
            value, remaining = (
                bytes(remaining[:value]).decode(errors="replace"),
                remaining[value:],
            )
        values.append(value)
    return tuple(values), None, len(remaining)


def test_valid_payloads_decode_to_expected_fields(spark):
    decoded = decode(spark, map(bytes.fromhex, VALID_PAYLOAD_CASES))
    assert [fields for fields, _, _ in decoded] == list(VALID_PAYLOAD_CASES.values())


def test_malformed_payloads_report_first_error(spark):
    decoded = decode(spark, [None, *map(bytes.fromhex, MALFORMED_PAYLOAD_CASES)])
    expected_errors = ["null_payload", *MALFORMED_PAYLOAD_CASES.values()]
    assert decoded == [((None, None, None), error, None) for error in expected_errors]


@pytest.mark.parametrize(
    "schema",
    [
        MESSAGE_RECORD,
        RecordSchema(
            (
                ("topic", "string"),
                ("fault", "int"),
                ("payload", "string"),
                ("ts", "int"),
            )
        ),
    ],
)
def test_decoder_matches_reference_on_random_payloads(spark, schema):
    rng = random.Random(5)
    alphabet = bytes.fromhex("00000102020406080A417F80828F909FA0BFC2E0E1EDF0F4FF")
    payloads = [
        bytes(rng.choices(alphabet, k=rng.randrange(24))) for _ in range(20_000)
    ]
    expected = [decode_byte_by_byte(payload, schema) for payload in payloads]
    assert len({error for _, error, _ in expected}) == 4
    assert decode(spark, payloads, schema) == expected


def test_wide_record_round_trips(spark):
    schema = RecordSchema(
        tuple((f"f{n}", "string" if n % 2 else "int") for n in range(24))
    )
    values = tuple("é" * n * 3 if n % 2 else (-2) ** n for n in range(24))
    assert decode(spark, [record(*values)], schema) == [(values, None, 0)]


def avro_schema(**field_types):
    fields = [
        {"name": name, "type": avro_type} for name, avro_type in field_types.items()
    ]
    return json.dumps({"type": "record", "name": "message", "fields": fields})


def test_parses_schema_from_avro_json():
    schema_json = avro_schema(id="int", random="int", data="string")
    assert RecordSchema.from_avro(schema_json) == MESSAGE_RECORD


@pytest.mark.parametrize(
    "text",
    [avro_schema(id="double"), avro_schema(id=["null", "int"]), avro_schema(), '"int"'],
)
def test_rejects_unsupported_schemas(text):
    with pytest.raises(ValueError):
        RecordSchema.from_avro(text)


def test_rejects_unknown_field_when_building_plan(spark):
    messages_df = create_table_df(spark, SOURCE_MESSAGES, [])
    with pytest.raises(ValueError, match="unknown field 'Random'"):
        with_route_key(messages_df, "Random")
    with pytest.raises(ValueError, match="unknown field 'size'"):
        route_keys(messages_df, ["id", "size"])


def test_strict_decoding_fails_even_if_downstream_filter_drops_malformed_row(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, source_messages=source_rows([record(1, 1, "a"), TRUNCATED_PAYLOAD])
    )
    validated_df = require_decodable(
        decode_records(SOURCE_MESSAGES.read(spark, data_dir))
    )
    with pytest.raises(
        SparkRuntimeException, match="truncated partition_id=0 msg_offset=1"
    ):
        validated_df.filter("msg_offset = 0 AND record.random = 1").count()


def test_enforce_digits_rejects_non_digit_keys(spark):
    messages_df = create_table_df(
        spark, SOURCE_MESSAGES, source_rows([record(1, -1, "a")])
    )
    assert route_keys(messages_df, ["id"], enforce_digits=True).count() == 1
    with pytest.raises(SparkRuntimeException, match="bad_key"):
        route_keys(messages_df, ["random"], enforce_digits=True).count()


def test_only_ascii_digits_are_numeric(spark):
    keys = ["0", "007", "9" * 40, "", "-1", "+5", "4.2", " 42", "42\n", "٣"]
    keys_df = spark.range(1).select(explode(lit(keys)).alias("key"))
    assert collect_sorted_rows(keys_df.filter(is_digits(col("key")))) == [
        ("0",),
        ("007",),
        ("9" * 40,),
    ]


def test_field_filter_compares_strings_and_requires_complete_record(spark):
    padded_key_payload = bytes.fromhex("0282000261")
    messages_df = create_table_df(
        spark,
        SOURCE_MESSAGES,
        source_rows([padded_key_payload, TRUNCATED_PAYLOAD, record(1, 2, "")]),
    )
    assert collect_sorted_rows(
        filter_by_field(messages_df, "random", "1"), "payload"
    ) == [(padded_key_payload,)]
    assert filter_by_field(messages_df, "random", "01").isEmpty()


def test_payload_keys_have_bounded_length_and_do_not_collide(spark):
    long_payload = b"x" * 5000
    payloads = [None, b"", b"-" * 63, b"-" * 64, long_payload, long_payload + b"y"]
    messages_df = create_table_df(spark, SOURCE_MESSAGES, source_rows(payloads)).select(
        "payload"
    )
    digest_df = spark.range(1).select(sha2(lit(long_payload), 256).cast("binary"))
    keys = {
        bytes(key)
        for (key,) in messages_df.union(digest_df).select(payload_key()).collect()
    }
    assert len(keys) == len(payloads) + 1
    assert max(map(len, keys)) == 64


def test_field_filter_does_not_duplicate_decoding_or_block_pushdown(spark, awkward_dir):
    decoded_df = decode_records(SOURCE_MESSAGES.read(spark, awkward_dir))
    filtered_plan = get_physical_plan(
        decoded_df.filter("record.data = 'a' AND partition_id = 3").select("record")
    )
    assert filtered_plan.count("conv(") == get_physical_plan(decoded_df).count("conv(")
    assert "EqualTo(partition_id,3)" in filtered_plan
    assert "ReadSchema: struct<partition_id:bigint,payload:binary>" in filtered_plan
