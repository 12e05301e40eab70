"""All URLs and WARC records in these tests, including the corrupt ones, are synthetic."""

import gzip
import random

import pytest
from pyspark.sql.functions import lit

from tests.builders import at
from tests.compare import collect_sorted_rows
from topicyard.llm.revisits import canonical_url, resolve_revisits
from topicyard.llm.warc import RECORD_COLUMNS, RECORD_SCHEMA, parse_records, read_warc

URL = "https://example.test/a"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def make_capture(record_id, second, headers, fields):
    header_pairs = [tuple(line.split(": ")) for line in headers]
    timestamp = None if second is None else at(second)
    return (
        dict(
            record_id=record_id,
            target_uri=URL,
            warc_date=timestamp,
            headers=header_pairs,
        )
        | fields
    )


def response(record_id, second, *headers, **fields):
    defaults = dict(
        warc_type="response", status=200, payload=f"page {record_id}".encode()
    )
    return make_capture(record_id, second, headers, defaults | fields)


def revisit(record_id, second, *headers, **fields):
    defaults = dict(warc_type="revisit", status=304, profile=PROFILE)
    return make_capture(record_id, second, headers, defaults | fields)


def resolve(spark, records):
    rows = [tuple(map(record.get, RECORD_COLUMNS)) for record in records]
    conflicting_columns = dict.fromkeys(
        ["outcome", "latest", "row_id", "stored"], lit("clash")
    )
    return resolve_revisits(
        spark.createDataFrame(rows, RECORD_SCHEMA).withColumns(conflicting_columns)
    )


def test_canonicalizes_urls(spark):
    cases = {
        " HTTP://user:pw@Example.TEST:80#top ": "http://example.test/",
        "https://example.test:443/A?b=2&utm_source=x&a=1": "https://example.test/A?a=1&b=2",
        "https://example.test:80/a@b/?gclid=1": "https://example.test:80/a@b/",
        "http://example.test:/a/./b/../../../c//d/..": "http://example.test/c//",
        "http://example.test/a/%2e%2E/.b/...": "http://example.test/.b/...",
        "http://a.test/%7e%41%2fé%c3%a9%2541%zz%": "http://a.test/~A%2Fé%C3%A9%2541%zz%",
        "http://example.test?%62=%26&a=%3d&utm%5fid=1": "http://example.test/?a=%3D&b=%26",
        "dns:example.test": "dns:example.test",
        " ": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in cases], "url STRING")
    assert dict(urls_df.select("url", canonical_url("url")).collect()) == cases


def test_latest_prior_response_matches_brute_force_with_skewed_urls(strained):
    rng = random.Random(1)
    records = [
        rng.choice([response, revisit, revisit])(
            f"{n:03}", rng.randrange(40), target_uri=f"{URL}{rng.choice('0000123456')}"
        )
        for n in range(300)
    ]

    def find_latest_prior_response(revisit_record):
        prior_responses = [
            (r["warc_date"], r["record_id"], r["payload"])
            for r in records
            if r["status"] == 200
            and r["target_uri"] == revisit_record["target_uri"]
            and r["warc_date"] < revisit_record["warc_date"]
        ]
        return max(prior_responses, default=(None,) * 3)[1:]

    expected = [
        (r["record_id"], *find_latest_prior_response(r))
        for r in records
        if r["status"] == 304
    ]
    assert (
        collect_sorted_rows(
            resolve(strained, records), "record_id", "response_id", "payload"
        )
        == expected
    )


def test_outcome_reflects_cache_validators_and_edge_case_records(spark):
    stored_response = response(
        "r", 1, 'ETag: "v1"', "Last-Modified: Monday", payload_digest="sha1:AA"
    )
    cases = [
        ("resolved", ['etag: W/"v1"', "Last-Modified: Tuesday"], {}),
        ("validator_mismatch", ['ETag: "v2"', "Last-Modified: Monday"], {}),
        ("validator_mismatch", ["Last-Modified: Tuesday"], {}),
        ("validator_mismatch", ['ETag: "v1"'], {"payload_digest": "sha1:BB"}),
        ("unconfirmed", [], {"payload_digest": "sha256:BB"}),
        ("resolved", [], {"headers": None, "status": None}),
        ("no_earlier_response", [], {"target_uri": None}),
        ("no_earlier_response", [], {"warc_date": None}),
    ]
    revisits = [
        revisit(str(n), 9, *headers) | fields
        for n, (_, headers, fields) in enumerate(cases)
    ]
    ignored_records = [
        response("error", 2, status=503),
        response("cut short", 3, truncated=True),
        response("nowhere", 4, target_uri=None),
        response("never", None),
        revisit("same digest", 5, profile="identical-payload-digest"),
        {},
    ]
    result_df = resolve(
        spark, [stored_response, stored_response, *ignored_records, *revisits]
    )
    assert collect_sorted_rows(result_df, "record_id", "outcome", "payload") == [
        (str(n), outcome, b"page r" if outcome == "resolved" else None)
        for n, (outcome, _, _) in enumerate(cases)
    ]


def test_only_permitted_headers_are_updated(spark):
    payload = b"x" * 3_000_000
    old_headers = ["Content-Length: 6", "Link: a", "Link: b", "Server: s", "X-Hop: old"]
    new_headers = [
        "content-length: 0",
        "link: c",
        "Age: 1",
        "Connection: close, X-Hop",
        "X-Hop: new",
    ]
    revisit_record = revisit("v", 2, *new_headers)
    rows = resolve(
        spark,
        [
            response(None, 1, *old_headers, payload=payload),
            revisit_record,
            revisit_record,
        ],
    ).collect()
    merged_headers = [
        "Content-Length: 6",
        "Server: s",
        "X-Hop: old",
        "link: c",
        "Age: 1",
    ]
    assert [([": ".join(h) for h in r.headers], r.payload) for r in rows] == [
        (merged_headers, payload)
    ] * 2


def test_empty_input_returns_no_rows(spark):
    assert resolve(spark, []).isEmpty()
    assert parse_records(
        spark.createDataFrame([(None,), (b"",)], "content BINARY")
    ).isEmpty()


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_files_are_read_up_to_first_corrupt_record(spark, tmp_path, pack):
    def encode_record(warc_type, day, block):
        header = (
            f"WARC/1.0\r\nwarc-type: {warc_type}\r\nWARC-Target-URI: <{URL}>\r\n"
            f"WARC-Date: 2025-03-0{day}T00:00:00Z\r\nContent-Length: {len(block)}\r\n\r\n"
        )
        return pack(header.encode() + block + b"\r\n\r\n")

    body = b"\xff\r\n\r\nWARC/1.0\r\n"
    full_record = encode_record(
        "response", 1, b"HTTP/1.1 200 OK\r\nVary: a,\r\n\tb\r\n\r\n" + body
    )
    (tmp_path / "one.warc").write_bytes(
        encode_record("warcinfo", 1, b"about: none") + full_record + full_record[:-30]
    )
    (tmp_path / "two.warc").write_bytes(
        encode_record("revisit", 2, b"HTTP/1.1 304 Not Modified\r\n\r\n")
    )
    records_df = read_warc(spark, str(tmp_path))
    warc_types = [
        warc_type for (warc_type,) in collect_sorted_rows(records_df, "warc_type")
    ]
    assert warc_types == ["malformed", "response", "revisit", "warcinfo"]
    assert collect_sorted_rows(resolve_revisits(records_df), "headers", "payload") == [
        ([("Vary", "a, b")], body)
    ]


@pytest.mark.parametrize("length", [-1, 10**13, 10**30])
def test_invalid_content_length_marks_record_malformed(spark, length):
    content = f"WARC/1.0\r\nContent-Length: {length}\r\n\r\nshort".encode()
    archives_df = spark.createDataFrame(
        [(content,), (gzip.compress(content),)], "content BINARY"
    )
    assert (
        collect_sorted_rows(parse_records(archives_df), "warc_type")
        == [("malformed",)] * 2
    )
