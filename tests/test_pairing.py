"""Test that pairing shuffles non-skewed payloads once and gives the same results under skew."""

import pytest

from tests.builders import START, at, create_table_df, record, source_rows, target_rows
from tests.compare import collect_sorted_rows, count_shuffled_rows
from topicyard import Route
from topicyard.operators.pairing import delay_report
from topicyard.operators.reconcile import build_audit_sides
from topicyard.operators.skew import SkewProfile, sample_for_skew
from topicyard.sources.tables import SOURCE_MESSAGES, TARGET_MESSAGES

SECOND = 10**6
PING = record(0, 1, "ping")


def report(session, sent_rows, delivered_rows):
    dfs = create_table_df(session, SOURCE_MESSAGES, sent_rows), create_table_df(
        session, TARGET_MESSAGES, delivered_rows
    )
    return collect_sorted_rows(delay_report(build_audit_sides(*dfs, Route())))


@pytest.mark.parametrize("n_pings", [0, 1500])
def test_only_skewed_payloads_are_shuffled_twice(spark, n_pings):
    payloads = [record(n, 1, "") for n in range(10_000)] + [PING] * n_pings
    n_messages = len(payloads)

    def assert_delay_report():
        actual = report(
            spark, source_rows(payloads), target_rows("random1", payloads, 2)
        )
        assert actual == [
            ("random1", START.date(), n_messages, n_messages, *[2 * SECOND] * 3)
        ]

    assert count_shuffled_rows(spark, assert_delay_report) < 1.3 * 2 * n_messages


def test_skew_profile_isolates_all_rows_of_null_hot_key(spark):
    df = spark.range(9000).selectExpr("if(id % 3 = 0, NULL, id) AS key")
    skew_profile = SkewProfile(sample_for_skew(df), ["key"])
    assert collect_sorted_rows(df.filter(skew_profile.is_heavy())) == [(None,)] * 3000
    assert collect_sorted_rows(skew_profile.light_groups(df)) == [
        (n,) for n in range(9000) if n % 3
    ]
    assert SkewProfile(sample_for_skew(df.dropna()), ["key"]).heavy_hashes == []


@pytest.mark.parametrize("session_name", ["spark", "strained"])
def test_delay_report_handles_ties_duplicates_and_nulls(request, session_name):
    null_ts_payload = record(1, 2, "")
    null_topic_payload = record(2, 3, "")
    sent_rows = [(0, 0, at(0), PING)] * 9 + [
        (1, None, at(0), PING),
        (0, 1, at(0), None),
    ]
    delivered_rows = [(0, n, at(n), PING, "random1") for n in range(-1, 8)]
    # A row with a null timestamp sorts first and still consumes a matching delivery.
    sent_rows += [(0, 2, None, null_ts_payload), (0, 3, at(5), null_ts_payload)]
    delivered_rows += target_rows(
        "random2", [null_ts_payload, null_ts_payload, None], 6
    )
    sent_rows += [(0, 4, at(0), null_topic_payload)]
    delivered_rows += [
        (0, 0, at(1), null_topic_payload, None),
        (0, 0, None, null_topic_payload, "random3"),
    ]
    assert report(request.getfixturevalue(session_name), sent_rows, delivered_rows) == [
        ("random1", START.date(), 10, 9, 3 * SECOND, 7 * SECOND, 7 * SECOND),
        ("random2", START.date(), 1, 1, *[2 * SECOND] * 3),
        ("random3", START.date(), 1, 0, None, None, None),
    ]
