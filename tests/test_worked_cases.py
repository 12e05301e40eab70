"""Small test cases with hand-computed expected rows, independent of the plans and their SQL."""

from datetime import date

import pytest

from tests.builders import (
    START,
    TRUNCATED_PAYLOAD,
    at,
    log_rows,
    record,
    source_rows,
    write_tables,
)
from topicyard.plans import (
    audit,
    diagnosis,
    estimates,
    metering,
    offsets,
    records,
    verdicts,
)

# Each payload is four bytes. A to E route to random1, and TWO routes to random2.
A, B, C, D, E = (record(n, 1, "a") for n in range(5))
TWO = record(9, 2, "a")
HOUR, DAY = 3600, 86_400


@pytest.fixture
def check(spark, tmp_path):
    def assert_plan_output(plan, expected, **tables):
        result = plan(spark, write_tables(tmp_path, **tables)).toArrow().to_pylist()
        rows = [tuple(row.values()) for row in result]
        for row in expected:
            assert row in rows
            rows.remove(row)
        assert not rows

    return assert_plan_output


def make_target_row(topic, payload, offset=0, second=0, partition=0):
    return partition, offset, at(second), payload, topic


def make_verdict_row(arrival_no, key, second, verified):
    return arrival_no, key, round((START.timestamp() + second) * 1000), verified


def test_faults_are_classified(check):
    check(
        diagnosis.classify_faults,
        [
            ("random1", "lost", 1, 2),
            ("random1", "sent_elsewhere", 1, 1),
            ("random1", "duplicated", 1, 2),
            ("random01", "misrouted_in", 1, 1),
            ("random01", "foreign", 3, 4),
        ],
        source_messages=source_rows([A, A, B, C, TWO, TRUNCATED_PAYLOAD]),
        target_messages=[
            *[make_target_row("random1", C)] * 3,
            *(
                make_target_row("random01", payload)
                for payload in (B, None, None, TRUNCATED_PAYLOAD, D)
            ),
            make_target_row("random2", TWO),
        ],
    )


def test_detects_misroutes_from_target_messages_only(check):
    target_payloads = [A, record(0, -1, ""), None, TRUNCATED_PAYLOAD]
    check(
        diagnosis.misroute_matrix,
        [
            ("random1", "random-1", 1, 0.25, at(1), at(1)),
            ("random1", "undecodable", 2, 0.5, at(2), at(3)),
            ("Random1", "random1", 1, 1.0, at(0), at(0)),
        ],
        target_messages=[
            make_target_row("random1", p, n, n) for n, p in enumerate(target_payloads)
        ]
        + [make_target_row("Random1", A)],
    )


def test_distinguishes_reencoding_from_content_changes(check):
    source_payloads = [A, record(-1, 1, "b"), record(-1, 1, "a"), C]
    check(
        diagnosis.altered_records,
        [
            ("random1", 0, 1, 1, "00020261", "0002026100", True),
            ("random1", -1, 2, 1, "01020261", "01020263", False),
        ],
        source_messages=source_rows(source_payloads),
        target_messages=[
            make_target_row("random1", p) for p in (A + b"\0", record(-1, 1, "c"), D)
        ],
    )


def test_mismatch_ranges_round_down_and_are_detected_when_counts_match(check):
    check(
        diagnosis.narrow_mismatch_ranges,
        [
            *(("random1", width, -width, 2, 2) for width in (16777216, 262144, 4096)),
            ("random1", 64, -64, 1, 1),
        ],
        source_messages=source_rows([record(-1, 1, ""), record(-65, 1, ""), A]),
        target_messages=[
            make_target_row("random1", p)
            for p in (record(-64, 1, ""), record(-65, 1, ""), A)
        ],
    )


def test_pairs_duplicates_by_time_then_partition_then_offset(check):
    check(
        diagnosis.pair_deliveries,
        [
            ("random1", "00020261", 1, 0, 9, 0, 8, -1_000_000),
            ("random1", "00020261", 2, 1, 0, 0, 7, 3_000_000),
            ("random1", "00020261", 3, 0, 1, None, None, None),
            ("random1", None, 1, None, None, 0, 3, None),
        ],
        source_messages=[(1, 0, at(5), A), (0, 9, at(5), A), (0, 1, at(6), A)],
        target_messages=[
            make_target_row("random1", A, 7, 8),
            make_target_row("random1", A, 8, 4),
            make_target_row("random1", None, 3),
            make_target_row("random4", A),
        ],
    )


def test_delay_percentiles_round_rank_up(check):
    arrival_seconds = {A: -2, B: 1, C: 5, D: 2 * DAY}
    check(
        diagnosis.delivery_delay_report,
        [
            (
                "random1",
                date(2025, 3, 8),
                5,
                4,
                10**6,
                2 * DAY * 10**6,
                2 * DAY * 10**6,
            ),
            ("random1", date(2025, 3, 9), 1, 0, None, None, None),
        ],
        source_messages=[(0, n, at(0), p) for n, p in enumerate([A, B, C, D, E])]
        + [(0, 9, at(DAY), A)],
        target_messages=[
            make_target_row("random1", p, second=second)
            for p, second in arrival_seconds.items()
        ],
    )


def test_order_violations_only_compare_unique_messages_in_same_partition_pair(check):
    check(
        diagnosis.order_violations,
        [("random1", 4, 2, False), ("random2", 1, 0, True)],
        source_messages=source_rows([A, B, C, D, E, E, TWO]),
        target_messages=[
            *(
                make_target_row("random1", p, offset)
                for offset, p in enumerate([E, E, C, A, B])
            ),
            make_target_row("random1", D, partition=1),
            make_target_row("random2", TWO),
        ],
    )


def test_unverified_periods_use_arrival_order_not_event_time(check):
    events = [
        (1, 10, False),
        (2, 10, False),
        (5, 7, True),
        (6, 20, True),
        (9, 30, False),
    ]
    check(
        verdicts.unverified_spells,
        [
            ("random1", 1, at(10), 2, at(7), -3000),
            ("random1", 9, at(30), 1, None, None),
        ],
        verdict_log=[make_verdict_row(n, "1", *rest) for n, *rest in events]
        + [make_verdict_row(3, "01", 0, True)],
    )


def test_hourly_status_breaks_ties_and_forward_fills_inactive_topics(check):
    check(
        verdicts.status_board_hourly,
        [
            (at(0), "random1", at(50), False, 3, 1),
            (at(2 * HOUR), "random1", at(50), False, 0, 0),
            (at(2 * HOUR), "random2", at(2 * HOUR), True, 1, 0),
        ],
        verdict_log=[
            make_verdict_row(1, "1", 50, True),
            make_verdict_row(2, "1", 50, False),
            make_verdict_row(3, "2", 2 * HOUR, True),
            make_verdict_row(4, "1", 49, True),
        ],
    )


def test_verdict_lines_use_utc_with_millisecond_precision(check):
    before_epoch = "1969-12-31 23:59:59.999"
    after_epoch = "2025-03-08 17:00:00.040"
    check(
        verdicts.verdict_lines,
        [
            (
                1,
                "random 2",
                before_epoch,
                f"Topic random 2 is VERIFIED at {before_epoch}",
            ),
            (
                2,
                "random1",
                after_epoch,
                f"Topic random1 is NOT VERIFIED at {after_epoch}",
            ),
        ],
        verdict_log=[
            (1, " 2", -1, True),
            make_verdict_row(2, "1", 17 * HOUR + 0.04, False),
        ],
    )


def test_consumer_lag_reflects_offset_rewind_and_ignores_failed_commits(check):
    commits = [(99, 0), (1, 1), (2, 1), (None, 2)]
    check(
        offsets.consumer_lag,
        [
            ("a", 0, 2, 2, 4, at(-5)),
            ("a", 1, None, 1, 4, at(0)),
            ("b", 0, 8, 0, 0, None),
            ("b", 1, None, 1, 4, at(0)),
        ],
        source_messages=[
            *source_rows([A, B, None]),
            *[(0, 7, at(-5), C)] * 2,
            (1, 0, at(0), D),
        ],
        offset_commits=[("a", 0, offset, at(second)) for offset, second in commits]
        + [("b", 0, 8, at(0)), ("b", 5, 0, at(0))],
    )


def test_detects_offset_gaps_within_each_topic_partition(check):
    check(
        offsets.offset_gaps,
        [
            ("source", "inbound", 0, 6, 62, 57),
            ("source", "inbound", 0, 65, 2**33 - 1, 2**33 - 65),
            ("target", "t", 0, -1, -1, 1),
        ],
        source_messages=[(0, offset, at(0), None) for offset in (5, 63, 63, 64, 2**33)],
        target_messages=[
            make_target_row("t", A, -2),
            make_target_row("t", A, 0),
            make_target_row("T", A, -1),
        ],
    )


def test_coverage_classifies_expected_offsets_by_delivery_outcome(check):
    writes = [
        (0, at(1)),
        (1, None),
        (2, at(1)),
        (2, at(1)),
        (4, at(1)),
        (9, None),
        (9, None),
    ]
    check(
        offsets.delivery_coverage,
        [(0, 4, 1, 1, 1, 1, 2, 1)],
        source_messages=source_rows([A, B, C, D, record(0, -1, "")]) + source_rows([A]),
        delivery_log=[
            ("job", "w", 0, offset, A, at(0), written_at)
            for offset, written_at in writes
        ],
    )


def test_reconciles_each_verifying_router_independently(check):
    check(
        audit.reconcile_from_settings,
        [
            ("keys", "random1", 2, 2, 1, 1, False),
            ("keys", "random2", 1, 1, 0, 0, True),
            ("ids", "random1", 1, 2, 0, 1, False),
        ],
        source_messages=source_rows([A, B, TWO]),
        target_messages=[
            make_target_row("random1", B),
            make_target_row("random1", None),
            make_target_row("random2", TWO),
        ],
        router_settings=[
            ("keys", "listed", None, None, None, "1,2,2,3", "TRUE", None),
            ("ids", "all", "inbound", None, "id", "1", "true", None),
            ("padded", "listed", None, None, None, "1", "true ", None),
            ("chained", "listed", "random1", None, None, "1", "true", None),
        ],
    )


def test_key_profile_covers_every_row(check):
    payloads = [
        A,
        record(0, 1, "abc"),
        record(0, 0, ""),
        record(0, -3, ""),
        None,
        TRUNCATED_PAYLOAD,
    ]
    check(
        records.route_key_profile,
        [
            ("1", "listed", 4, 0.5, 18, 6, 2),
            ("0", "unlisted", 1, 0.125, 3, 3, 1),
            ("-3", "negative", 1, 0.125, 3, 3, 1),
            ("undecodable", "undecodable", 2, 0.25, 4, 4, 1),
        ],
        source_messages=source_rows(payloads) + source_rows([B], partition=1) * 2,
    )


def test_repeated_ids_distinguish_retries_from_conflicts_and_duplicate_reads(check):
    negative_id_payload = record(-1, 1, "")
    check(
        records.repeated_record_ids,
        [(0, 2, 1, 1, at(0), at(1), "resent"), (-1, 2, 2, 1, at(2), at(3), "conflict")],
        source_messages=source_rows(
            [A, A, negative_id_payload, negative_id_payload + b"!"]
        )
        + source_rows([B], 9) * 2,
    )


def test_meter_totals_roll_up_by_worker_job_and_overall(check):
    unwritten_totals = (1, at(-1), 0, None, 0, None)
    check(
        metering.meter_totals,
        [
            ("worker", "job", "w", 2, at(0), 2, at(9), 5, 2.5),
            ("worker", "job", None, *unwritten_totals),
            ("job", "job", None, 3, at(-1), 2, at(9), 5, 2.5),
            ("all", None, None, 3, at(-1), 2, at(9), 5, 2.5),
        ],
        delivery_log=[
            *log_rows((0, 9, 2), (1, 2, 3)),
            ("job", None, 0, 0, A, at(-1), None),
        ],
    )


def test_backlog_applies_simultaneous_events_together_and_can_be_negative(check):
    check(
        metering.backlog_by_minute,
        [("job", at(0), 0, 1, -1, -1), ("job", at(60), 4, 2, 2, 1)],
        delivery_log=log_rows((60, 59, 1), (61, 70, 1), (70, 119, 1), (80, None, 1)),
    )


def test_share_anomalies_flag_empty_hours_as_low_and_spikes_as_high(check):
    check(
        estimates.topic_share_anomalies,
        [
            ("a", at(0), 25, 12.5, 5.0, "high"),
            ("b", at(0), 0, 12.5, -5.0, "low"),
            ("a", at(HOUR), 0, 8.0, -4.0, "normal"),
            ("b", at(HOUR), 16, 8.0, 4.0, "normal"),
            ("a", at(DAY), 0, 4.5, -3.0, "normal"),
            ("b", at(DAY), 9, 4.5, 3.0, "normal"),
        ],
        target_messages=[make_target_row("a", None)] * 25
        + [make_target_row("b", A, second=HOUR)] * 16
        + [make_target_row("b", A, second=DAY)] * 9,
    )


def test_payload_display_handles_arbitrary_bytes(check):
    payloads = [None, b"", b"\0\xc3\xa9 ", b"\xe2\x82a\xff\x80"]
    check(
        records.payload_display,
        [
            ("t", 0, 0, None, None),
            ("t", 0, 1, 0, ""),
            ("t", 0, 2, 4, "\0é "),
            ("t", 0, 3, 5, "�a��"),
        ],
        target_messages=[
            make_target_row("t", payload, n) for n, payload in enumerate(payloads)
        ],
    )
