"""Each step appends rows and starts a new job on the same state directory to exercise restarts."""

from collections import Counter
from datetime import datetime

import pytest

from tests.builders import (
    append_parquet_file,
    at,
    log_rows,
    record,
    source_rows,
    target_rows,
)
from tests.compare import collect_sorted_rows, count_scanned_rows
from tests.restarts import delete_last_commit
from topicyard import Route, Verifier
from topicyard.operators.reconcile import reconcile
from topicyard.plans.audit import read_audit_sides
from topicyard.plans.monitoring import live_verdict_feed
from topicyard.plans.routes import LISTED_KEYS_ROUTE
from topicyard.sources.reports import COMPACT_EVERY
from topicyard.sources.tables import (
    DELIVERY_LOG,
    SOURCE_MESSAGES,
    TARGET_MESSAGES,
    VERDICT_LOG,
)
from topicyard.streaming.monitors import (
    JobMeters,
    OverdueAlerts,
    SessionTracker,
    StatusBoard,
    TopicRates,
)
from topicyard.streaming.verifier import VerdictFeed

A, B, C = (record(n, 1, "a") for n in range(3))


@pytest.fixture
def state(tmp_path):
    return tmp_path / "state"


@pytest.fixture
def feed(spark, tmp_path, state):
    def append_and_run(job_cls, table, rows, *args):
        append_parquet_file(tmp_path, table, rows)
        job = job_cls(table.stream(spark, str(tmp_path)), *args, str(state))
        job.catch_up()
        return job

    return append_and_run


@pytest.fixture
def feed_both(spark, tmp_path, state):
    def append_and_run(job_cls, sent_rows, delivered_rows, **settings):
        append_parquet_file(tmp_path, SOURCE_MESSAGES, sent_rows)
        append_parquet_file(tmp_path, TARGET_MESSAGES, delivered_rows)
        streams = [
            t.stream(spark, str(tmp_path)) for t in (SOURCE_MESSAGES, TARGET_MESSAGES)
        ]
        job = job_cls(*streams, Route(values=["1", "2"]), str(state), **settings)
        job.catch_up()
        return job

    return append_and_run


def apply_batch(spark, job_cls, state, batch_id, source_payloads, target_payloads):
    """Run one micro-batch outside a streaming query, with offsets after all earlier batches."""
    start_offset = 10**6 * batch_id
    batch_dir = state.parent / f"batch-{batch_id}"
    append_parquet_file(
        batch_dir, SOURCE_MESSAGES, source_rows(source_payloads, start_offset)
    )
    append_parquet_file(
        batch_dir,
        TARGET_MESSAGES,
        target_rows("random1", target_payloads, start_offset),
    )
    input_dfs = [
        table.read(spark, str(batch_dir))
        for table in (SOURCE_MESSAGES, TARGET_MESSAGES)
    ]
    job = job_cls(*input_dfs, Route(), str(state))
    job.apply(job.stream, batch_id)
    return job


def test_verifier_matches_in_either_order_and_evicts_zero_balances(feed_both, state):
    delivered_rows = target_rows("random1", [B]) + target_rows("random2", [None])
    verifier = feed_both(Verifier, source_rows([A, A]), delivered_rows)
    assert collect_sorted_rows(verifier.pending(), "payload", "balance") == [
        (None, -1),
        (A, 2),
        (B, -1),
    ]

    delete_last_commit(state)
    verifier = feed_both(
        Verifier, source_rows([B], 2), target_rows("random1", [A, A], 10**8)
    )
    assert collect_sorted_rows(verifier.pending()) == [("random2", None, -1)]
    assert collect_sorted_rows(
        verifier.boards(), "batch_id", "topic", "missing", "surplus", "verified"
    ) == [
        (0, "random1", 2, 1, False),
        (0, "random2", 0, 1, False),
        (1, "random1", 0, 0, True),
        (1, "random2", 0, 1, False),
    ]


@pytest.mark.parametrize("parity", [False, True])
def test_verdict_feed_matches_per_message_verification(feed_both, parity):
    batches = [[(A, 1), (A, 1), (B, -1)], [(C, 1), (A, -1), (B, 1), (C, -1), (A, -1)]]
    balances = Counter()
    expected = []
    started_at = datetime.now()
    for batch in batches:
        sent_rows, delivered_rows = [], []
        for payload, sign in batch:
            step = len(expected) + 1
            sent_rows += source_rows([payload] * (sign > 0), step)
            delivered_rows += target_rows("random1", [payload] * (sign < 0), step)
            balances[payload] += sign
            pending_count = sum(
                abs(b) % 2 if parity else abs(b) for b in balances.values()
            )
            expected.append((step, pending_count, pending_count == 0))
        verdicts_df = feed_both(
            VerdictFeed, sent_rows, delivered_rows, parity=parity
        ).verdicts()
    assert (
        collect_sorted_rows(verdicts_df, "step_no", "pending", "verified") == expected
    )
    assert all(
        started_at <= verdict.checked_at <= datetime.now()
        for verdict in verdicts_df.collect()
    )


def test_verdict_feed_covers_all_messages_and_converges_to_batch_audit(
    strained, awkward_dir
):
    audit_rows = reconcile(
        read_audit_sides(strained, awkward_dir, LISTED_KEYS_ROUTE)
    ).collect()
    verdicts = collect_sorted_rows(
        live_verdict_feed(strained, awkward_dir), "topic", "step_no", "pending"
    )
    assert len(audit_rows) == 3
    for audit_row in audit_rows:
        steps, pending_counts = zip(
            *[row[1:] for row in verdicts if row[0] == audit_row.topic]
        )
        assert steps == tuple(range(1, audit_row.n_source + audit_row.n_target + 1))
        assert {
            abs(curr - prev) for prev, curr in zip((0, *pending_counts), pending_counts)
        } == {1}
        assert pending_counts[-1] == audit_row.missing + audit_row.surplus


def test_alerts_are_raised_updated_and_cleared(feed_both, state):
    def run_alerts(sent_rows, delivered_rows):
        return collect_sorted_rows(
            feed_both(OverdueAlerts, sent_rows, delivered_rows).alerts(),
            "msg_offset",
            "status",
        )

    assert run_alerts(source_rows([A, B, C], 100), []) == [
        (n, "undelivered") for n in (100, 101, 102)
    ]
    deliveries = target_rows("random1", [A], 130) + target_rows("random1", [B], 132)
    assert run_alerts([], deliveries) == [(101, "late"), (102, "undelivered")]

    # An earlier copy of A arrives out of order, so the delivery is matched to it instead.
    delete_last_commit(state)
    assert run_alerts(source_rows([A], 0), []) == [
        (0, "late"),
        (100, "undelivered"),
        (101, "late"),
        (102, "undelivered"),
    ]


def test_status_board_keeps_latest_verdict_by_arrival_order(feed, state):
    feed(StatusBoard, VERDICT_LOG, [(5, "1", 900, True), (6, "2", 900, True)], "t")
    delete_last_commit(state)
    next_batch = [(4, "1", 999, False), (7, "2", 100, False), (1, "3", 0, True)]
    status_df = feed(StatusBoard, VERDICT_LOG, next_batch, "t").board()
    assert collect_sorted_rows(status_df, "topic", "arrival_no", "verified") == [
        ("t1", 5, True),
        ("t2", 7, False),
        ("t3", 1, True),
    ]


def test_replayed_batch_is_metered_exactly_once(feed, state):
    feed(
        JobMeters,
        DELIVERY_LOG,
        log_rows((0, 1, 10)) + log_rows((0, None, 5), job="stuck"),
    )
    delete_last_commit(state)
    report_df = feed(JobMeters, DELIVERY_LOG, log_rows((1, 4, 30))).report()
    assert collect_sorted_rows(
        report_df, "job", "n_read", "backlog", "bytes_per_s"
    ) == [
        ("job", 2, 0, 10.0),
        ("stuck", 1, 1, None),
    ]


def test_long_payloads_remain_readable_after_compaction(spark, state):
    a, b, c = (record(n, 1, "long" * 50) for n in range(3))
    batches = {
        0: ([a, b, c], []),
        COMPACT_EVERY - 1: ([c], [a]),
        COMPACT_EVERY: ([a], [b]),
    }
    for batch_id, (source_payloads, target_payloads) in batches.items():
        verifier = apply_batch(
            spark, Verifier, state, batch_id, source_payloads, target_payloads
        )
    assert collect_sorted_rows(
        spark.read.parquet(f"{state}/pending/compacted"), "payload"
    ) == [(b,), (c,)]
    assert collect_sorted_rows(verifier.pending(), "payload", "balance") == [
        (a, 1),
        (c, 2),
    ]
    assert collect_sorted_rows(verifier.board(), "missing", "surplus") == [(3, 0)]


def test_verifier_reads_each_message_once_across_restart(spark, tmp_path, state):
    for start_offset in (0, 10):
        payloads = [
            record(n, 1, "long" * 50) for n in range(start_offset, start_offset + 10)
        ]
        append_parquet_file(
            tmp_path, SOURCE_MESSAGES, source_rows(payloads, start_offset)
        )
        append_parquet_file(
            tmp_path,
            TARGET_MESSAGES,
            target_rows("random1", payloads[:4], start_offset),
        )
        streams = [
            t.stream(spark, str(tmp_path)) for t in (SOURCE_MESSAGES, TARGET_MESSAGES)
        ]
        verifier = Verifier(*streams, Route(), str(state))
        query = verifier.start()
        query.awaitTermination()
        assert sum(progress.numInputRows for progress in query.recentProgress) == 14
    assert collect_sorted_rows(verifier.board(), "missing", "surplus") == [(12, 0)]


@pytest.mark.parametrize("session_name", ["spark", "strained"])
def test_verifier_preserves_bytes_and_sizes_of_edge_case_payloads(
    request, session_name, state
):
    session = request.getfixturevalue(session_name)
    long_payload = record(1, 1, "long" * 50)
    unmatched_payloads = [None, b"", b"-" * 63, b"-" * 64]
    batches = [
        ([long_payload] * 3 + [None], unmatched_payloads),
        ([], []),
        ([A], [A]),
        ([], [long_payload, None]),
    ]
    for batch_id, (source_payloads, target_payloads) in enumerate(batches):
        verifier = apply_batch(
            session, Verifier, state, batch_id, source_payloads, target_payloads
        )
    balances = dict(collect_sorted_rows(verifier.pending(), "payload", "balance"))
    assert balances == dict.fromkeys(unmatched_payloads, -1) | {
        None: -2,
        long_payload: 2,
    }
    assert collect_sorted_rows(
        verifier.board(), "n_source", "n_target", "target_bytes"
    ) == [(4, 7, 63 + 64 + len(A) + len(long_payload))]


def test_small_batch_avoids_full_scan_of_pending_state(spark, state):
    payloads = [record(n, 1, "") for n in range(400_000)]
    verifier = apply_batch(spark, Verifier, state, 0, payloads, [])
    target_payloads = payloads[::40_000]
    assert (
        count_scanned_rows(
            spark, lambda: apply_batch(spark, Verifier, state, 1, [], target_payloads)
        )
        < 50_000
    )
    assert collect_sorted_rows(verifier.board(), "missing", "surplus") == [(399_990, 0)]


def test_alert_scan_size_is_stable_across_fully_delivered_batches(spark, state):
    def measure_batch_scan(batch_id):
        # Every other message is the same heartbeat.
        payloads = [A if n % 2 else record(n, 1, str(batch_id)) for n in range(2000)]
        return count_scanned_rows(
            spark,
            lambda: apply_batch(
                spark, OverdueAlerts, state, batch_id, payloads, payloads
            ),
        )

    scanned_row_counts = [
        measure_batch_scan(batch_id) for batch_id in range(COMPACT_EVERY + 2)
    ]
    assert scanned_row_counts[-1] <= 1.1 * scanned_row_counts[1]


def test_very_late_message_updates_its_event_time_window(feed):
    feed(
        TopicRates,
        TARGET_MESSAGES,
        [(0, 0, at(0), b"ab", "t"), (0, 1, at(10**7), None, "t")],
    )
    report_df = feed(
        TopicRates, TARGET_MESSAGES, [(0, 2, at(59.999999), b"c", "t")]
    ).report()
    assert collect_sorted_rows(report_df, "n_messages", "total_bytes") == [
        (1, 0),
        (2, 3),
    ]


def test_late_write_extends_or_merges_sessions(feed, state):
    def ingest_and_get_session_sizes(*seconds):
        tracker = feed(
            SessionTracker, DELIVERY_LOG, log_rows(*[(s, s, 1) for s in seconds])
        )
        return [
            size
            for _, size in collect_sorted_rows(
                tracker.sessions(), "first_write", "n_written"
            )
        ]

    assert ingest_and_get_session_sizes(0, 100, 160, 500) == [1, 1, 1, 1]
    assert ingest_and_get_session_sizes(130) == [1, 3, 1]
    delete_last_commit(state)
    assert ingest_and_get_session_sizes(470, 190) == [1, 4, 2]
