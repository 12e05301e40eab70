from collections import Counter
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import (
    START,
    TRUNCATED_PAYLOAD,
    at,
    create_table_df,
    record,
    source_rows,
    target_rows,
)
from tests.compare import get_physical_plan, collect_sorted_rows
from topicyard import FolderTopics, Route
from topicyard.jobs.audit import IncrementalAudit, verify_delivery
from topicyard.jobs.repair import RepairError, remove_surplus, resend_missing
from topicyard.operators.history import verdict_history
from topicyard.operators.reconcile import (
    build_audit_sides,
    reconcile,
    reconcile_by_parity,
    get_unmatched_balances,
)
from topicyard.plans.audit import read_source_and_targets
from topicyard.sources.reports import VersionedTable
from topicyard.sources.tables import SOURCE_MESSAGES, TARGET_MESSAGES
from topicyard.sources.topics import MESSAGE_COLUMNS

# These payloads decode to the same string because each starts with one invalid UTF-8 byte.
PAYLOADS = {"A": record(64, 1, "a"), "B": record(65, 1, "a")}
DAY = 86_400


def create_source_and_target_dfs(spark, source_labels: str, target_labels: str):
    return (
        create_table_df(
            spark, SOURCE_MESSAGES, source_rows(map(PAYLOADS.get, source_labels))
        ),
        create_table_df(
            spark,
            TARGET_MESSAGES,
            target_rows("random1", map(PAYLOADS.get, target_labels)),
        ),
    )


def collect_fault_counts(source_df, target_df, column):
    verdicts_df = reconcile(build_audit_sides(source_df, target_df, Route()))
    return collect_sorted_rows(verdicts_df.filter(f"{column} > 0"), "topic", column)


@pytest.mark.parametrize(
    "sent, arrived, missing, surplus, passes_parity",
    [
        pytest.param("AB", "BA", 0, 0, True, id="reordered"),
        pytest.param("AA", "AA", 0, 0, True, id="repeated on both sides"),
        pytest.param("AB", "A", 1, 0, False, id="lost"),
        pytest.param("A", "AA", 0, 1, False, id="duplicated"),
        pytest.param("A", "B", 1, 1, False, id="altered"),
        pytest.param("AA", "", 2, 0, True, id="both copies lost"),
        pytest.param("A", "AAA", 0, 2, True, id="delivered three times"),
    ],
)
def test_reconciles_by_count_and_by_parity(
    spark, sent, arrived, missing, surplus, passes_parity
):
    sides_df = build_audit_sides(
        *create_source_and_target_dfs(spark, sent, arrived), Route(values=["1", "2"])
    )
    verdicts = collect_sorted_rows(
        reconcile(sides_df), "topic", "missing", "surplus", "verified"
    )
    assert verdicts == [("random1", missing, surplus, missing + surplus == 0)]
    assert collect_sorted_rows(reconcile_by_parity(sides_df), "verified") == [
        (passes_parity,)
    ]


def test_unmatched_balances_equal_multiset_difference_in_both_directions(
    spark, awkward_dir
):
    sides_df = build_audit_sides(*read_source_and_targets(spark, awkward_dir), Route())
    for sign in (1, -1):
        left_df, right_df = (
            sides_df.filter(f"sign = {s}").select("topic", "payload")
            for s in (sign, -sign)
        )
        expected_df = left_df.exceptAll(right_df).groupBy("topic", "payload").count()
        unmatched_df = get_unmatched_balances(sides_df).selectExpr(
            "topic", "payload", f"balance * {sign} AS copies"
        )
        assert (
            collect_sorted_rows(unmatched_df.filter("copies > 0"))
            == collect_sorted_rows(expected_df)
            != []
        )


def test_audit_avoids_join_and_pushes_down_topic_filter(spark, awkward_dir):
    sides_df = build_audit_sides(
        *read_source_and_targets(spark, awkward_dir), Route(values=["1", "2"])
    )
    plan = get_physical_plan(reconcile(sides_df))
    assert "Join" not in plan
    assert "In(topic, [random1,random2])" in plan


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    arrivals=st.lists(
        st.tuples(st.sampled_from("AB"), st.sampled_from([1, -1])), min_size=8
    ),
    parity=st.booleans(),
)
def test_verdict_history_matches_per_message_verification(strained, arrivals, parity):
    signed_rows = [
        (sign, (0, n, at(n), PAYLOADS[label]))
        for n, (label, sign) in enumerate(arrivals)
    ]
    source_df = create_table_df(
        strained, SOURCE_MESSAGES, [row for sign, row in signed_rows if sign > 0]
    )
    delivered_rows = [(*row, "random1") for sign, row in signed_rows if sign < 0]
    target_df = create_table_df(strained, TARGET_MESSAGES, delivered_rows)
    balances, expected = Counter(), []
    for step, (label, sign) in enumerate(arrivals, 1):
        balances[label] += sign
        expected.append(
            (step, sum(abs(b) % 2 if parity else abs(b) for b in balances.values()))
        )
    history_df = verdict_history(
        build_audit_sides(source_df, target_df, Route()), parity=parity
    )
    assert collect_sorted_rows(history_df, "step_no", "pending") == expected


def test_audit_rerun_overwrites_verdicts(spark, tmp_path):
    source_df = create_table_df(
        spark, SOURCE_MESSAGES, source_rows([PAYLOADS["A"], TRUNCATED_PAYLOAD])
    )
    for target_labels, verdict in [("", "NOT VERIFIED"), ("A", "VERIFIED")]:
        verify_delivery(
            source_df,
            create_source_and_target_dfs(spark, "", target_labels)[1],
            Route(values=["1"]),
            str(tmp_path),
        )
        assert collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/verdicts"), "line"
        ) == [(f"Topic random1 is {verdict} at 2025-03-08 00:00:00.000",)]
        quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
        assert collect_sorted_rows(quarantine_df, "msg_offset", "fault") == [
            (1, "truncated")
        ]


@pytest.fixture
def late_delivery(spark):
    """Return source and target data with A delivered two days late and one of two Bs a day late."""
    a, b = PAYLOADS.values()
    sent_rows = [(0, 0, at(0), a), (0, 1, at(1), b), (0, 2, at(2), b)]
    delivered_rows = [(0, 0, at(DAY), b, "random1"), (0, 1, at(2 * DAY), a, "random1")]
    return create_table_df(spark, SOURCE_MESSAGES, sent_rows), create_table_df(
        spark, TARGET_MESSAGES, delivered_rows
    )


def day(n):
    return START.date() + timedelta(days=n)


def test_incremental_audit_carries_forward_only_open_balances(
    spark, tmp_path, late_delivery
):
    for end_day, expected_balances in [
        (0, [1, 2]),
        (1, [1, 1]),
        (2, [1]),
        (2, [1]),
        (0, [1]),
    ]:
        audit = IncrementalAudit(spark, Route(), str(tmp_path))
        audit.run(*late_delivery, day(end_day))
        assert (
            sorted(row.balance for row in audit.open_balances().collect())
            == expected_balances
        )
    assert collect_sorted_rows(audit.verdicts(), "msg_date", "missing") == [
        (day(n), 3 - n) for n in range(3)
    ]


def test_late_row_updates_previously_audited_days(spark, tmp_path, late_delivery):
    source_df, target_df = late_delivery
    audit = IncrementalAudit(spark, Route(), str(tmp_path))
    for end_day in (0, 1):
        audit.run(source_df, target_df.limit(0), day(end_day))
    audit.run(source_df, target_df, day(1))
    assert collect_sorted_rows(audit.verdicts(), "msg_date", "missing") == [
        (day(0), 3),
        (day(1), 2),
    ]

    # The first day's audit results must be preserved after its source data expires.
    audit.run(source_df.limit(0), target_df, day(2))
    assert collect_sorted_rows(audit.verdicts(), "msg_date", "missing") == [
        (day(n), 3 - n) for n in range(3)
    ]
    assert audit.audited_through() == day(2)


def test_failed_incremental_run_is_not_committed(
    spark, tmp_path, late_delivery, monkeypatch
):
    original_write = VersionedTable.write

    def fail_on_balances_write(table, version, df):
        if table.root.endswith("/open"):
            raise OSError("lost before the balances were saved")
        original_write(table, version, df)

    audit = IncrementalAudit(spark, Route(), str(tmp_path))
    source_df, target_df = late_delivery
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionedTable, "write", fail_on_balances_write)
        audit.run(source_df, target_df.filter("msg_offset = 0"), day(2))
    audit.run(source_df, target_df, day(2))
    assert collect_sorted_rows(audit.verdicts(), "msg_date", "missing") == [
        (day(n), 3 - n) for n in range(3)
    ]


def test_resend_missing_sends_only_missing_messages(spark, awkward_dir, tmp_path):
    source_df, target_df = read_source_and_targets(spark, awkward_dir)
    topics = FolderTopics(spark, str(tmp_path))
    topics.append(target_df)
    assert not resend_missing(source_df, Route(), topics).isEmpty()
    assert collect_fault_counts(source_df, topics.read(), "missing") == []
    assert collect_fault_counts(
        source_df, topics.read(), "surplus"
    ) == collect_fault_counts(source_df, target_df, "surplus")
    assert resend_missing(source_df, Route(), topics).isEmpty()


def test_resend_missing_raises_when_resent_message_is_lost(spark, tmp_path):
    class LossyTopics(FolderTopics):
        def append(self, messages_df):
            super().append(messages_df.filter("msg_offset > 0"))

    source_df, _ = create_source_and_target_dfs(spark, "AB", "")
    with pytest.raises(RepairError, match="1 messages"):
        resend_missing(source_df, Route(), LossyTopics(spark, str(tmp_path)))


def test_remove_surplus_drops_only_surplus_messages(spark, awkward_dir, tmp_path):
    source_df, target_df = read_source_and_targets(spark, awkward_dir)
    cleaned_topics, rerun_topics = (
        FolderTopics(spark, str(tmp_path / name)) for name in ("cleaned", "again")
    )
    removed_df = remove_surplus(
        source_df, target_df, Route(), cleaned_topics, str(tmp_path / "first")
    )
    combined_df = cleaned_topics.read().unionByName(removed_df.drop("reason"))
    assert collect_sorted_rows(combined_df) == collect_sorted_rows(
        target_df, *MESSAGE_COLUMNS
    )
    assert collect_fault_counts(source_df, cleaned_topics.read(), "surplus") == []
    assert collect_fault_counts(
        source_df, cleaned_topics.read(), "missing"
    ) == collect_fault_counts(source_df, target_df, "missing")
    assert remove_surplus(
        source_df, cleaned_topics.read(), Route(), rerun_topics, f"{tmp_path}/second"
    ).isEmpty()
