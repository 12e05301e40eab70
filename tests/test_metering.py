from datetime import timedelta

import pytest

from tests.builders import create_table_df, log_rows
from tests.compare import collect_sorted_rows
from topicyard.jobs.metering import report_throughput
from topicyard.operators.metering import (
    peak_throughput,
    throughput_reports,
    write_stalls,
)
from topicyard.operators.sessions import sessionize_writes
from topicyard.sources.tables import DELIVERY_LOG


def log(spark, *entries):
    return create_table_df(spark, DELIVERY_LOG, log_rows(*entries))


@pytest.mark.parametrize(
    "entries, expected",
    [
        pytest.param(
            [(0, 1, 10), (0.5, 2, 30)], [(2, 20.0, 1.0, 20.0)], id="one burst"
        ),
        pytest.param([(0, 1, 10), (0.5, None, 10)], [], id="backlog"),
        pytest.param([(1, 1, 10)], [(1, 10.0, None, None)], id="no time elapsed"),
        pytest.param(
            [(0, 3, 4), (0, 3, 5), (0, 3, 6)], [(3, 5.0, 1.0, 5.0)], id="exact mean"
        ),
        pytest.param(
            [(0, 1, 10), (0, 50, 100)],
            [(1, 100.0, 0.02, 2.0)],
            id="backlog over an idle gap",
        ),
    ],
)
def test_throughput_is_reported_when_backlog_clears(spark, entries, expected):
    reports_df = throughput_reports(log(spark, *entries))
    assert (
        collect_sorted_rows(
            reports_df, "n_written", "mean_bytes", "records_per_s", "bytes_per_s"
        )
        == expected
    )


@pytest.mark.parametrize(
    "second_write, sizes", [(31, [(2,)]), (31.000001, [(1,), (1,)])]
)
def test_session_ends_only_when_gap_is_exceeded(spark, second_write, sizes):
    sessions_df = sessionize_writes(log(spark, (0, 1, 10), (30, second_write, 10)))
    assert collect_sorted_rows(sessions_df, "n_written") == sizes


def test_throughput_reports_match_reference_implementation(strained, awkward_dir):
    log_df = DELIVERY_LOG.read(strained, awkward_dir)
    rows = log_df.selectExpr(
        "job",
        "unix_micros(read_ts) AS read",
        "unix_micros(write_ts) AS write",
        "payload",
    ).collect()
    expected = []
    for job, write_ts in {(row.job, row.write) for row in rows if row.write}:
        job_rows = [row for row in rows if row.job == job]
        written = sorted(
            (r for r in job_rows if r.write and r.write <= write_ts),
            key=lambda r: r.write,
        )
        if len(written) != sum(row.read <= write_ts for row in job_rows):
            continue
        session_rows = [written.pop()]
        while written and session_rows[-1].write - written[-1].write <= 30_000_000:
            session_rows.append(written.pop())
        mean_bytes = sum(len(row.payload) for row in session_rows) / len(session_rows)
        expected.append(
            (
                job,
                write_ts,
                min(row.read for row in session_rows),
                len(session_rows),
                mean_bytes,
            )
        )
    reports_df = throughput_reports(log_df).selectExpr(
        "job",
        "unix_micros(write_ts)",
        "unix_micros(started_at)",
        "n_written",
        "mean_bytes",
    )
    assert collect_sorted_rows(reports_df) == sorted(expected) != []


def test_rejects_session_gap_below_one_second(spark):
    with pytest.raises(ValueError, match="one second"):
        sessionize_writes(log(spark), timedelta(0))


def test_peak_window_excludes_start_and_picks_earliest_on_ties(spark):
    log_df = log(spark, (0, 0, 1), (0, 29, 2), (0, 30, 4), (0, 59, 8))
    assert collect_sorted_rows(peak_throughput(log_df), "n_written", "total_bytes") == [
        (2, 3)
    ]


def test_pending_message_is_counted_in_multiple_stalls(spark):
    log_df = log(spark, (0, 1, 1), (2, 200, 10), (70, 100, 100), (500, 501, 1000))
    assert collect_sorted_rows(write_stalls(log_df), "n_waiting", "waiting_bytes") == [
        (1, 10),
        (1, 10),
    ]


def test_report_rerun_overwrites_summary_lines(spark, tmp_path):
    log_df = log(spark, (0, 2, 10), (8, 8, 30))
    report_throughput(log_df, str(tmp_path))
    report_throughput(log_df, str(tmp_path), gap=timedelta(seconds=5))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path)), "bytes_line", "records_line"
    ) == [
        (
            "Avg throughput of 1 messages: 5.0 bytes/second",
            "Avg throughput of 1 messages: 0.5 records/second",
        ),
        (
            "Avg throughput of 1 messages: n/a bytes/second",
            "Avg throughput of 1 messages: n/a records/second",
        ),
    ]
