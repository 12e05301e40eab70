import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sort_array,
)

from tests.builders import (
    TRUNCATED_PAYLOAD,
    append_parquet_file,
    at,
    create_table_df,
    record,
    source_rows,
    write_tables,
)
from tests.compare import assert_results_equal, collect_sorted_rows, run_sql
from tests.restarts import delete_last_commit
from topicyard import FolderTopics, Route, Router, RouterSettings
from topicyard.jobs.repair import resend_missing
from topicyard.plans import live_routing
from topicyard.sources import files
from topicyard.sources.tables import SOURCE_MESSAGES
from topicyard.streaming.meter import COUNT_COLUMNS, RouterMeter
from topicyard.streaming.once import DeduplicatingRouter

LISTED = Route(values=["1", "2"])
ONE, TWO, UNLISTED, NEGATIVE = (record(9, key, "a") for key in (1, 2, 4, -1))


def crash(*_):
    raise OSError("made up for the test: the application is lost")


@pytest.fixture
def topics(spark, tmp_path):
    return FolderTopics(spark, str(tmp_path / "topics"))


@pytest.fixture
def run(spark, tmp_path, topics):
    """Return a helper that appends source rows and runs a new router on the same directories."""

    def run_router(rows, route=LISTED, targets=topics, **settings):
        if rows:
            append_parquet_file(tmp_path, SOURCE_MESSAGES, rows)
        source = SOURCE_MESSAGES.stream(spark, str(tmp_path))
        router = Router(
            source, targets, RouterSettings(route, **settings), str(tmp_path / "state")
        )
        router.catch_up()
        return router

    return run_router


def test_routes_valid_rows_and_quarantines_invalid_rows_with_reason(
    run, topics, tmp_path
):
    run(
        source_rows([ONE, UNLISTED, NEGATIVE, TRUNCATED_PAYLOAD]),
        Route(digits_only=True),
    )
    assert collect_sorted_rows(topics.read(), "topic", "payload") == [
        ("random1", ONE),
        ("random4", UNLISTED),
    ]
    assert collect_sorted_rows(topics.quarantined(), "msg_offset", "fault") == [
        (2, "bad_key"),
        (3, "truncated"),
    ]
    assert (tmp_path / "topics" / "topic=random4").is_dir()


def test_strict_mode_fails_without_committing_batch(run, topics):
    with pytest.raises(
        StreamingQueryException, match="truncated partition_id=0 msg_offset=1"
    ):
        run(source_rows([ONE, TRUNCATED_PAYLOAD]), strict=True, meter=True)
    assert topics.stored().isEmpty()


def test_restart_does_not_reprocess_input(run, topics, tmp_path):
    run(source_rows([ONE, TWO]))
    for processed_file in (tmp_path / "source_messages.parquet").iterdir():
        processed_file.write_text("made up for the test: no longer Parquet")
    run(source_rows([ONE], first_offset=2))
    stored_files = topics.stored().inputFiles()
    run([])
    assert topics.stored().inputFiles() == stored_files
    assert collect_sorted_rows(topics.read(), "msg_offset") == [(0,), (1,), (2,)]


def test_crash_before_checkpoint_commit_creates_no_duplicates(run, topics, tmp_path):
    run(source_rows([ONE, TWO]), verify=True, meter=True)
    for component in ("router", "verifier"):
        delete_last_commit(tmp_path / "state" / "consumer=consumer_1" / component)
    router = run(source_rows([ONE], first_offset=2), verify=True, meter=True)
    assert collect_sorted_rows(topics.read(), "msg_offset") == [(0,), (1,), (2,)]
    assert collect_sorted_rows(router.meter.totals(), "n_read", "n_written") == [(3, 3)]
    assert collect_sorted_rows(router.verifier.board(), "n_source", "verified") == [
        (1, True),
        (2, True),
    ]


@pytest.mark.parametrize(
    "consumers", [["first"], ["first", "second"]], ids=["logged", "staged"]
)
def test_enabling_throttling_after_crash_creates_no_duplicates(
    run, topics, tmp_path, consumers
):
    append_parquet_file(tmp_path, SOURCE_MESSAGES, source_rows([ONE]))
    for consumer_id in consumers:
        run([], consumer_id=consumer_id)
    delete_last_commit(tmp_path / "state" / f"consumer={consumers[-1]}" / "router")
    run(source_rows([TWO], first_offset=1), consumer_id=consumers[-1], max_in_flight=1)
    assert collect_sorted_rows(topics.read(), "msg_offset") == [(0,)] * len(
        consumers
    ) + [(1,)]


def test_enabling_meter_after_failed_write_loses_no_messages(run, topics):
    run(source_rows([ONE, TRUNCATED_PAYLOAD]), consumer_id="first")
    with pytest.raises(StreamingQueryException):
        run([], consumer_id="second", strict=True)
    run([], consumer_id="second", meter=True)
    assert collect_sorted_rows(topics.read(), "msg_offset") == [(0,), (0,)]


def test_consumers_have_independent_checkpoints(spark, run, tmp_path):
    run(source_rows([ONE]))
    other_topics = FolderTopics(spark, str(tmp_path / "elsewhere"))
    run(source_rows([TWO], first_offset=1), targets=other_topics, consumer_id="second")
    assert other_topics.read().count() == 2


def test_router_appends_to_non_empty_topics(spark, run, topics):
    topics.append_to(
        "random1", create_table_df(spark, SOURCE_MESSAGES, source_rows([ONE]))
    )
    run(source_rows([ONE], first_offset=1))
    assert collect_sorted_rows(topics.read(["random1"]), "msg_offset") == [(0,), (1,)]


def test_consumers_share_topics_and_recover_from_crashes(run, topics, tmp_path):
    run(source_rows([ONE, TWO]))
    run(source_rows([ONE], first_offset=2), consumer_id="second")
    delete_last_commit(tmp_path / "state" / "consumer=second" / "router")
    for consumer_id in ("second", "consumer_1"):
        run([], consumer_id=consumer_id)
    assert collect_sorted_rows(topics.read(), "msg_offset") == [
        (0,),
        (0,),
        (1,),
        (1,),
        (2,),
        (2,),
    ]


def test_concurrent_consumers_lose_no_messages(run, topics, tmp_path):
    append_parquet_file(tmp_path, SOURCE_MESSAGES, source_rows([ONE]))
    with ThreadPoolExecutor() as pool:
        list(pool.map(lambda name: run([], consumer_id=name), "abc"))
    assert topics.read().count() == 3


def test_router_fails_on_missing_source_file(spark, run, topics, tmp_path):
    run(source_rows([ONE]))
    next(tmp_path.glob("topics/topic=random1/*.parquet")).unlink()
    downstream = FolderTopics(spark, str(tmp_path / "onward"))
    settings = RouterSettings(LISTED, "downstream", verify=True)
    with pytest.raises(Py4JJavaError, match="FILE_NOT_EXIST"):
        Router(
            topics.stream(["random1"]), downstream, settings, str(tmp_path / "state")
        ).catch_up()


def test_detects_target_tampering_and_resends_missing_messages(
    spark, run, topics, tmp_path
):
    def run_verification():
        return collect_sorted_rows(
            run([], verify=True).verifier.board(), "topic", "missing", "surplus"
        )

    run(source_rows([ONE, TWO]))
    next(tmp_path.glob("topics/topic=random1/*.parquet")).unlink()
    topics.append_to(
        "random2", create_table_df(spark, SOURCE_MESSAGES, source_rows([UNLISTED]))
    )
    assert run_verification() == [("random1", 1, 0), ("random2", 0, 1)]

    resend_missing(SOURCE_MESSAGES.read(spark, str(tmp_path)), LISTED, topics)
    assert run_verification() == [("random1", 0, 0), ("random2", 0, 1)]


def test_gather_coalesces_small_topic_and_splits_skewed_topic(spark, topics, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.files.minPartitionNum", 16)
    session.conf.set("spark.sql.shuffle.partitions", 200)
    for partition in range(16):
        payloads = [TWO] + [record(n, 1, str(n * 7919)) for n in range(2000)]
        append_parquet_file(
            tmp_path, SOURCE_MESSAGES, source_rows(payloads, partition=partition)
        )
    source = SOURCE_MESSAGES.stream(session, str(tmp_path))
    settings = RouterSettings(LISTED, gather=True, meter=True)
    router = Router(source, topics, settings, str(tmp_path / "state"))
    router.catch_up()
    n_skewed_files, n_small_files = (
        len(list(tmp_path.glob(f"topics/topic=random{n}/*.parquet"))) for n in (1, 2)
    )
    assert n_small_files <= 4 < n_skewed_files
    assert topics.read().count() == 16 * 2001
    assert collect_sorted_rows(router.meter.totals(), "n_read", "n_written") == [
        (16 * 2001, 16 * 2001)
    ]


@pytest.mark.parametrize("ordered", [False, True])
def test_meter_records_batches_with_empty_input_or_output(run, tmp_path, ordered):
    append_parquet_file(tmp_path, SOURCE_MESSAGES, [])
    for rows in ([], source_rows([UNLISTED])):
        router = run(rows, gather=True, meter=True, ordered=ordered)
    assert collect_sorted_rows(router.meter.totals()) == [(1, 0, 0, 1, 0, 0, None)]


class FaultyTopics(FolderTopics):
    """Topic store that drops the message at offset 0 and writes offset 1 three times."""

    def stream_writer(self, messages, writer):
        n_copies = expr("CASE msg_offset WHEN 0 THEN 0 WHEN 1 THEN 3 ELSE 1 END")
        exploded_df = messages.withColumn(
            "copy", explode(array_repeat(lit(0), n_copies))
        )
        return super().stream_writer(exploded_df, writer)


@pytest.mark.parametrize("parity", [False, True])
def test_verifier_checks_actual_sink_output(spark, run, tmp_path, parity):
    faulty_topics = FaultyTopics(spark, str(tmp_path / "faulty"))
    rows = source_rows([ONE, TWO, UNLISTED])
    router = run(
        rows,
        Route(),
        faulty_topics,
        verify=True,
        verify_values=["1", "2"],
        parity=parity,
    )
    assert collect_sorted_rows(
        router.verifier.board(), "topic", "missing", "surplus", "verified"
    ) == [
        ("random1", 1, 0, False),
        ("random2", 0, 2, parity),
    ]


def test_meter_counts_all_messages_and_excludes_verifier_reads(run):
    route = Route(values=["1", "2"], digits_only=True)
    rows = source_rows([ONE, TWO + b"!", UNLISTED, NEGATIVE, TRUNCATED_PAYLOAD, None])
    meter = run(rows, route, verify=True, meter=True).meter
    assert collect_sorted_rows(meter.totals()) == [(6, 2, 1, 1, 2, 9, 4.5)]
    (metrics,) = meter.readings().collect()
    assert metrics.bytes_per_s == pytest.approx(4.5 * metrics.records_per_s)
    assert metrics.records_line.startswith("Avg throughput of 2 messages: ")


@pytest.mark.parametrize("failing", [(RouterMeter, "record"), (files, "publish")])
def test_meter_totals_match_stored_rows_after_failure(
    run, topics, monkeypatch, failing
):
    run(source_rows([ONE, TWO]), meter=True)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(*failing, crash)
        run(source_rows([ONE, ONE, UNLISTED, TWO], first_offset=2), meter=True)
    assert collect_sorted_rows(
        run([], meter=True).meter.totals(), "n_read", "n_written"
    ) == [(6, 5)]
    assert topics.read().count() == 5


def test_catch_up_leaves_no_unmatched_messages_between_batches(spark, topics, tmp_path):
    for n in range(4):
        payloads = [record(100 * n + i, 1 if i < 5 else 4, "a") for i in range(100)]
        append_parquet_file(tmp_path, SOURCE_MESSAGES, source_rows(payloads, 100 * n))
    source = SOURCE_MESSAGES.stream(spark, str(tmp_path), max_bytes=1)
    router = Router(
        source, topics, RouterSettings(LISTED, verify=True), str(tmp_path / "state")
    )
    router.catch_up()
    snapshots = collect_sorted_rows(
        router.verifier.boards(), "n_source", "missing", "surplus"
    )
    assert snapshots == [(5, 0, 0), (10, 0, 0), (15, 0, 0), (20, 0, 0)]


def test_meter_resets_throughput_after_idle_gap(spark, tmp_path):
    batches = [(0, 1, 10), (30, 31, 21), (50, 51, 0), (60, 62, 8)]
    for batch_id, (read_second, write_second, n_written) in enumerate(batches):
        counts = {**dict.fromkeys(COUNT_COLUMNS, 0), "n_written": n_written}
        meter = RouterMeter(spark, str(tmp_path), timedelta(seconds=30))
        meter.record(batch_id, counts, at(read_second), at(write_second))
    assert collect_sorted_rows(
        meter.readings(), "batch_id", "burst_messages", "records_per_s"
    ) == [
        (0, 10, 10.0),
        (1, 31, 1.0),
        (2, 31, 1.0),
        (3, 8, 4.0),
    ]


def test_router_can_start_before_source_exists(spark, topics, tmp_path):
    upstream = FolderTopics(spark, str(tmp_path / "upstream"))
    settings = RouterSettings(LISTED, verify=True)
    router = Router(upstream.stream(["in"]), topics, settings, str(tmp_path / "state"))
    with router.running("100 milliseconds") as queries:
        upstream.append_to(
            "in", create_table_df(spark, SOURCE_MESSAGES, source_rows([ONE, UNLISTED]))
        )
        for query in queries:
            query.processAllAvailable()
    assert not any(query.isActive for query in queries)
    assert collect_sorted_rows(router.verifier.board(), "n_target", "verified") == [
        (1, True)
    ]


def test_throttled_backlog_is_written_in_offset_order(run, topics):
    rows = source_rows([ONE] * 7) + source_rows([TWO], partition=1) * 4
    run(rows[::-1], max_in_flight=3)
    batches = topics.stored().groupBy("partition_id", "stored_at")
    offsets = collect_sorted_rows(batches.agg(sort_array(collect_list("msg_offset"))))
    assert [row[2] for row in offsets] == [[0, 1, 2], [3, 4, 5], [6], [0, 0, 0], [0]]
    with pytest.raises(ValueError, match="at least 1"):
        run([], max_in_flight=0)


def test_throttled_output_matches_unthrottled_across_runs(spark, run, topics, tmp_path):
    unthrottled_topics = FolderTopics(spark, str(tmp_path / "uncapped"))
    for rows in (
        source_rows([ONE, TWO, TRUNCATED_PAYLOAD]),
        source_rows([TWO] * 4, first_offset=3),
    ):
        run(rows, max_in_flight=2)
        run([], targets=unthrottled_topics, consumer_id="uncapped")
    actual, expected = (
        collect_sorted_rows(store.stored().drop("stored_at"))
        for store in (topics, unthrottled_topics)
    )
    assert actual == expected and len(actual) == 7


def test_throttled_batch_resumes_after_last_chunk_when_limit_changes(
    run, topics, monkeypatch
):
    append_step = FolderTopics.append_step

    def crash_on_second_chunk(store, messages, writer, step):
        return crash() if step == 1 else append_step(store, messages, writer, step)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(FolderTopics, "append_step", crash_on_second_chunk)
        run(source_rows([ONE] * 5), max_in_flight=2)
    assert topics.read().count() == 2
    run(source_rows([ONE], first_offset=5))
    assert collect_sorted_rows(topics.read(), "msg_offset") == [(n,) for n in range(6)]


@pytest.mark.parametrize("consumers", [["only"], ["first", "second"]])
def test_options_can_change_between_runs(run, topics, tmp_path, consumers):
    for n, options in enumerate([{}, {"max_in_flight": 1}, {}, {"meter": True}]):
        append_parquet_file(
            tmp_path, SOURCE_MESSAGES, source_rows([ONE] * 2, first_offset=2 * n)
        )
        for consumer_id in consumers:
            run([], consumer_id=consumer_id, **options)
    assert collect_sorted_rows(topics.read(), "msg_offset") == [
        (n,) for n in range(8) for _ in consumers
    ]


def test_throttled_chunk_is_written_by_multiple_tasks(run, tmp_path):
    run(
        [row for n in range(16) for row in source_rows([ONE], partition=n)],
        max_in_flight=1,
    )
    assert len(list(tmp_path.glob("topics/topic=random1/*.parquet"))) > 1


def test_ordered_target_offsets_are_contiguous_across_batches_and_crashes(
    run, topics, tmp_path
):
    run(source_rows([ONE, TWO, ONE])[::-1], ordered=True)
    delete_last_commit(tmp_path / "state" / "consumer=consumer_1" / "router")
    run(source_rows([ONE], first_offset=3) * 2, ordered=True, max_in_flight=1)
    run(source_rows([TWO], first_offset=4), ordered=True)
    assert collect_sorted_rows(
        topics.stored(), "topic", "target_offset", "msg_offset"
    ) == [
        *[("random1", 0, 0), ("random1", 1, 2), ("random1", 2, 3), ("random1", 3, 3)],
        *[("random2", 0, 1), ("random2", 1, 4)],
    ]
    with pytest.raises(StreamingQueryException, match="another router numbers"):
        run([], ordered=True, consumer_id="second")


def test_ordered_plan_preserves_order_within_each_partition(strained, awkward_dir):
    result = live_routing.route_ordered_stream_job(strained, awkward_dir)
    expected = run_sql(live_routing.ROUTE_LISTED_JOB_SQL, awkward_dir)
    assert_results_equal(result.select(expected.column_names), expected)
    topic_counts, offsets_by_partition = Counter(), {}
    for row in result.orderBy("target_offset").collect():
        offsets = offsets_by_partition.setdefault((row.topic, row.partition_id), [])
        assert (row.target_offset, row.seq_no) == (
            topic_counts[row.topic],
            len(offsets),
        )
        topic_counts[row.topic] += 1
        offsets.append(row.msg_offset)
    assert all(offsets == sorted(offsets) for offsets in offsets_by_partition.values())


def test_reporting_plan_emits_correct_verdict_per_message(spark, awkward_dir, capfd):
    result = live_routing.route_and_report_job(spark, awkward_dir)
    expected = run_sql(live_routing.ROUTE_LISTED_JOB_SQL, awkward_dir).select(
        ["topic", "payload_hex"]
    )
    for side in ("source", "target"):
        assert_results_equal(
            result.filter(col("side") == side).select("topic", "payload_hex"), expected
        )
    steps, balances = Counter(), {}
    for row in result.orderBy("step_no").collect():
        steps[row.topic] += 1
        balance = balances.setdefault(row.topic, Counter())
        balance[row.payload_hex] += 1 if row.side == "source" else -1
        assert (row.step_no, row.verified) == (
            steps[row.topic],
            not any(balance.values()),
        )
    assert re.search(
        r"(?s)Avg throughput .*Topic random3 is VERIFIED", capfd.readouterr().err
    )


def test_route_between_brokers_does_not_modify_source(
    spark, awkward_dir, topics, tmp_path
):
    topics.append_to(
        "inbound", create_table_df(spark, SOURCE_MESSAGES, source_rows([ONE]))
    )
    paths_before = set(tmp_path.rglob("*"))
    status_df = live_routing.route_between_brokers(
        spark, awkward_dir, topics.root, meter=False
    )
    assert collect_sorted_rows(status_df, "n_target", "verified") == [(1, True)]
    assert set(tmp_path.rglob("*")) == paths_before


def test_throttled_plan_reports_actual_batch_counts(spark, tmp_path):
    rows = source_rows([ONE] * 5001) + source_rows(
        [TRUNCATED_PAYLOAD, NEGATIVE, None], partition=5
    )
    report = live_routing.route_throttled_job(
        spark, write_tables(tmp_path, source_messages=rows)
    )
    assert collect_sorted_rows(report) == [
        (0, 5001, 5001, 5001 * len(ONE), 2, 5000),
        (5, 3, 0, 0, 1, 3),
    ]


def test_deduplicates_offsets_across_batches_restarts_and_crashes(
    spark, topics, tmp_path
):
    def route_offsets(*offsets, partition=0):
        rows = [
            (partition, n, at(0), TRUNCATED_PAYLOAD if n == 5 else ONE) for n in offsets
        ]
        append_parquet_file(tmp_path, SOURCE_MESSAGES, rows)
        source = SOURCE_MESSAGES.stream(spark, str(tmp_path))
        DeduplicatingRouter(source, LISTED, topics, str(tmp_path / "state")).catch_up()

    route_offsets(63, 64, 64, 5, 2**40)
    route_offsets(-1, 63, 65)
    delete_last_commit(tmp_path / "state")
    route_offsets(64, partition=1)
    route_offsets(2**40, -1, 5, 0, 64, 65)
    assert collect_sorted_rows(topics.read(), "partition_id", "msg_offset") == [
        *((0, offset) for offset in (-1, 0, 63, 64, 65, 2**40)),
        (1, 64),
    ]
    assert collect_sorted_rows(topics.quarantined(), "msg_offset") == [(5,)]


def test_deduplicating_routers_do_not_overwrite_each_other(spark, topics, tmp_path):
    append_parquet_file(tmp_path, SOURCE_MESSAGES, source_rows([ONE, TWO]))
    for name in "ab":
        source = SOURCE_MESSAGES.stream(spark, str(tmp_path))
        DeduplicatingRouter(source, LISTED, topics, str(tmp_path / name)).catch_up()
    assert topics.read().count() == 4
