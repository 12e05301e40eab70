"""Replay stored tables through the streaming monitors in multiple micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from topicyard.functions.payloads import payload_hex
from topicyard.operators.reconcile import is_verified
from topicyard.plans import sql
from topicyard.plans.routes import ALL_KEYS_ROUTE, LISTED_KEYS_ROUTE
from topicyard.sources.replay import (
    append_to_table,
    split_in_half,
    replay,
    replay_tables,
)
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
from topicyard.streaming.verifier import VerdictFeed, Verifier
from topicyard.workspace import new_run_dir


def _replay_source_and_targets(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return replay_tables(spark, [SOURCE_MESSAGES, TARGET_MESSAGES], data_dir)


def stream_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the listed topics incrementally and return final one-to-one and parity results."""
    state_dir = new_run_dir(spark, "verifier")
    verifier = Verifier(
        *_replay_source_and_targets(spark, data_dir), LISTED_KEYS_ROUTE, state_dir
    )
    verifier.catch_up()
    return verifier.board().select(
        "topic",
        "missing",
        "surplus",
        "verified",
        "parity_pending",
        is_verified(parity=True).alias("parity_verified"),
        "last_ts",
    )


STREAM_RECONCILE_SQL = f"""
SELECT topic, missing, surplus, verified, parity_pending, parity_pending = 0 AS parity_verified,
    last_ts
FROM {sql.VERDICTS} WHERE {sql.IS_LISTED}
"""


def stream_reconcile_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise restart recovery: reconcile the data in two runs and return unmatched payloads."""
    input_dir = new_run_dir(spark, "inbox")
    state_dir = new_run_dir(spark, "verifier")
    source = SOURCE_MESSAGES.read(spark, data_dir)
    targets = TARGET_MESSAGES.read(spark, data_dir)
    for source_chunk, target_chunk in zip(
        split_in_half(source), split_in_half(targets)
    ):
        append_to_table(source_chunk, SOURCE_MESSAGES, input_dir)
        append_to_table(target_chunk, TARGET_MESSAGES, input_dir)
        streams = SOURCE_MESSAGES.stream(spark, input_dir), TARGET_MESSAGES.stream(
            spark, input_dir
        )
        verifier = Verifier(*streams, LISTED_KEYS_ROUTE, state_dir)
        verifier.catch_up()
    return verifier.pending().select("topic", payload_hex(), "balance")


STREAM_RECONCILE_RESTART_SQL = f"""
SELECT topic, hex(payload) AS payload_hex, balance
FROM {sql.BALANCES} WHERE balance <> 0 AND {sql.IS_LISTED}
"""


def live_verdict_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a verdict and its processing timestamp for every message the verifier receives."""
    feed = VerdictFeed(
        *_replay_source_and_targets(spark, data_dir),
        LISTED_KEYS_ROUTE,
        new_run_dir(spark, "feed"),
    )
    feed.catch_up()
    return feed.verdicts().drop("payload")


def stream_overdue_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts for late or undelivered messages that remain after the replay."""
    state_dir = new_run_dir(spark, "alerts")
    monitor = OverdueAlerts(
        *_replay_source_and_targets(spark, data_dir), LISTED_KEYS_ROUTE, state_dir
    )
    monitor.catch_up()
    return monitor.alerts()


STREAM_OVERDUE_MESSAGES_SQL = f"""
SELECT topic, source_partition AS partition_id, source_offset AS msg_offset, source_ts AS ts,
    if(target_ts IS NULL, 'undelivered', 'late') AS status, target_ts AS delivered_ts
FROM {sql.PAIRS} WHERE {sql.IS_LISTED} AND (target_ts IS NULL OR delay_us > 30000000)
"""


def stream_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the latest verification status per topic from the verdict stream."""
    verdict_stream = replay(spark, VERDICT_LOG, data_dir)
    monitor = StatusBoard(
        verdict_stream, ALL_KEYS_ROUTE.prefix, new_run_dir(spark, "board")
    )
    monitor.catch_up()
    return monitor.board()


STREAM_STATUS_BOARD_SQL = f"""
SELECT topic, arrival_no, verdict_ts, verified
FROM {sql.VERDICT_FEED} QUALIFY arrival_no = max(arrival_no) OVER (PARTITION BY topic)
"""


def stream_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-job metrics from the delivery log stream, aggregated across workers."""
    monitor = JobMeters(
        replay(spark, DELIVERY_LOG, data_dir), new_run_dir(spark, "meters")
    )
    monitor.catch_up()
    return monitor.report()


STREAM_METER_SQL = f"""
SELECT job, count(*) AS n_read, count(write_ts) AS n_written, n_read - n_written AS backlog,
    min(read_ts) AS first_read, max(write_ts) AS last_write,
    {sql.bytes_where("write_ts IS NOT NULL")} AS total_bytes,
    {sql.per_second("n_written", "first_read", "last_write")} AS records_per_s,
    {sql.per_second("total_bytes", "first_read", "last_write")} AS bytes_per_s
FROM delivery_log GROUP BY job
"""


def stream_idle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each job's writes incrementally; late data can extend or merge sessions."""
    monitor = SessionTracker(
        replay(spark, DELIVERY_LOG, data_dir), new_run_dir(spark, "sessions")
    )
    monitor.catch_up()
    return monitor.sessions()


STREAM_IDLE_SESSIONS_SQL = f"SELECT * FROM {sql.SESSIONS}"


def stream_topic_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each topic's incoming records and bytes per second in one-minute windows."""
    monitor = TopicRates(
        replay(spark, TARGET_MESSAGES, data_dir), new_run_dir(spark, "rates")
    )
    monitor.catch_up()
    return monitor.report()


STREAM_TOPIC_RATES_SQL = f"""
SELECT topic, {sql.utc_floor("minute", "ts")} AS minute_start, count(*) AS n_messages,
    {sql.bytes_where()} AS total_bytes, n_messages / 60 AS records_per_s,
    total_bytes / 60 AS bytes_per_s
FROM target_messages GROUP BY topic, minute_start
"""
