"""Compute throughput, backlog and write session metrics from the stored delivery log."""

from pyspark.sql import DataFrame, SparkSession

from topicyard.jobs.metering import report_throughput
from topicyard.operators import metering, sessions
from topicyard.plans import sql
from topicyard.sources.tables import DELIVERY_LOG
from topicyard.workspace import new_run_dir

_BACKLOG_EVENTS = """(
    SELECT *, sum(change) OVER so_far::BIGINT AS backlog,
        count(*) FILTER (change < 0) OVER so_far AS n_written
    FROM (
        SELECT job, read_ts AS moment, 1 AS change FROM delivery_log
        UNION ALL
        SELECT job, write_ts, -1 FROM delivery_log WHERE write_ts IS NOT NULL)
    WINDOW so_far AS (PARTITION BY job ORDER BY moment))"""

_CATCH_UP_POINTS = f"""(
    SELECT DISTINCT job, moment AS write_ts, n_written
    FROM {_BACKLOG_EVENTS} WHERE change < 0 AND backlog = 0)"""


def meter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reads, writes and message sizes per worker, per job and overall."""
    return metering.meter_totals(DELIVERY_LOG.read(spark, data_dir))


METER_TOTALS_SQL = f"""
SELECT CASE grouping(job, worker) WHEN 0 THEN 'worker' WHEN 1 THEN 'job' ELSE 'all' END AS grain,
    job, worker, count(*) AS n_read, min(read_ts) AS first_read, count(write_ts) AS n_written,
    max(write_ts) AS last_write, {sql.bytes_where("write_ts IS NOT NULL")} AS total_bytes,
    avg(octet_length(payload)) FILTER (write_ts IS NOT NULL) AS mean_bytes
FROM delivery_log GROUP BY ROLLUP (job, worker)
"""


def catch_up_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamps at which each job's backlog dropped to zero."""
    return metering.catch_up_points(DELIVERY_LOG.read(spark, data_dir))


CATCH_UP_POINTS_SQL = f"""
SELECT *, n_written - lag(n_written, 1, 0) OVER (PARTITION BY job ORDER BY write_ts) AS n_cleared
FROM {_CATCH_UP_POINTS}
"""


def idle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each job's writes and report volume and throughput per session."""
    return sessions.sessionize_writes(DELIVERY_LOG.read(spark, data_dir))


IDLE_SESSIONS_SQL = f"""
SELECT *, {sql.per_second("n_written", "started_at", "ended_at")} AS records_per_s,
    {sql.per_second("total_bytes", "started_at", "ended_at")} AS bytes_per_s
FROM {sql.SESSIONS}
"""


def throughput_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish records and bytes per second each time a job clears its backlog."""
    report = report_throughput(
        DELIVERY_LOG.read(spark, data_dir), new_run_dir(spark, "reports")
    )
    return report.drop("bytes_line", "records_line")


THROUGHPUT_REPORT_JOB_SQL = f"""
WITH measured AS (
    SELECT DISTINCT job, write_ts, min(read_ts) OVER so_far AS started_at,
        count(*) OVER so_far AS n_written, sum(size) OVER so_far AS total_bytes
    FROM {sql.SESSION_WRITES} WINDOW so_far AS (PARTITION BY job, session ORDER BY write_ts))
SELECT job, write_ts, started_at, n_written, total_bytes / n_written AS mean_bytes,
    {sql.per_second("n_written", "started_at", "write_ts")} AS records_per_s,
    records_per_s * mean_bytes AS bytes_per_s
FROM measured SEMI JOIN {_CATCH_UP_POINTS} USING (job, write_ts)
"""


def backlog_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each job's backlog per minute, for tuning the in-flight message limit."""
    return metering.backlog_by_minute(DELIVERY_LOG.read(spark, data_dir))


BACKLOG_BY_MINUTE_SQL = f"""
SELECT job, {sql.utc_floor("minute", "moment")} AS minute_start,
    count(*) FILTER (change > 0) AS n_read, count(*) FILTER (change < 0) AS n_written,
    max(backlog) AS peak_backlog, arg_max(backlog, moment) AS end_backlog
FROM {_BACKLOG_EVENTS} GROUP BY job, minute_start
"""


def write_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long write gaps with a backlog, to distinguish a stalled sink from an idle source."""
    return metering.write_stalls(DELIVERY_LOG.read(spark, data_dir))


WRITE_STALLS_SQL = f"""
WITH gaps AS (
    SELECT job, lag(write_ts) OVER (PARTITION BY job ORDER BY write_ts) AS gap_start,
        write_ts AS gap_end
    FROM delivery_log WHERE write_ts IS NOT NULL
    QUALIFY epoch_us(gap_end) - epoch_us(gap_start) > 30000000)
SELECT job, gap_start, gap_end, count(*) AS n_waiting, {sql.bytes_where()} AS waiting_bytes,
    min(read_ts) AS oldest_read
FROM gaps JOIN delivery_log USING (job)
WHERE epoch_us(gap_end) - epoch_us(read_ts) > 30000000 AND write_ts >= gap_end
GROUP BY job, gap_start, gap_end
"""


def peak_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's peak sustained throughput over a 30-second sliding window."""
    return metering.peak_throughput(DELIVERY_LOG.read(spark, data_dir))


PEAK_THROUGHPUT_SQL = """
WITH windows AS (
    SELECT job, write_ts AS window_end, count(*) OVER recent AS n_written,
        (sum(octet_length(payload)) OVER recent)::BIGINT AS total_bytes
    FROM delivery_log WHERE write_ts IS NOT NULL
    WINDOW recent AS (PARTITION BY job ORDER BY epoch_us(write_ts) RANGE 29999999 PRECEDING))
SELECT *, n_written / 30 AS records_per_s, total_bytes / 30 AS bytes_per_s
FROM windows QUALIFY row_number() OVER (PARTITION BY job ORDER BY n_written DESC, window_end) = 1
"""
