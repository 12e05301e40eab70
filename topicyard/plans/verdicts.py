"""Reports built from the verdict log."""

from pyspark.sql import DataFrame, SparkSession

from topicyard.operators import verdicts
from topicyard.plans import sql
from topicyard.plans.routes import ALL_KEYS_ROUTE
from topicyard.sources.reports import write_report
from topicyard.sources.tables import VERDICT_LOG
from topicyard.workspace import new_run_dir


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.normalize_verdict_log(
        VERDICT_LOG.read(spark, data_dir), ALL_KEYS_ROUTE.prefix
    )


def verdict_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report with one line per verdict."""
    lines = verdicts.verdict_lines(_feed(spark, data_dir))
    return write_report(lines, new_run_dir(spark, "reports"), "verdict_lines")


VERDICT_LINES_SQL = f"""
SELECT arrival_no, topic, strftime(epoch_ms(verdict_ms), '%Y-%m-%d %H:%M:%S.%g') AS verdict_time,
    'Topic ' || topic || if(verified, ' is ', ' is NOT ') || 'VERIFIED at ' || verdict_time AS line
FROM {sql.VERDICT_FEED}
"""


def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest verdict for each topic, by arrival order."""
    return verdicts.latest_status(_feed(spark, data_dir))


LATEST_STATUS_SQL = f"""
SELECT topic, arrival_no, verdict_ts, verified, verdict_ms < max(verdict_ms) OVER same AS is_stale,
    count(*) OVER same AS n_verdicts
FROM {sql.VERDICT_FEED} WINDOW same AS (PARTITION BY topic)
QUALIFY arrival_no = max(arrival_no) OVER same
"""


def unverified_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's unverified periods, to separate transient lag from persistent faults."""
    return verdicts.find_unverified_periods(_feed(spark, data_dir))


UNVERIFIED_SPELLS_SQL = f"""
WITH feed AS (FROM {sql.VERDICT_FEED})
SELECT f.topic, min(f.arrival_no) AS first_arrival_no,
    arg_min(f.verdict_ts, f.arrival_no) AS started_at, count(*) AS n_verdicts,
    p.verdict_ts AS recovered_at, p.verdict_ms - arg_min(f.verdict_ms, f.arrival_no) AS duration_ms
FROM (FROM feed WHERE NOT verified) f
    ASOF LEFT JOIN (FROM feed WHERE verified) p ON f.topic = p.topic AND f.arrival_no < p.arrival_no
GROUP BY f.topic, p.arrival_no, p.verdict_ts, p.verdict_ms
"""


def status_board_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of each topic's status as of the end of each hour."""
    return verdicts.build_hourly_status_board(_feed(spark, data_dir))


STATUS_BOARD_HOURLY_SQL = f"""
WITH feed AS (SELECT *, {sql.utc_floor("hour", "verdict_ts")} AS given FROM {sql.VERDICT_FEED})
SELECT hour_start, topic, max(verdict_ts) AS verdict_ts,
    arg_max(verified, (verdict_ms, arrival_no)) AS verified,
    count(*) FILTER (given = hour_start) AS n_verdicts,
    count(*) FILTER (given = hour_start AND NOT verified) AS n_unverified
FROM (SELECT DISTINCT given AS hour_start FROM feed) JOIN feed ON given <= hour_start
GROUP BY hour_start, topic
"""
