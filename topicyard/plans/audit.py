"""Reconcile stored target topics against the source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicyard.functions.payloads import payload_hex
from topicyard.functions.times import utc_date
from topicyard.jobs.audit import IncrementalAudit, verify_delivery
from topicyard.operators import history
from topicyard.operators.fleet import check_settings, reconcile_fleet
from topicyard.operators.reconcile import (
    build_audit_sides,
    reconcile,
    reconcile_by_parity,
    side_name,
    get_unmatched_balances,
)
from topicyard.operators.routing import Route
from topicyard.plans import sql
from topicyard.plans.routes import ALL_KEYS_ROUTE, LISTED_KEYS_ROUTE
from topicyard.sources.tables import ROUTER_SETTINGS, SOURCE_MESSAGES, TARGET_MESSAGES
from topicyard.workspace import new_run_dir


def read_source_and_targets(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return SOURCE_MESSAGES.read(spark, data_dir), TARGET_MESSAGES.read(spark, data_dir)


def read_audit_sides(spark: SparkSession, data_dir: str, route: Route) -> DataFrame:
    return build_audit_sides(*read_source_and_targets(spark, data_dir), route)


def audited_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all source and target messages for the allowlisted topics, labelled by side."""
    sides = read_audit_sides(spark, data_dir, LISTED_KEYS_ROUTE)
    return sides.select(
        "topic", side_name(), "partition_id", "msg_offset", "ts", payload_hex()
    )


AUDITED_MESSAGES_SQL = f"""
SELECT topic, if(sign = 1, 'source', 'target') AS side, partition_id, msg_offset, ts,
    hex(payload) AS payload_hex
FROM {sql.SIDES} WHERE {sql.IS_LISTED}
"""


def verify_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the allowlisted topics and publish a verdict and report line for each."""
    source, targets = read_source_and_targets(spark, data_dir)
    return verify_delivery(
        source, targets, LISTED_KEYS_ROUTE, new_run_dir(spark, "audit")
    )


VERIFY_DELIVERY_JOB_SQL = f"""
SELECT topic, n_source, n_target, missing, surplus, verified, last_ts,
    'Topic ' || topic || if(verified, ' is ', ' is NOT ') || 'VERIFIED at '
        || strftime(last_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS line
FROM {sql.VERDICTS} WHERE {sql.IS_LISTED}
"""


def reconcile_all_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all topics, including unexpected topics and those that were never created."""
    return reconcile(read_audit_sides(spark, data_dir, ALL_KEYS_ROUTE)).select(
        "topic", "n_source", "n_target", "matched", "missing", "surplus", "verified"
    )


RECONCILE_ALL_TOPICS_SQL = f"""
SELECT topic, n_source, n_target, matched, missing, surplus, verified FROM {sql.VERDICTS}
"""


def unmatched_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payloads whose source and target counts differ within a topic."""
    return get_unmatched_balances(
        read_audit_sides(spark, data_dir, ALL_KEYS_ROUTE)
    ).select(
        "topic", payload_hex(), "n_source", "n_target", "balance", "first_ts", "last_ts"
    )


UNMATCHED_PAYLOADS_SQL = f"""
SELECT topic, hex(payload) AS payload_hex, n_source, n_target, balance, first_ts, last_ts
FROM {sql.BALANCES} WHERE balance <> 0
"""


def reconcile_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the allowlisted topics with a parity check and report the discrepancies it misses."""
    return reconcile_by_parity(read_audit_sides(spark, data_dir, LISTED_KEYS_ROUTE))


RECONCILE_PARITY_SQL = f"""
SELECT topic, n_source + n_target AS n_seen, parity_pending AS pending,
    parity_pending = 0 AS verified, missing + surplus - parity_pending AS overlooked
FROM {sql.VERDICTS} WHERE {sql.IS_LISTED}
"""


def reconcile_from_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every deployed router that reads the source and has verification enabled."""
    routers = check_settings(ROUTER_SETTINGS.read(spark, data_dir))
    return reconcile_fleet(*read_source_and_targets(spark, data_dir), routers).select(
        "consumer_id", "topic", "n_source", "n_target", "missing", "surplus", "verified"
    )


RECONCILE_FROM_SETTINGS_SQL = f"""
WITH audits AS (
    SELECT consumer_id, field, prefix, unnest(entries) AS entry
    FROM {sql.ROUTERS} WHERE is_valid AND verify AND reads = 'inbound'),
sides AS (
    SELECT consumer_id, prefix || entry AS topic, payload, 1 AS s, 0 AS t
    FROM {sql.FIELD_KEYS} JOIN audits ON field = field_name AND entry = route_key
    UNION ALL
    SELECT consumer_id, topic, payload, 0, 1
    FROM target_messages JOIN audits ON topic = prefix || entry),
payloads AS (SELECT consumer_id, topic, payload, sum(s) AS s, sum(t) AS t FROM sides GROUP BY ALL)
SELECT consumer_id, topic, sum(s)::BIGINT AS n_source, sum(t)::BIGINT AS n_target,
    sum(s - least(s, t))::BIGINT AS missing, sum(t - least(s, t))::BIGINT AS surplus,
    bool_and(s = t) AS verified
FROM payloads GROUP BY consumer_id, topic
"""


def incremental_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each day across two runs, the second resuming from the first's unmatched balances."""
    source, targets = read_source_and_targets(spark, data_dir)
    timestamps = source.select("ts").union(targets.select("ts"))
    first_day, last_day = timestamps.agg(
        utc_date(F.min("ts")), utc_date(F.max("ts"))
    ).first()
    audit = IncrementalAudit(spark, ALL_KEYS_ROUTE, new_run_dir(spark, "audit"))
    if first_day is not None:
        audit.run(source, targets, through=first_day + (last_day - first_day) // 2)
        audit.run(source, targets, through=last_day)
    return audit.verdicts()


INCREMENTAL_RECONCILE_SQL = f"""
WITH dated AS MATERIALIZED (SELECT *, {sql.utc_date("ts")} AS msg_date FROM {sql.SIDES}),
days AS (
    SELECT topic, msg_date, count(*) FILTER (sign = 1) AS n_source,
        count(*) FILTER (sign = -1) AS n_target
    FROM dated GROUP BY topic, msg_date),
so_far AS (
    SELECT d.*, m.payload, sum(m.sign) AS balance
    FROM days d JOIN dated m ON m.topic = d.topic AND m.msg_date <= d.msg_date GROUP BY ALL)
SELECT topic, msg_date, n_source, n_target, sum(greatest(balance, 0))::BIGINT AS missing,
    sum(greatest(-balance, 0))::BIGINT AS surplus, count(*) FILTER (balance <> 0) AS n_open,
    bool_and(balance = 0) AS verified
FROM so_far GROUP BY topic, msg_date, n_source, n_target
"""


def _history_sql(pending_delta_sql: str) -> str:
    return f"""
WITH steps AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY topic ORDER BY ts, sign DESC, partition_id, msg_offset) AS step_no
    FROM {sql.SIDES} WHERE {sql.IS_LISTED}),
balanced AS (
    SELECT *, sum(sign) OVER (PARTITION BY topic, payload ORDER BY step_no) AS balance FROM steps)
SELECT topic, step_no, ts, if(sign = 1, 'source', 'target') AS side,
    (sum({pending_delta_sql}) OVER (PARTITION BY topic ORDER BY step_no))::BIGINT AS pending,
    pending = 0 AS verified
FROM balanced
"""


def verdict_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the allowlisted topics and return the one-to-one verdict after each message."""
    return history.verdict_history(read_audit_sides(spark, data_dir, LISTED_KEYS_ROUTE))


VERDICT_HISTORY_SQL = _history_sql("if(balance * sign > 0, 1, -1)")


def verdict_history_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the allowlisted topics and return the parity verdict after each message."""
    return history.verdict_history(
        read_audit_sides(spark, data_dir, LISTED_KEYS_ROUTE), parity=True
    )


VERDICT_HISTORY_PARITY_SQL = _history_sql("if(balance % 2 <> 0, 1, -1)")
