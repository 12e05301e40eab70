"""Diagnose, trace and repair message delivery faults."""

from pyspark.sql import DataFrame, SparkSession

from topicyard.functions.payloads import payload_hex
from topicyard.jobs.repair import remove_surplus, resend_missing
from topicyard.operators import faults, pairing
from topicyard.operators.reconcile import with_payload_key
from topicyard.operators.routing import gather
from topicyard.plans import sql
from topicyard.plans.audit import read_source_and_targets, read_audit_sides
from topicyard.plans.routes import ALL_KEYS_ROUTE, LISTED_KEYS_ROUTE
from topicyard.plans.topics import create_topic_store
from topicyard.sources.tables import TARGET_MESSAGES
from topicyard.workspace import new_run_dir


def classify_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify faults per topic as lost, sent elsewhere, duplicated, misrouted in or foreign."""
    return faults.classify_faults(read_audit_sides(spark, data_dir, ALL_KEYS_ROUTE))


CLASSIFY_FAULTS_SQL = f"""
WITH balances AS MATERIALIZED (FROM {sql.BALANCES}),
judged AS (
    SELECT topic, balance, CASE
        WHEN balance > 0 AND EXISTS (
            FROM balances o WHERE o.payload = b.payload AND o.topic <> b.topic AND o.n_target > 0)
            THEN 'sent_elsewhere'
        WHEN balance > 0 THEN 'lost'
        WHEN n_source > 0 THEN 'duplicated'
        WHEN EXISTS (FROM balances o WHERE o.payload = b.payload AND o.n_source > 0)
            THEN 'misrouted_in'
        ELSE 'foreign' END AS fault
    FROM balances b WHERE balance <> 0)
SELECT topic, fault, count(*) AS n_payloads, sum(abs(balance))::BIGINT AS n_copies
FROM judged GROUP BY topic, fault
"""


def misroute_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count misrouted messages by actual and expected topic, using only target data."""
    return faults.misroute_matrix(TARGET_MESSAGES.read(spark, data_dir), ALL_KEYS_ROUTE)


MISROUTE_MATRIX_SQL = f"""
SELECT topic AS found_topic, coalesce('random' || random, 'undecodable') AS due_topic,
    count(*) AS n_messages, count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM {sql.TARGETS} GROUP BY topic, random QUALIFY found_topic <> due_topic
"""


def altered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose bytes changed in transit and flag those that were only re-encoded."""
    return faults.altered_records(read_audit_sides(spark, data_dir, ALL_KEYS_ROUTE))


ALTERED_RECORDS_SQL = f"""
WITH sent AS (SELECT topic, id, hex(payload) AS h, random, data FROM {sql.RECORDS}),
held AS (SELECT topic, id, hex(payload) AS h, random, data FROM {sql.TARGETS} WHERE fault IS NULL),
vanished AS (
    SELECT topic, id, count(*) AS n, min(h) AS h, arg_min((random, data), h) AS fields
    FROM (FROM sent EXCEPT FROM held) GROUP BY topic, id),
appeared AS (
    SELECT topic, id, count(*) AS n, min(h) AS h, arg_min((random, data), h) AS fields
    FROM (FROM held EXCEPT FROM sent) GROUP BY topic, id)
SELECT topic, id, v.n AS n_vanished, a.n AS n_new, v.h AS source_hex, a.h AS target_hex,
    v.fields = a.fields AS same_fields
FROM vanished v JOIN appeared a USING (topic, id)
"""


def narrow_mismatch_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the record ID ranges in each topic where source and target differ."""
    return faults.mismatch_ranges(read_audit_sides(spark, data_dir, ALL_KEYS_ROUTE))


NARROW_MISMATCH_RANGES_SQL = f"""
WITH sides AS (
    SELECT topic, id, payload, 1 AS s, 0 AS t FROM {sql.RECORDS}
    UNION ALL
    SELECT topic, id, payload, 0, 1 FROM {sql.TARGETS} WHERE fault IS NULL),
payloads AS (SELECT topic, id, payload, sum(s) AS s, sum(t) AS t FROM sides GROUP BY ALL),
widened AS (SELECT *, unnest([16777216, 262144, 4096, 64])::BIGINT AS range_width FROM payloads)
SELECT topic, range_width, floor(id / range_width)::BIGINT * range_width AS range_start,
    sum(s)::BIGINT AS n_source, sum(t)::BIGINT AS n_target
FROM widened GROUP BY topic, range_width, range_start HAVING bool_or(s <> t)
"""


def pair_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match source messages one-to-one with their delivered copies in the listed topics."""
    audit_df = with_payload_key(read_audit_sides(spark, data_dir, LISTED_KEYS_ROUTE))
    return pairing.pair_copies(audit_df).select(
        "topic",
        payload_hex(),
        "copy_no",
        "source_partition",
        "source_offset",
        "target_partition",
        "target_offset",
        "delay_us",
    )


PAIR_DELIVERIES_SQL = f"""
SELECT topic, hex(payload) AS payload_hex, copy_no, source_partition, source_offset,
    target_partition, target_offset, delay_us
FROM {sql.PAIRS} WHERE {sql.IS_LISTED}
"""


def delivery_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery counts and latency percentiles per topic and day."""
    return pairing.delay_report(read_audit_sides(spark, data_dir, ALL_KEYS_ROUTE))


DELIVERY_DELAY_REPORT_SQL = f"""
WITH days AS (
    SELECT topic, {sql.utc_date("source_ts")} AS msg_date, count(*) AS n_source,
        count(delay_us) AS n_delivered, list(delay_us ORDER BY delay_us NULLS LAST) AS delays
    FROM {sql.PAIRS} WHERE source_ts IS NOT NULL GROUP BY topic, msg_date)
SELECT topic, msg_date, n_source, n_delivered, delays[(n_delivered + 1) // 2] AS p50_us,
    delays[(99 * n_delivered + 99) // 100] AS p99_us, list_max(delays) AS max_us
FROM days
"""


def order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per topic that arrived out of order relative to their source partition."""
    return pairing.order_violations(read_audit_sides(spark, data_dir, ALL_KEYS_ROUTE))


ORDER_VIOLATIONS_SQL = f"""
WITH traced AS MATERIALIZED (
    FROM {sql.PAIRS}
    QUALIFY count(*) OVER (PARTITION BY topic, payload) = 1 AND delay_us IS NOT NULL),
judged AS (
    SELECT topic, EXISTS (
        FROM traced o
        WHERE o.topic = m.topic AND o.source_partition = m.source_partition
            AND o.target_partition = m.target_partition
            AND o.source_offset > m.source_offset AND o.target_offset < m.target_offset
    ) AS overtaken
    FROM traced m)
SELECT topic, count(*) AS n_checked, count(*) FILTER (overtaken) AS n_overtaken,
    NOT bool_or(overtaken) AS in_order
FROM judged GROUP BY topic
"""


def replay_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a stored copy of the target topics by resending missing messages."""
    source, targets = read_source_and_targets(spark, data_dir)
    topics = create_topic_store(spark)
    topics.append(gather(targets, "topic"))
    resent = resend_missing(source, ALL_KEYS_ROUTE, topics)
    return resent.select("topic", "partition_id", "msg_offset", payload_hex())


REPLAY_MISSING_SQL = f"""
SELECT topic, source_partition AS partition_id, source_offset AS msg_offset,
    hex(payload) AS payload_hex
FROM {sql.PAIRS} WHERE target_ts IS NULL
"""


def prune_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write topics without duplicate, misrouted or foreign messages and return the removed rows."""
    source, targets = read_source_and_targets(spark, data_dir)
    quarantine_dir = new_run_dir(spark, "quarantine")
    removed = remove_surplus(
        source, targets, ALL_KEYS_ROUTE, create_topic_store(spark), quarantine_dir
    )
    return removed.select(
        "topic", "partition_id", "msg_offset", "ts", payload_hex(), "reason"
    )


PRUNE_SURPLUS_SQL = f"""
SELECT topic, target_partition AS partition_id, target_offset AS msg_offset, target_ts AS ts,
    hex(payload) AS payload_hex,
    if(count(source_ts) OVER (PARTITION BY topic, payload) > 0, 'extra_copy', 'not_expected')
        AS reason
FROM {sql.PAIRS} QUALIFY source_ts IS NULL
"""
