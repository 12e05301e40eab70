"""Approximate checks and statistical models for when a full audit is too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from topicyard.functions.payloads import payload_hex
from topicyard.jobs.metering import train_unwritten_risk
from topicyard.operators import summaries
from topicyard.operators.models import write_costs
from topicyard.operators.reconcile import select_audit_messages
from topicyard.operators.traffic import share_anomalies
from topicyard.plans import sql
from topicyard.plans.audit import read_source_and_targets, read_audit_sides
from topicyard.plans.routes import ALL_KEYS_ROUTE
from topicyard.sources.reports import write_report
from topicyard.sources.tables import DELIVERY_LOG, SOURCE_MESSAGES, TARGET_MESSAGES
from topicyard.workspace import new_run_dir


def fingerprint_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each topic using separately computed and stored source and target fingerprints."""
    expected, actual = select_audit_messages(
        *read_source_and_targets(spark, data_dir), ALL_KEYS_ROUTE
    )
    table_dir = new_run_dir(spark, "fingerprints")
    return summaries.compare_fingerprints(
        write_report(summaries.fingerprints(expected), table_dir, "source"),
        write_report(summaries.fingerprints(actual), table_dir, "target"),
    )


def screen_lost_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a stored Bloom filter of the targets to find payloads that are definitely missing."""
    expected, actual = select_audit_messages(
        *read_source_and_targets(spark, data_dir), ALL_KEYS_ROUTE
    )
    table_dir = new_run_dir(spark, "presence")
    bloom_filter = write_report(
        summaries.build_bloom_filter(actual), table_dir, "targets"
    )
    return summaries.find_definitely_missing(expected, bloom_filter).select(
        "topic", payload_hex(), "n_source"
    )


def sampled_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the same 10% sample of payloads in source and target to estimate fault rates."""
    sampled = summaries.sampled_balances(
        read_audit_sides(spark, data_dir, ALL_KEYS_ROUTE), 0.1
    )
    return sampled.select("topic", payload_hex(), "n_source", "n_target", "balance")


def approx_distinct_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct payloads per topic from stored daily sketches to measure duplication."""
    sketches = summaries.build_payload_sketches(TARGET_MESSAGES.read(spark, data_dir))
    stored_sketches = write_report(sketches, new_run_dir(spark, "sketches"), "daily")
    return summaries.estimate_distinct_payloads(stored_sketches)


def approx_meter_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail quantiles of message size and write latency per job."""
    return summaries.meter_quantiles(DELIVERY_LOG.read(spark, data_dir))


def frequent_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters, such as heartbeats, that make up at least 0.1% of source payloads."""
    heavy_hitters = summaries.frequent_payloads(
        SOURCE_MESSAGES.read(spark, data_dir), 0.001
    )
    return heavy_hitters.select(
        payload_hex(), col("n_copies").alias("approx_count"), "n_total"
    )


FREQUENT_PAYLOADS_SQL = """
SELECT hex(payload) AS payload_hex, count(*) AS approx_count,
    (SELECT count(payload) FROM source_messages) AS n_total
FROM source_messages WHERE payload IS NOT NULL GROUP BY payload
HAVING 1000 * count(*) >= (SELECT count(payload) FROM source_messages)
"""


def write_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store a linear model of each job's per-message and per-byte write cost."""
    costs = write_costs(DELIVERY_LOG.read(spark, data_dir))
    return write_report(costs, new_run_dir(spark, "models"), "write_costs")


WRITE_COST_MODEL_SQL = """
WITH training AS (
    SELECT job, octet_length(payload) AS x, epoch_us(write_ts) - epoch_us(read_ts) AS y
    FROM delivery_log WHERE y BETWEEN 0 AND 1000000)
SELECT job, count(*) AS n_train, if(min(x) = max(x), avg(y), regr_intercept(y, x)) AS base_us,
    if(min(x) = max(x), NULL, regr_slope(y, x)) AS us_per_byte,
    if(min(x) = max(x) OR min(y) = max(y), NULL, regr_r2(y, x)) AS r_squared
FROM training GROUP BY job
"""


def unwritten_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the risk that a message is read but never written, and score a 20% holdout set."""
    is_holdout = col("msg_offset") % 5 == 0
    delivery_log = DELIVERY_LOG.read(spark, data_dir)
    model_dir = new_run_dir(spark, "models")
    predictions = train_unwritten_risk(delivery_log, is_holdout, model_dir)
    return predictions.select(
        "job", "partition_id", "msg_offset", "read_ts", "unwritten", "risk"
    )


def topic_share_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours when a topic's share of traffic is far above or below its baseline."""
    return share_anomalies(TARGET_MESSAGES.read(spark, data_dir))


TOPIC_SHARE_ANOMALIES_SQL = f"""
WITH counts AS (
    SELECT topic, {sql.utc_floor("hour", "ts")} AS hour_start, count(*) AS n
    FROM target_messages GROUP BY topic, hour_start),
shares AS (SELECT topic, sum(n) / (SELECT sum(n) FROM counts) AS p FROM counts GROUP BY topic),
hours AS (SELECT hour_start, sum(n) AS n_hour FROM counts GROUP BY hour_start),
cells AS (SELECT *, unnest((SELECT list(topic) FROM shares)) AS topic FROM hours)
SELECT topic, hour_start, coalesce(n, 0) AS n_messages, n_hour * p AS n_expected,
    if(p < 1, (n_messages - n_expected) / sqrt(n_hour * p * (1 - p)), NULL) AS z_score,
    CASE WHEN z_score > 4 THEN 'high' WHEN z_score < -4 THEN 'low' ELSE 'normal' END AS status
FROM cells JOIN shares USING (topic) LEFT JOIN counts USING (topic, hour_start)
"""
