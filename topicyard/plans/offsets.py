"""Report consumer lag, offset gaps and delivery coverage across runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from topicyard.operators import offsets
from topicyard.operators.routing import DEFAULT_SOURCE_TOPIC, route_messages
from topicyard.plans import sql
from topicyard.plans.routes import NUMERIC_KEYS_ROUTE
from topicyard.sources.tables import (
    DELIVERY_LOG,
    OFFSET_COMMITS,
    SOURCE_MESSAGES,
    TARGET_MESSAGES,
)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag per consumer and partition from the latest committed offsets."""
    source = SOURCE_MESSAGES.read(spark, data_dir)
    commits = OFFSET_COMMITS.read(spark, data_dir)
    return offsets.consumer_lag(source, commits)


CONSUMER_LAG_SQL = f"""
WITH saved AS (
    SELECT consumer_id, partition_id,
        first(next_offset ORDER BY commit_ts DESC, next_offset DESC) AS next_offset
    FROM offset_commits WHERE next_offset IS NOT NULL GROUP BY consumer_id, partition_id),
offered AS (
    SELECT *, unnest((SELECT list(DISTINCT consumer_id) FROM offset_commits)) AS consumer_id
    FROM (SELECT DISTINCT * FROM source_messages)),
judged AS (
    SELECT *, coalesce(msg_offset >= next_offset, true) AS waits
    FROM offered LEFT JOIN saved USING (consumer_id, partition_id))
SELECT consumer_id, partition_id, next_offset, count(*) FILTER (waits) AS lag_messages,
    {sql.bytes_where("waits")} AS lag_bytes, min(ts) FILTER (waits) AS oldest_ts
FROM judged GROUP BY consumer_id, partition_id, next_offset
"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in the fetched logs so a partial read is not mistaken for data loss."""
    source = SOURCE_MESSAGES.read(spark, data_dir).withColumns(
        {"side": lit("source"), "topic": lit(DEFAULT_SOURCE_TOPIC)}
    )
    targets = TARGET_MESSAGES.read(spark, data_dir).withColumn("side", lit("target"))
    return offsets.offset_gaps(
        source.unionByName(targets), ["side", "topic", "partition_id"]
    )


OFFSET_GAPS_SQL = """
WITH logs AS (
    SELECT 'source' AS side, 'inbound' AS topic, partition_id, msg_offset FROM source_messages
    UNION
    SELECT 'target', topic, partition_id, msg_offset FROM target_messages)
SELECT side, topic, partition_id,
    lag(msg_offset) OVER (PARTITION BY side, topic, partition_id ORDER BY msg_offset) + 1
        AS first_missing,
    msg_offset - 1 AS last_missing, msg_offset - first_missing AS n_missing
FROM logs QUALIFY n_missing > 0
"""


def delivery_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every routable offset was written exactly once across runs and restarts."""
    expected = route_messages(SOURCE_MESSAGES.read(spark, data_dir), NUMERIC_KEYS_ROUTE)
    return offsets.delivery_coverage(expected, DELIVERY_LOG.read(spark, data_dir))


DELIVERY_COVERAGE_SQL = f"""
WITH due AS (
    SELECT DISTINCT partition_id, msg_offset, true AS is_due FROM {sql.RECORDS} WHERE random >= 0),
logged AS (
    SELECT partition_id, msg_offset, count(write_ts) AS writes FROM delivery_log GROUP BY ALL)
SELECT partition_id, count(is_due) AS n_due, count(is_due) FILTER (writes IS NULL) AS n_unread,
    count(is_due) FILTER (writes = 0) AS n_unwritten, count(is_due) FILTER (writes = 1) AS n_once,
    count(is_due) FILTER (writes > 1) AS n_repeated, count(*) FILTER (is_due IS NULL) AS n_unknown,
    min(msg_offset) FILTER (is_due AND coalesce(writes, 0) = 0) AS first_unserved
FROM due FULL JOIN logged USING (partition_id, msg_offset) GROUP BY partition_id
"""
