"""Decode, validate, filter, display and profile message payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, octet_length

from topicyard.functions.payloads import payload_hex, payload_text
from topicyard.jobs.routing import validate
from topicyard.operators import decode, traffic
from topicyard.plans import sql
from topicyard.plans.routes import ALL_KEYS_ROUTE, LISTED_KEYS_ROUTE
from topicyard.sources.tables import SOURCE_MESSAGES, TARGET_MESSAGES
from topicyard.sources.topics import FolderTopics
from topicyard.workspace import new_run_dir


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each source message into typed fields, which are all null if decoding fails."""
    decoded = decode.decode_records(
        SOURCE_MESSAGES.read(spark, data_dir), decode.MESSAGE_RECORD
    )
    is_decodable = isnull("fault").alias("decodable")
    return decoded.select("partition_id", "msg_offset", is_decodable, "record.*")


DECODE_RECORDS_SQL = f"""
SELECT partition_id, msg_offset, fault IS NULL AS decodable, id, random, data FROM {sql.SOURCE}
"""


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source message's decode status and error, and quarantine invalid messages."""
    quarantine = FolderTopics(spark, new_run_dir(spark, "quarantine"))
    results = validate(SOURCE_MESSAGES.read(spark, data_dir), quarantine)
    return results.select(
        "partition_id", "msg_offset", "decodable", "fault", "trailing_bytes"
    )


VALIDATE_PAYLOADS_SQL = f"""
SELECT partition_id, msg_offset, fault IS NULL AS decodable, fault, trailing_bytes FROM {sql.SOURCE}
"""


def extract_route_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a candidate routing key from each message field and flag digits-only keys."""
    keys = decode.route_keys(
        SOURCE_MESSAGES.read(spark, data_dir), decode.MESSAGE_RECORD.names
    )
    return keys.select(
        "partition_id", "msg_offset", "field_name", "route_key", "is_numeric"
    )


EXTRACT_ROUTE_KEYS_SQL = f"""
SELECT partition_id, msg_offset, field_name, route_key,
    regexp_full_match(route_key, '[0-9]+') AS is_numeric
FROM {sql.FIELD_KEYS}
"""


def filter_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply four exact-match string filters in a single scan and return the matches for each."""
    filters = [("random", "1"), ("random", "01"), ("id", "64"), ("data", "alert")]
    matches = decode.filter_by_fields(SOURCE_MESSAGES.read(spark, data_dir), filters)
    return matches.select(
        "field_name", "wanted", "partition_id", "msg_offset", payload_hex()
    )


FILTER_BY_FIELD_SQL = f"""
SELECT field_name, route_key AS wanted, partition_id, msg_offset, hex(payload) AS payload_hex
FROM {sql.FIELD_KEYS}
WHERE field_name || '=' || route_key IN ('random=1', 'random=01', 'id=64', 'data=alert')
"""


def payload_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target message's payload size and text, tolerating invalid UTF-8."""
    return TARGET_MESSAGES.read(spark, data_dir).select(
        "topic",
        "partition_id",
        "msg_offset",
        octet_length("payload").alias("payload_bytes"),
        payload_text(col("payload")).alias("payload_text"),
    )


PAYLOAD_DISPLAY_SQL = f"""
SELECT topic, partition_id, msg_offset, octet_length(payload)::INT AS payload_bytes,
    if(payload IS NULL, NULL, {sql.decode_utf8_lossy("hex(payload)")}) AS payload_text
FROM target_messages
"""


def route_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each routing key's volume and whether the allowlist would drop it."""
    return traffic.key_profile(SOURCE_MESSAGES.read(spark, data_dir), LISTED_KEYS_ROUTE)


ROUTE_KEY_PROFILE_SQL = f"""
SELECT coalesce(random::VARCHAR, 'undecodable') AS route_key,
    CASE WHEN random IN (1, 2, 3) THEN 'listed' WHEN random >= 0 THEN 'unlisted'
        WHEN random < 0 THEN 'negative' ELSE 'undecodable' END AS outcome,
    count(*) AS n_messages, count(*) / (SELECT count(*) FROM source_messages) AS share,
    {sql.bytes_where()} AS total_bytes, coalesce(max(octet_length(payload)), 0) AS max_bytes,
    count(DISTINCT partition_id) AS n_partitions
FROM {sql.SOURCE} GROUP BY random
"""


def repeated_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate source record IDs and classify them as producer retries or conflicts."""
    return traffic.repeated_ids(SOURCE_MESSAGES.read(spark, data_dir), ALL_KEYS_ROUTE)


REPEATED_RECORD_IDS_SQL = f"""
SELECT id, count(*) AS n_messages, count(DISTINCT payload) AS n_payloads,
    count(DISTINCT random) AS n_keys, min(ts) AS first_ts, max(ts) AS last_ts,
    if(n_payloads = 1, 'resent', 'conflict') AS kind
FROM (SELECT DISTINCT * FROM {sql.RECORDS}) GROUP BY id HAVING count(*) > 1
"""
