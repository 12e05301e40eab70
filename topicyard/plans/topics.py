"""Plans that write, read and distribute messages without decoding their payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from topicyard.functions.payloads import payload_hex
from topicyard.operators.decode import select_payload
from topicyard.operators.routing import (
    DEFAULT_SOURCE_TOPIC,
    assign_round_robin_slots,
    gather,
    replicate_messages,
)
from topicyard.plans import sql
from topicyard.plans.routes import LISTED_KEYS_ROUTE
from topicyard.sources.replay import split_in_half
from topicyard.sources.tables import SOURCE_MESSAGES, TARGET_MESSAGES
from topicyard.sources.topics import FolderTopics
from topicyard.workspace import new_run_dir


def create_topic_store(spark: SparkSession) -> FolderTopics:
    """Create an empty topic store in the shared directory."""
    return FolderTopics(spark, new_run_dir(spark, "topics"))


def read_topic_contents(store: FolderTopics) -> DataFrame:
    """Return the topic, source partition, offset and hex payload of every stored message."""
    return store.read().select("topic", "partition_id", "msg_offset", payload_hex())


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the raw source through a topic, preserving partitions, offsets and timestamps."""
    store = create_topic_store(spark)
    store.append_to(DEFAULT_SOURCE_TOPIC, SOURCE_MESSAGES.read(spark, data_dir))
    messages = store.read([DEFAULT_SOURCE_TOPIC])
    return messages.select("topic", "partition_id", "msg_offset", "ts", payload_hex())


READ_TOPIC_SQL = """
SELECT 'inbound' AS topic, partition_id, msg_offset, ts, hex(payload) AS payload_hex
FROM source_messages
"""


def read_target_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write target messages by topic and read back the listed topics without scanning the rest."""
    store = create_topic_store(spark)
    store.append(gather(TARGET_MESSAGES.read(spark, data_dir), "topic"))
    messages = store.read(LISTED_KEYS_ROUTE.topics)
    return messages.select("topic", "partition_id", "msg_offset", "ts", payload_hex())


READ_TARGET_TOPICS_SQL = f"""
SELECT topic, partition_id, msg_offset, ts, hex(payload) AS payload_hex
FROM target_messages WHERE {sql.IS_LISTED}
"""


def write_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive only the source payloads, in two appends, and count the stored copies of each."""
    store = create_topic_store(spark)
    for batch_df in split_in_half(SOURCE_MESSAGES.read(spark, data_dir)):
        store.append_to("archive", select_payload(batch_df))
    payload_counts = store.read(["archive"]).groupBy("topic", "payload").count()
    return payload_counts.select("topic", payload_hex(), col("count").alias("n_copies"))


WRITE_TOPIC_SQL = """
SELECT 'archive' AS topic, hex(payload) AS payload_hex, count(*) AS n_copies
FROM source_messages GROUP BY payload
"""


def replicate_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the source messages to one branch per listed value, plus one extra branch."""
    replicated_df = replicate_messages(
        SOURCE_MESSAGES.read(spark, data_dir), len(LISTED_KEYS_ROUTE.values) + 1
    )
    return replicated_df.select("branch", "partition_id", "msg_offset", payload_hex())


REPLICATE_BRANCHES_SQL = """
SELECT unnest(['0', '1', '2', '3']) AS branch, partition_id, msg_offset, hex(payload) AS payload_hex
FROM source_messages
"""


def rebalance_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute the source messages round-robin across four worker slots."""
    assigned_df = assign_round_robin_slots(SOURCE_MESSAGES.read(spark, data_dir), 4)
    return assigned_df.select("slot", "partition_id", "msg_offset", payload_hex())
