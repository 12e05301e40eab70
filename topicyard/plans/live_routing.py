"""Run the streaming router over the source messages in each supported mode."""

import sys
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, when

from topicyard.functions.counts import sum_or_zero, totals
from topicyard.functions.payloads import payload_hex, payload_key, payload_size
from topicyard.operators.ordered import add_row_numbers
from topicyard.operators.routing import DEFAULT_SOURCE_TOPIC
from topicyard.operators.traffic import volume
from topicyard.plans import sql
from topicyard.plans.routes import LISTED_KEYS_ROUTE, NUMERIC_KEYS_ROUTE
from topicyard.plans.topics import read_topic_contents, create_topic_store
from topicyard.sources.kafka import open_topics
from topicyard.sources.replay import (
    append_to_table,
    split_in_half,
    replay_source_in_chunks,
    replay,
)
from topicyard.sources.tables import SOURCE_MESSAGES
from topicyard.sources.topics import FolderTopics
from topicyard.streaming.once import DeduplicatingRouter
from topicyard.streaming.router import Router, RouterSettings, RouterStatus
from topicyard.streaming.throttle import MAX_IN_FLIGHT
from topicyard.workspace import new_run_dir


def _show(line: str) -> None:
    print(line, file=sys.stderr)


def _run_router(
    spark: SparkSession, data_dir: str, settings: RouterSettings
) -> tuple[Router, FolderTopics]:
    source = SOURCE_MESSAGES.stream(spark, data_dir)
    topics = create_topic_store(spark)
    router = Router(source, topics, settings, new_run_dir(spark, "router"))
    router.catch_up()
    return router, topics


def route_listed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages with listed keys and return the target topic contents."""
    _, topics = _run_router(spark, data_dir, RouterSettings(LISTED_KEYS_ROUTE))
    return read_topic_contents(topics)


ROUTE_LISTED_JOB_SQL = f"""
SELECT topic, partition_id, msg_offset, hex(payload) AS payload_hex
FROM {sql.RECORDS} WHERE {sql.IS_LISTED}
"""


def route_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages with digits-only keys and return the target topic contents."""
    _, topics = _run_router(
        spark, data_dir, RouterSettings(NUMERIC_KEYS_ROUTE, gather=True)
    )
    return read_topic_contents(topics)


ROUTE_ALL_JOB_SQL = f"""
SELECT topic, partition_id, msg_offset, hex(payload) AS payload_hex
FROM {sql.RECORDS} WHERE random >= 0
"""


def route_and_verify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages with digits-only keys, reconciling the listed topics one-to-one on write."""
    settings = RouterSettings(
        NUMERIC_KEYS_ROUTE,
        gather=True,
        verify=True,
        verify_values=LISTED_KEYS_ROUTE.values,
    )
    router, _ = _run_router(spark, data_dir, settings)
    return router.verifier.board().select(
        "topic",
        "n_source",
        "n_target",
        "target_bytes",
        "missing",
        "surplus",
        "verified",
    )


ROUTE_AND_VERIFY_JOB_SQL = f"""
SELECT topic, count(*) AS n_source, count(*) AS n_target, {sql.bytes_where()} AS target_bytes,
    0::BIGINT AS missing, 0::BIGINT AS surplus, true AS verified
FROM {sql.RECORDS} WHERE {sql.IS_LISTED} GROUP BY topic
"""


def route_and_verify_parity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages with listed keys and verify their topics with an even-parity check.

    The verifier evicts matched payloads from its state, so distinct payloads are counted after the
    run: each is either in its target topic or still pending.
    """
    settings = RouterSettings(LISTED_KEYS_ROUTE, verify=True, parity=True)
    router, topics = _run_router(spark, data_dir, settings)
    all_payloads = topics.read().unionByName(
        router.verifier.pending(), allowMissingColumns=True
    )
    distinct_counts = all_payloads.groupBy("topic").agg(
        count_distinct(payload_key()).alias("n_payloads")
    )
    return (
        router.verifier.board()
        .join(distinct_counts, "topic")
        .select(
            "topic",
            (col("n_source") + col("n_target")).alias("n_seen"),
            "n_payloads",
            col("parity_pending").alias("pending"),
            "verified",
        )
    )


ROUTE_AND_VERIFY_PARITY_JOB_SQL = f"""
SELECT topic, 2 * count(*) AS n_seen, count(DISTINCT payload) AS n_payloads, 0::BIGINT AS pending,
    true AS verified
FROM {sql.RECORDS} WHERE {sql.IS_LISTED} GROUP BY topic
"""


def route_and_meter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages with listed keys and return read, dropped and written totals."""
    settings = RouterSettings(LISTED_KEYS_ROUTE, meter=True)
    router, _ = _run_router(spark, data_dir, settings)
    return router.meter.totals().drop("n_bad_key")


ROUTE_AND_METER_JOB_SQL = f"""
SELECT count(*) AS n_read, count(fault) AS n_undecodable,
    count(*) FILTER (random NOT IN (1, 2, 3)) AS n_unlisted,
    count(*) FILTER (random IN (1, 2, 3)) AS n_written,
    {sql.bytes_where("random IN (1, 2, 3)")} AS total_bytes,
    avg(octet_length(payload)) FILTER (random IN (1, 2, 3)) AS mean_bytes
FROM {sql.SOURCE}
"""


def route_restart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise restart recovery: run once per half of the source, then again with no new data."""
    input_dir = new_run_dir(spark, "inbox")
    state_dir = new_run_dir(spark, "router")
    topics = create_topic_store(spark)

    def start_router() -> None:
        source = SOURCE_MESSAGES.stream(spark, input_dir)
        Router(source, topics, RouterSettings(LISTED_KEYS_ROUTE), state_dir).catch_up()

    for chunk in split_in_half(SOURCE_MESSAGES.read(spark, data_dir)):
        append_to_table(chunk, SOURCE_MESSAGES, input_dir)
        start_router()
    start_router()
    return (
        topics.read()
        .groupBy("topic", "partition_id")
        .agg(
            count("*").alias("n_messages"),
            count_distinct("msg_offset").alias("n_offsets"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            sum_or_zero(payload_size()).alias("total_bytes"),
        )
    )


ROUTE_RESTART_JOB_SQL = f"""
SELECT topic, partition_id, count(*) AS n_messages, count(DISTINCT msg_offset) AS n_offsets,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    {sql.bytes_where()} AS total_bytes
FROM {sql.RECORDS} WHERE {sql.IS_LISTED} GROUP BY topic, partition_id
"""


def route_throttled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route with the ``MAX_IN_FLIGHT`` limit and report row and batch counts per partition.

    This route drops no rows: each is written to a topic or to quarantine with its batch timestamp.
    Batch sizes are derived by grouping the stored rows on that timestamp.
    """
    settings = RouterSettings(
        NUMERIC_KEYS_ROUTE, gather=True, max_in_flight=MAX_IN_FLIGHT
    )
    _, topics = _run_router(spark, data_dir, settings)
    is_routed = isnull("fault")
    batch_stats = (
        topics.stored()
        .groupBy("partition_id", "stored_at")
        .agg(
            count("*").alias("n_read"),
            count_if(is_routed).alias("n_routed"),
            sum_or_zero(when(is_routed, payload_size())).alias("routed_bytes"),
        )
    )
    return batch_stats.groupBy("partition_id").agg(
        *totals("n_read", "n_routed", "routed_bytes"),
        count("*").alias("n_batches"),
        F.max("n_read").alias("largest_batch"),
    )


def stream_route_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages, deduplicating by partition and offset however late duplicates arrive."""
    source = replay(spark, SOURCE_MESSAGES, data_dir)
    topics = create_topic_store(spark)
    DeduplicatingRouter(
        source, NUMERIC_KEYS_ROUTE, topics, new_run_dir(spark, "router")
    ).catch_up()
    return read_topic_contents(topics).select(
        "partition_id", "msg_offset", "topic", "payload_hex"
    )


STREAM_ROUTE_ONCE_SQL = f"""
SELECT DISTINCT partition_id, msg_offset, topic, hex(payload) AS payload_hex
FROM {sql.RECORDS} WHERE random >= 0
"""


def route_and_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages with listed keys while printing verification status and throughput.

    Returns one verdict per message routed and one per message read back. Raises ``RuntimeError``
    after reporting if any topic remains unverified.
    """
    settings = RouterSettings(LISTED_KEYS_ROUTE, each_verdict=True, meter=True)
    source = replay(spark, SOURCE_MESSAGES, data_dir)
    state_dir = new_run_dir(spark, "router")
    router = Router(source, create_topic_store(spark), settings, state_dir, _show)
    with router.running(every="200 milliseconds") as queries:
        for query in queries:
            query.processAllAvailable()
    if not RouterStatus(spark, state_dir, settings.consumer_id).all_verified():
        raise RuntimeError(f"a topic ended unverified; the reports are in {state_dir}")
    return router.verifier.verdicts().select(
        "topic", "side", payload_hex(), "step_no", "verified", "line"
    )


def route_ordered_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages with listed keys in source order, restarting the router after each chunk.

    Returns each stored message with its offset in the target topic, ``target_offset``, and its
    zero-based sequence number within that topic and source partition, ``seq_no``.
    """
    topics = create_topic_store(spark)
    state_dir = new_run_dir(spark, "router")
    for source in replay_source_in_chunks(spark, data_dir):
        Router(
            source, topics, RouterSettings(LISTED_KEYS_ROUTE, ordered=True), state_dir
        ).catch_up()
    messages = topics.stored().filter(col("topic").isin(LISTED_KEYS_ROUTE.topics))
    return add_row_numbers(
        messages, ["topic", "partition_id"], ["target_offset"], "place"
    ).select(
        "topic",
        "partition_id",
        (col("place") - 1).alias("seq_no"),
        "msg_offset",
        payload_hex(),
        "target_offset",
    )


def route_shared_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two routers with overlapping key allowlists into the same topics, then restart both."""
    topics = create_topic_store(spark)
    state_dir = new_run_dir(spark, "router")
    consumer_settings = [
        RouterSettings(LISTED_KEYS_ROUTE, "consumer_1"),
        RouterSettings(
            replace(LISTED_KEYS_ROUTE, values=("3", "4", "5")), "consumer_2"
        ),
    ]
    for settings in 2 * consumer_settings:
        Router(
            SOURCE_MESSAGES.stream(spark, data_dir), topics, settings, state_dir
        ).catch_up()
    return (
        topics.read()
        .groupBy("topic", "partition_id")
        .agg(
            count("*").alias("n_messages"),
            count_distinct("msg_offset").alias("n_offsets"),
            sum_or_zero(payload_size()).alias("total_bytes"),
        )
    )


ROUTE_SHARED_TOPICS_JOB_SQL = f"""
SELECT topic, partition_id, count(*) AS n_messages, count(DISTINCT msg_offset) AS n_offsets,
    {sql.bytes_where()} AS total_bytes
FROM {sql.RECORDS} JOIN (SELECT unnest([1, 2, 3, 3, 4, 5]) AS random) USING (random)
GROUP BY topic, partition_id
"""


def route_between_brokers(
    spark: SparkSession,
    data_dir: str,
    source_address: str | None = None,
    target_address: str | None = None,
    consumer_id: str = "relay",
    state_dir: str | None = None,
    verify: bool = True,
    meter: bool = True,
) -> DataFrame:
    """Route all available messages in the ``inbound`` topic from one topic store to another.

    The router, verifier and meter run concurrently and print their progress. Returns the final
    verification status, or the volume per target topic if ``verify`` is false. An address is
    ``kafka://host:port`` or a directory. The source is never modified and defaults to the source
    messages table. Reuse ``state_dir`` to resume from the consumer's saved offsets.
    """
    if source_address is None:
        source = replay(spark, SOURCE_MESSAGES, data_dir)
    else:
        source_store = open_topics(
            spark, source_address, options={"groupIdPrefix": consumer_id}
        )
        source = source_store.stream([DEFAULT_SOURCE_TOPIC])
    target_store = open_topics(
        spark, target_address or new_run_dir(spark, "downstream")
    )
    settings = RouterSettings(
        LISTED_KEYS_ROUTE, consumer_id, verify=verify, meter=meter
    )
    router = Router(
        source, target_store, settings, state_dir or new_run_dir(spark, "router"), _show
    )
    with router.running(every="200 milliseconds") as queries:
        for query in queries:
            query.processAllAvailable()
    if not verify:
        return (
            target_store.read(LISTED_KEYS_ROUTE.topics).groupBy("topic").agg(*volume())
        )
    return router.verifier.board().select(
        "topic",
        "n_source",
        "n_target",
        "target_bytes",
        "missing",
        "surplus",
        "verified",
    )


ROUTE_BETWEEN_BROKERS_SQL = ROUTE_AND_VERIFY_JOB_SQL
