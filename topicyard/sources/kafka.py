"""Kafka-backed topic store. Requires Spark's ``spark-sql-kafka-0-10`` package."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from topicyard.sources.topics import FolderTopics, Topics

KAFKA_SCHEME = "kafka://"

_NON_INTERNAL_TOPICS_PATTERN = "(?!__).*"
_VALID_TOPIC_PATTERN = r"\A(?!\.{1,2}\z)[A-Za-z0-9._-]{1,249}\z"
_HEADER_COLUMNS = ("partition_id", "msg_offset", "fault")


class KafkaTopics(Topics):
    """A topic store backed by one Kafka cluster, with at-least-once writes.

    ``max_in_flight`` limits the messages per micro-batch. ``min_tasks`` increases read parallelism
    for topics with few partitions, without a shuffle. ``options``, such as security settings, are
    passed through to the connector.
    """

    connector = "kafka"

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        *,
        max_in_flight: int | None = None,
        min_tasks: int | None = None,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self._connection = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }
        self._max_in_flight = max_in_flight
        self._min_tasks = min_tasks

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        reader = self.spark.read.format(self.connector).options(
            **self._read_options(topics)
        )
        return _to_messages(reader.load())

    def stream(self, topics: Sequence[str] | None = None) -> DataFrame:
        reader = self.spark.readStream.format(self.connector).options(
            **self._read_options(topics)
        )
        if self._max_in_flight is not None:
            reader = reader.option("maxOffsetsPerTrigger", self._max_in_flight)
        return _to_messages(reader.load())

    def can_hold(self, topic: Column) -> Column:
        return topic.rlike(_VALID_TOPIC_PATTERN)

    def append(self, messages: DataFrame) -> None:
        self._send(_to_records(messages))

    def append_step(self, messages: DataFrame, writer: str, step: int) -> bool:
        self.append(messages)
        return True

    def append_in_order(self, messages: DataFrame, writer: str, step: int) -> bool:
        """Append in offset order, keyed so each source partition maps to one target partition.

        Ordering requires one producer per topic and source partition, so a hot partition runs as
        a single task. Cap its message count to bound the task size.
        """
        partition_cols = ["topic", "partition_id"]
        sorted_df = messages.repartition(*partition_cols).sortWithinPartitions(
            *partition_cols, "msg_offset"
        )
        self._send(
            _to_records(sorted_df, col("partition_id").cast("string").alias("key"))
        )
        return True

    def stream_writer(self, messages: DataFrame, writer: str) -> DataStreamWriter:
        return (
            _to_records(messages)
            .writeStream.format(self.connector)
            .options(**self._connection)
        )

    def _send(self, records: DataFrame) -> None:
        records.write.format(self.connector).options(**self._connection).mode(
            "append"
        ).save()

    def _read_options(self, topics: Sequence[str] | None) -> dict[str, str]:
        options = {"startingOffsets": "earliest", **self._connection}
        if self._skip_lost:
            options["failOnDataLoss"] = "false"
        if topics is None:
            options["subscribePattern"] = _NON_INTERNAL_TOPICS_PATTERN
        else:
            options["subscribe"] = ",".join(dict.fromkeys(topics))
        if self._min_tasks is not None:
            options["minPartitions"] = str(self._min_tasks)
        return options


def open_topics(spark: SparkSession, address: str, **kafka_settings) -> Topics:
    """Open the topic store at ``address``: ``kafka://host:port[,host:port]`` or a directory."""
    if address.startswith(KAFKA_SCHEME):
        return KafkaTopics(spark, address.removeprefix(KAFKA_SCHEME), **kafka_settings)
    return FolderTopics(spark, address)


def _to_messages(records: DataFrame) -> DataFrame:
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("ts"),
        col("value").alias("payload"),
    )


def _to_records(messages: DataFrame, *extra_cols: Column) -> DataFrame:
    """Build Kafka records: payload as the value; source partition, offset and fault as headers."""
    columns = [col("topic"), col("payload").alias("value"), *extra_cols]
    headers = [
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in _HEADER_COLUMNS
        if name in messages.columns
    ]
    if headers:
        non_null_headers = F.filter(
            array(*headers), lambda header: header["value"].isNotNull()
        )
        columns.append(non_null_headers.alias("headers"))
    return messages.select(*columns)
