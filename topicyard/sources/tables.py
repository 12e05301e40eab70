"""Input tables and their explicit schemas. Schema inference is never used."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from topicyard.sources import files

MAX_BATCH_BYTES = 256 * 1024**3


def file_stream_reader(
    spark: SparkSession,
    schema: StructType | str,
    max_bytes: int | None = MAX_BATCH_BYTES,
) -> DataStreamReader:
    """Return a file stream reader with bounded batches, so large backlogs commit incrementally."""
    reader = spark.readStream.schema(schema)
    return (
        reader if max_bytes is None else reader.option("maxBytesPerTrigger", max_bytes)
    )


@dataclass(frozen=True)
class Table:
    """A Parquet file or directory named ``<name>.parquet`` in a data directory."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, max_bytes: int = MAX_BATCH_BYTES
    ) -> DataFrame:
        """Read the table as a stream that also picks up files added to it later."""
        path = self.path(data_dir)
        if files.is_file(spark, path):
            path = files.to_literal_glob(path)
        return file_stream_reader(spark, self.schema, max_bytes).parquet(path)


SOURCE_MESSAGES = Table(
    "source_messages",
    "partition_id BIGINT, msg_offset BIGINT, ts TIMESTAMP, payload BINARY",
)
TARGET_MESSAGES = Table(
    "target_messages",
    "partition_id BIGINT, msg_offset BIGINT, ts TIMESTAMP, payload BINARY, topic STRING",
)
DELIVERY_LOG = Table(
    "delivery_log",
    "job STRING, worker STRING, partition_id BIGINT, msg_offset BIGINT, payload BINARY, "
    "read_ts TIMESTAMP, write_ts TIMESTAMP",
)
VERDICT_LOG = Table(
    "verdict_log",
    "arrival_no BIGINT, route_key STRING, verdict_ms BIGINT, verified BOOLEAN",
)
OFFSET_COMMITS = Table(
    "offset_commits",
    "consumer_id STRING, partition_id BIGINT, next_offset BIGINT, commit_ts TIMESTAMP",
)
ROUTER_SETTINGS = Table(
    "router_settings",
    "consumer_id STRING, route_mode STRING, source_topic STRING, topic_prefix STRING, "
    "field_name STRING, value_set STRING, verify_flag STRING, meter_flag STRING",
)
