"""The topic store interface and its implementation on partitioned Parquet tables."""

import copy
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce
from typing import Self

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    isnotnull,
    lit,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from topicyard.functions.keys import is_valid_partition_value
from topicyard.operators.joins import broadcast_if_small
from topicyard.operators.ordered import add_row_numbers
from topicyard.operators.routing import QUARANTINE_TOPIC, gather
from topicyard.sources import files
from topicyard.sources.reports import VersionedTable
from topicyard.sources.tables import file_stream_reader
from topicyard.workspace import get_or_create_folder_id, materialize

MESSAGE_COLUMNS = ("topic", "partition_id", "msg_offset", "ts", "payload")

# `topic` is declared explicitly so that partition values such as `topic=01` stay strings. It comes
# last because that is where Spark puts a partition column.
_STORED_TYPES = {
    "partition_id": "BIGINT",
    "msg_offset": "BIGINT",
    "ts": "TIMESTAMP",
    "payload": "BINARY",
    "fault": "STRING",
    "target_offset": "BIGINT",
    "stored_at": "TIMESTAMP",
    "topic": "STRING",
}
STORED_SCHEMA = ", ".join(
    f"{name} {sql_type}" for name, sql_type in _STORED_TYPES.items()
)

_BATCH_WRITERS = "batches"
_UNIT_FOLDERS = ("topic", "unit")


class Topics(ABC):
    """A store of named, append-only topics that supports multiple writers.

    Reads return ``MESSAGE_COLUMNS``. ``topics=None`` reads every topic except the quarantine. A
    read fails if messages it should return have been deleted. Writes require ``topic`` and
    ``payload``. ``writer`` is an ID unique to one job, and ``step`` is its write sequence number.
    """

    _skip_lost = False

    @abstractmethod
    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Return the messages currently in the given topics."""

    @abstractmethod
    def stream(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Stream the given topics, starting from their earliest messages."""

    @abstractmethod
    def can_hold(self, topic: Column) -> Column:
        """Return a boolean column that is true where the topic name is valid for this store."""

    @abstractmethod
    def append(self, messages: DataFrame) -> None:
        """Append each message to the topic named in its ``topic`` column."""

    @abstractmethod
    def append_step(self, messages: DataFrame, writer: str, step: int) -> bool:
        """Append unless this step is already stored. Return whether ``messages`` was evaluated."""

    @abstractmethod
    def append_in_order(self, messages: DataFrame, writer: str, step: int) -> bool:
        """Append like :meth:`append_step`, preserving offset order within each source partition."""

    @abstractmethod
    def stream_writer(self, messages: DataFrame, writer: str) -> DataStreamWriter:
        """Return an unstarted stream writer that appends each message to its ``topic``."""

    def finish_streamed(self, writer: str, batch_id: int) -> bool:
        """Return whether :meth:`stream_writer` is known to have written a batch; commit it if so."""
        return False

    def append_to(self, topic: str, messages: DataFrame) -> None:
        """Append all messages to a single topic."""
        if not topic:
            raise ValueError("the topic name is empty")
        self.append(messages.withColumn("topic", lit(topic)))

    def as_found(self) -> Self:
        """Return a view of the store that ignores data loss, for the target side of an audit."""
        lenient_store = copy.copy(self)
        lenient_store._skip_lost = True
        return lenient_store

    def stream_in_step(
        self, topics: Sequence[str] | None, since: datetime, n_batches: int
    ) -> DataFrame:
        """Stream topics, spreading data written after ``since`` over ``n_batches`` if supported."""
        return self.stream(topics)


class FolderTopics(Topics):
    """A topic store backed by Parquet tables under ``root``, each partitioned by ``topic``.

    Messages keep their source position and timestamp, and gain a ``stored_at`` write timestamp.
    Only ordered writes also assign a ``target_offset``.

    The first writer owns ``root`` itself. If it is a stream, Spark keeps a commit log there and
    ignores files not listed in it, so later writers append to ``root/_appended``. Data that a rerun
    overwrites goes in ``root/_replaceable``. Reads union all three, and every step is stored
    exactly once.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        # A leading underscore hides a directory from Spark's listing of the root.
        self._commit_log = f"{root}/_spark_metadata"
        self._appended = f"{root}/_appended"
        self._replaceable = f"{root}/_replaceable"
        self._schemas = {
            root: STORED_SCHEMA,
            self._appended: STORED_SCHEMA,
            self._replaceable: f"{STORED_SCHEMA}, unit STRING",
        }
        # Each redrive's routing results, plus one row per quarantine file processed so far.
        self._redrives = VersionedTable(
            spark, f"{root}/_redrives", f"{STORED_SCHEMA}, file STRING"
        )

    def stored(self) -> DataFrame:
        """Return all messages, including quarantined ones, with all stored columns."""
        written = self._written()
        if self._redrives.newest() is None:
            return written.select(*_STORED_TYPES)
        last_redrive = self._redrives.latest()
        is_quarantined = col("topic") == QUARANTINE_TOPIC
        processed_files = broadcast_if_small(
            last_redrive.filter(isnotnull("file")).select("file")
        )
        parts = written.filter(~is_quarantined), written.filter(is_quarantined).join(
            processed_files, "file", "left_anti"
        )
        return _union_stored([*parts, last_redrive.filter(is_quarantined)])

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        return _filter_topics(self.stored(), topics).select(*MESSAGE_COLUMNS)

    def quarantined(self) -> DataFrame:
        """Return the messages that could not be routed, with their source position and fault."""
        return self.stored().filter(col("topic") == QUARANTINE_TOPIC).drop("topic")

    def stream(
        self, topics: Sequence[str] | None = None, files_per_batch: int | None = None
    ) -> DataFrame:
        if self._has_commit_log() and not self._skip_lost:
            # A stream silently skips missing committed files. count() opens each, so it fails fast.
            _filter_topics(self._written(), topics).count()
        self._make_tables()
        tables = []
        for table_path, schema in self._schemas.items():
            if files_per_batch is None:
                reader = file_stream_reader(self.spark, schema)
            else:
                reader = file_stream_reader(self.spark, schema, max_bytes=None)
                reader = reader.option("maxFilesPerTrigger", files_per_batch)
            tables.append(self._load(reader, table_path))
        return _filter_topics(_union_stored(tables), topics).select(*MESSAGE_COLUMNS)

    def stream_in_step(
        self, topics: Sequence[str] | None, since: datetime, n_batches: int
    ) -> DataFrame:
        recent = _filter_topics(self._written(), topics).filter(
            col("stored_at") >= since
        )
        n_files = recent.select("path").distinct().count()
        return self.stream(topics, -(-n_files // n_batches) or None)

    def can_hold(self, topic: Column) -> Column:
        return is_valid_partition_value(topic)

    def append(self, messages: DataFrame) -> None:
        partitioned_writer(messages, "topic").mode("append").parquet(
            self._append_folder()
        )

    def append_step(self, messages: DataFrame, writer: str, step: int) -> bool:
        # Publish files only after staging completes, so streaming readers see each exactly once.
        staging_dir = self._staged(writer, step)
        is_new = not files.is_write_complete(self.spark, staging_dir)
        if is_new:
            staging_writer = partitioned_writer(messages, "topic").mode("overwrite")
            staging_writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            staging_writer.parquet(staging_dir)
        self._publish(staging_dir)
        return is_new

    def append_in_order(self, messages: DataFrame, writer: str, step: int) -> bool:
        """Append, continuing each topic's ``target_offset`` sequence. Allows only one writer."""
        if not self._claim("order", writer):
            raise ValueError(f"another router numbers the topics of {self.root}")
        end_offsets = VersionedTable(
            self.spark, f"{self.root}/_ends", "topic STRING, size BIGINT"
        )
        if end_offsets.has(step):
            return False
        messages = materialize(messages)
        previous_sizes = end_offsets.latest(before=step)
        with_offsets = (
            add_row_numbers(
                messages, ["topic"], ["partition_id", "msg_offset"], "place"
            )
            .join(broadcast_if_small(previous_sizes), "topic", "left")
            .withColumn("target_offset", zeroifnull("size") + col("place") - 1)
        )
        self.append_step(
            with_offsets.sortWithinPartitions("topic", "target_offset"), writer, step
        )
        sizes = previous_sizes.union(messages.groupBy("topic").count())
        end_offsets.write(step, sizes.groupBy("topic").agg(F.sum("size").alias("size")))
        return True

    def stream_writer(self, messages: DataFrame, writer: str) -> DataStreamWriter:
        can_use_file_sink = self._has_commit_log() or not self._is_in_use(self.root)
        if can_use_file_sink and self._claim("root", writer):
            file_sink = _to_stored_schema(messages, ["topic"]).writeStream.format(
                "parquet"
            )
            return file_sink.partitionBy("topic").option("path", self.root)
        return messages.writeStream.foreachBatch(
            lambda batch, batch_id: self.append_step(batch, writer, batch_id)
        )

    def finish_streamed(self, writer: str, batch_id: int) -> bool:
        if files.is_write_complete(
            self.spark, staging_dir := self._staged(writer, batch_id)
        ):
            self._publish(staging_dir)
            return True
        is_committed = files.has_glob_match(
            self.spark, self._commit_log, f"{{{batch_id},{batch_id}.compact}}"
        )
        return is_committed and self._holds("root", writer)

    def replace(self, messages: DataFrame, unit_filter: Column) -> None:
        """Overwrite messages, partitioned by topic and ``unit``, such as a day or a run.

        ``unit_filter`` is a predicate on ``unit``. Matching partitions are cleared in every topic,
        even if they receive no new rows. Other units and appended messages are left unchanged, and
        the operation is idempotent.
        """
        rows = _to_stored_schema(
            messages.withColumn("unit", col("unit").cast("string")), _UNIT_FOLDERS
        )
        if self._is_in_use(self._replaceable):
            # Dynamic overwrite skips partitions with no new rows, so add a placeholder row to each.
            reader = self.spark.read.schema(self._schemas[self._replaceable])
            old_partitions = (
                reader.parquet(self._replaceable)
                .filter(unit_filter)
                .select(*_UNIT_FOLDERS)
            )
            rows = rows.unionByName(
                materialize(old_partitions.distinct()), allowMissingColumns=True
            )
        writer = rows.write.partitionBy(*_UNIT_FOLDERS).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self._replaceable)

    def redrive(
        self, reroute: Callable[[DataFrame], DataFrame], targets: Topics
    ) -> None:
        """Move quarantined messages to ``targets`` if ``reroute`` assigns them another topic.

        Routing results are persisted before anything is sent. If a run fails after that, the next
        run completes it under the same step, so no message is lost or duplicated.
        """
        writer = get_or_create_folder_id(self.spark, self._redrives.root)
        sent_marker = files.ProgressMarker(self.spark, f"{self._redrives.root}/_sent")

        def send_rerouted(run_id: int) -> None:
            if sent_marker.read() != (run_id,):
                outgoing = self._redrives.read([run_id]).filter(
                    col("topic") != QUARANTINE_TOPIC
                )
                targets.append_step(
                    gather(outgoing.select(*MESSAGE_COLUMNS), "topic"), writer, run_id
                )
                sent_marker.save(run_id)

        last_run_id = self._redrives.newest()
        if last_run_id is not None:
            send_rerouted(last_run_id)
        run_id = 0 if last_run_id is None else last_run_id + 1
        last_redrive = self._redrives.latest()
        processed_files = last_redrive.filter(isnotnull("file")).select("file")
        newly_quarantined = _filter_topics(self._written(), [QUARANTINE_TOPIC]).join(
            broadcast_if_small(processed_files), "file", "left_anti"
        )
        quarantined = _union_stored(
            [newly_quarantined, _filter_topics(last_redrive, [QUARANTINE_TOPIC])]
        )
        processed_files = processed_files.union(
            newly_quarantined.select("file").distinct()
        )
        rerouted = reroute(quarantined.drop("topic", "fault"))
        self._redrives.write(
            run_id, rerouted.unionByName(processed_files, allowMissingColumns=True)
        )
        send_rerouted(run_id)

    def _written(self) -> DataFrame:
        """Return all written rows, each with its source ``file`` name and ``path``."""
        file_metadata = {
            "file": col("_metadata.file_name"),
            "path": col("_metadata.file_path"),
        }
        tables = [
            self._load(self.spark.read.schema(schema), table_path).withColumns(
                file_metadata
            )
            for table_path, schema in self._schemas.items()
            if self._is_in_use(table_path)
        ]
        if not tables:
            empty_df = self.spark.createDataFrame(
                [], f"{STORED_SCHEMA}, file STRING, path STRING"
            )
            return empty_df.limit(0)
        return _union_stored(tables, *file_metadata)

    def _load(
        self, reader: DataFrameReader | DataStreamReader, table_path: str
    ) -> DataFrame:
        """Load one of the store's tables, dropping the placeholder rows from :meth:`replace`."""
        rows = reader.option("ignoreMissingFiles", self._skip_lost).parquet(table_path)
        return (
            rows.filter(isnotnull("stored_at"))
            if table_path == self._replaceable
            else rows
        )

    def _is_in_use(self, table_path: str) -> bool:
        has_commit_log = table_path == self.root and self._has_commit_log()
        return has_commit_log or files.has_glob_match(self.spark, table_path, "topic=*")

    def _make_tables(self) -> None:
        """Create the directories that streaming reads require. Writers do so on readers' behalf."""
        for table_path in self._schemas:
            files.make_folder(self.spark, table_path)

    def _staged(self, writer: str, step: int) -> str:
        return (
            f"{files.partition_path(f'{self.root}/_staged', 'writer', writer)}/{step}"
        )

    def _publish(self, staging_dir: str) -> None:
        files.publish(self.spark, staging_dir, "topic=*/part-*", self._append_folder())

    def _append_folder(self) -> str:
        owns_root = not self._has_commit_log() and self._claim("root", _BATCH_WRITERS)
        return self.root if owns_root else self._appended

    def _has_commit_log(self) -> bool:
        return files.exists(self.spark, self._commit_log)

    def _claim(self, role: str, writer: str) -> bool:
        """Try to acquire the exclusive lock on ``role`` and return whether ``writer`` holds it.

        The first writer wins. If two race, at least one sees the other, so at most one acquires it.
        """
        self._make_tables()
        lock_dir = self._applicants(role)
        writer_dir = files.partition_path(lock_dir, "writer", writer)
        files.make_folder(self.spark, writer_dir)
        if len(files.names(self.spark, lock_dir)) == 1:
            files.make_folder(self.spark, f"{writer_dir}/granted")
        return self._holds(role, writer)

    def _holds(self, role: str, writer: str) -> bool:
        writer_dir = files.partition_path(self._applicants(role), "writer", writer)
        return files.exists(self.spark, f"{writer_dir}/granted")

    def _applicants(self, role: str) -> str:
        return f"{self.root}/_roles/{role}"


def partitioned_writer(messages: DataFrame, *partition_cols: str) -> DataFrameWriter:
    """Return a writer that partitions the messages by the given columns."""
    return _to_stored_schema(messages, partition_cols).write.partitionBy(
        *partition_cols
    )


def _to_stored_schema(messages: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    output_cols = [
        name
        for name in messages.columns
        if name in _STORED_TYPES or name in partition_cols
    ]
    return messages.select(*output_cols).withColumn("stored_at", current_timestamp())


def _union_stored(tables: Sequence[DataFrame], *extra_cols: str) -> DataFrame:
    """Union the tables' stored columns, restoring empty topic names that Spark reads as null."""
    stored = reduce(
        DataFrame.union, (table.select(*_STORED_TYPES, *extra_cols) for table in tables)
    )
    return stored.withColumn("topic", coalesce("topic", lit("")))


def _filter_topics(stored: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    topic = col("topic")
    return stored.filter(
        topic != QUARANTINE_TOPIC if topics is None else topic.isin(*topics)
    )
