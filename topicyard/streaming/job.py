"""Base class and helpers for starting and checkpointing streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from topicyard.sources import files
from topicyard.workspace import get_or_create_folder_id


def start_query(
    writer: DataStreamWriter, state_dir: str, every: str | None
) -> StreamingQuery:
    """Start or resume a query with trigger interval ``every``, or ``availableNow`` if it is None."""
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        writer.option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def get_writer_name(spark: SparkSession, state_dir: str) -> str:
    """Return the query's writer name. A new checkpoint restarts at batch 0 and gets a new name."""
    return get_or_create_folder_id(spark, f"{state_dir}/checkpoint")


def count_committed_batches(spark: SparkSession, state_dir: str) -> int:
    """Return the number of batches the query has committed across all runs."""
    commits = files.names(spark, f"{state_dir}/checkpoint/commits", "[0-9]*")
    return max(map(int, commits), default=-1) + 1


class StreamJob(ABC):
    """A streaming job whose micro-batches update tables under ``state_dir``.

    A new job on the same directory resumes from the checkpoint. Spark may then replay the last
    batch, so :meth:`apply` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, stream: DataFrame, state_dir: str) -> None:
        self.spark = stream.sparkSession
        self.stream = stream
        self._state_dir = state_dir

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query in the background, with a trigger interval such as ``"10 seconds"``."""
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self.apply
        )
        return start_query(writer, self._state_dir, every)

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start().awaitTermination()
