"""Split a stream's micro-batches into chunks to limit the number of in-flight messages."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64, zeroifnull

from topicyard.operators.ordered import add_row_numbers
from topicyard.sources.files import ProgressMarker
from topicyard.workspace import Scratch

MAX_IN_FLIGHT = 5_000


class Throttle:
    """Processes each batch in chunks of at most ``max_in_flight`` rows per source partition.

    A file stream can only be rate-limited by whole files, so rows are numbered by offset and staged
    by chunk. Without a limit, the batch passes through unchanged. Each chunk is one step. Step
    numbers continue across batches, and progress is checkpointed after each step, so a restart
    replays at most the interrupted one.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, max_in_flight: int | None
    ) -> None:
        self._position = ProgressMarker(spark, f"{state_dir}/position")
        self._cap = max_in_flight or 0

    def has_begun(self) -> bool:
        return self._position.read() is not None

    def run(
        self,
        batch: DataFrame,
        batch_id: int,
        process_chunk: Callable[[DataFrame, int], None],
    ) -> None:
        """Call ``process_chunk(rows, step)`` for each unfinished chunk of ``batch``."""
        last_batch_id, step, n_completed, limit = self._position.read() or (-1, 0, 0, 0)
        if last_batch_id != batch_id:
            # A replayed batch must keep its original limit, or its chunk boundaries would change.
            n_completed, limit = 0, self._cap
            self._position.save(batch_id, step, n_completed, limit)
        with Scratch(batch.sparkSession, "waves") as scratch:
            chunks, n_chunks = (
                _stage_batch(batch, limit, scratch) if limit else (None, 1)
            )
            for chunk_id in range(n_completed, n_chunks):
                process_chunk(
                    (
                        chunks.filter(col("wave") == chunk_id).drop("wave")
                        if limit
                        else batch
                    ),
                    step,
                )
                step += 1
                self._position.save(batch_id, step, chunk_id + 1, limit)


def _stage_batch(
    batch: DataFrame, limit: int, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Stage the batch partitioned by chunk (``wave``) and return it with the number of chunks.

    Each chunk is spread over multiple files so that tasks can read it in parallel.
    """
    # The hash breaks ties between rows at the same offset deterministically across restarts.
    hashed = batch.withColumn("content", xxhash64("ts", "payload"))
    numbered = add_row_numbers(
        hashed, ["partition_id"], ["msg_offset", "content"], "place"
    )
    chunks = numbered.select(
        *batch.columns, expr(f"(place - 1) div {limit}").alias("wave")
    )
    parallelism = batch.sparkSession.sparkContext.defaultParallelism
    chunks = scratch.store(
        chunks.repartition(parallelism, "wave", "partition_id"), partition_by=["wave"]
    )
    (n_chunks,) = chunks.agg(zeroifnull(F.max("wave") + 1)).first()
    return chunks, n_chunks
