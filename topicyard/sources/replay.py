"""Replay stored tables as streams, for example to backfill or to simulate a restart."""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, percentile_approx, size, xxhash64

from topicyard.operators.joins import materialize_lookup
from topicyard.sources import files
from topicyard.sources.tables import MAX_BATCH_BYTES, SOURCE_MESSAGES, Table
from topicyard.workspace import new_run_dir


def replay(
    spark: SparkSession, table: Table, data_dir: str, **limits: int
) -> DataFrame:
    """Replay a single table as a stream. See :func:`replay_tables`."""
    return replay_tables(spark, [table], data_dir, **limits)[0]


def replay_tables(
    spark: SparkSession,
    tables: Sequence[Table],
    data_dir: str,
    min_batches: int = 3,
    max_bytes: int = MAX_BATCH_BYTES,
) -> list[DataFrame]:
    """Replay tables as streams, reading the same fraction of each table per micro-batch.

    There are about ``min_batches`` batches, or more if one would exceed ``max_bytes``. Files are
    never split across batches, so a table with too few files is first copied into smaller files.
    """
    n_batches = _compute_batch_count(spark, tables, data_dir, min_batches, max_bytes)
    streams = []
    for table in tables:
        input_dir = data_dir
        if files.get_file_count_and_size(spark, table.path(input_dir))[0] < n_batches:
            df = table.read(spark, data_dir)
            input_dir = new_run_dir(spark, "replay")
            rows_per_file = math.ceil(df.count() / n_batches)
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                table.path(input_dir)
            )
        n_files, total_bytes = files.get_file_count_and_size(
            spark, table.path(input_dir)
        )
        # A batch stops before the file that would exceed the limit, so add half a file of headroom.
        batch_bytes = total_bytes // n_batches + total_bytes // (2 * n_files)
        streams.append(table.stream(spark, input_dir, min(batch_bytes, max_bytes)))
    return streams


def replay_source_in_chunks(
    spark: SparkSession, data_dir: str, min_batches: int = 3
) -> Iterator[DataFrame]:
    """Replay the source in chunks that arrive in offset order per partition, as from a log.

    Yields the same growing stream after publishing each chunk. Micro-batches contain whole chunks.
    """
    n_chunks = _compute_batch_count(
        spark, [SOURCE_MESSAGES], data_dir, min_batches, MAX_BATCH_BYTES
    )
    source_df = SOURCE_MESSAGES.read(spark, data_dir)
    offset = col("msg_offset")
    quantiles = percentile_approx(
        offset, [i / n_chunks for i in range(1, n_chunks + 1)]
    )
    bounds_df = materialize_lookup(
        source_df.groupBy("partition_id").agg(quantiles.alias("borders"))
    )
    chunk_col = least(
        size(F.filter("borders", lambda bound: bound < offset)), lit(n_chunks - 1)
    )
    staging_dir = new_run_dir(spark, "instalments")
    input_dir = new_run_dir(spark, "inbox")
    chunked_df = source_df.join(bounds_df, "partition_id").select(
        *source_df.columns, chunk_col.alias("part")
    )
    chunked_df.write.partitionBy("part").parquet(staging_dir)

    files.make_folder(spark, input_dir)
    reader = spark.readStream.schema(SOURCE_MESSAGES.schema).option(
        "recursiveFileLookup", True
    )
    for chunk_id in range(n_chunks):
        files.publish(
            spark, f"{staging_dir}/part={chunk_id}", "part-*", f"{input_dir}/{chunk_id}"
        )
        yield reader.parquet(input_dir)


def split_in_half(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages by hash into two disjoint DataFrames of roughly equal size."""
    in_first_half = xxhash64("partition_id", "msg_offset") < 0
    return df.filter(in_first_half), df.filter(~in_first_half)


def append_to_table(df: DataFrame, table: Table, data_dir: str) -> None:
    """Append rows to a table, making them available to its streaming readers."""
    df.write.mode("append").parquet(table.path(data_dir))


def _compute_batch_count(
    spark: SparkSession,
    tables: Sequence[Table],
    data_dir: str,
    min_batches: int,
    max_bytes: int,
) -> int:
    max_table_bytes = max(
        files.get_file_count_and_size(spark, table.path(data_dir))[1]
        for table in tables
    )
    return max(min_batches, math.ceil(max_table_bytes / max_bytes))
