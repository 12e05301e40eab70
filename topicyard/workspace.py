"""Shared working storage under ``spark.checkpoint.dir`` that survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from topicyard.sources import files

SHARED_DIR_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared working directory. Only a local session may leave it unconfigured."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"set {SHARED_DIR_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="topicyard-"))
    return context.getCheckpointDir()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path for this run under the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def get_or_create_folder_id(spark: SparkSession, folder: str) -> str:
    """Return a random ID that is stable for as long as ``folder`` exists."""
    if not files.names(spark, f"{folder}/_identity"):
        files.make_folder(spark, f"{folder}/_identity/{uuid.uuid4().hex}")
    return min(files.names(spark, f"{folder}/_identity"))


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so later steps can reuse it without recomputing."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return df.checkpoint()


class Scratch:
    """Context manager that keeps a job's intermediate tables in a new directory, deleted on exit.

    Data needed after the block must be written elsewhere or checkpointed with :func:`materialize`.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = new_run_dir(spark, label)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        files.remove(self._spark, self._folder)

    def store(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` and read it back to truncate its lineage and get accurate size statistics."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        writer = df.write.option("parquet.block.size", 16 << 20).partitionBy(
            *partition_by
        )
        writer.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)
