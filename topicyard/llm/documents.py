"""DataFrame helpers shared by the document operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    when,
    xxhash64,
)

# Composite key that distinguishes documents even when an id is null or shared by different texts.
TEXT_KEY = ("doc_id", "text_hash")


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text_key_columns() -> list[Column]:
    """Return the column expressions for ``TEXT_KEY``."""
    return [doc_id(), xxhash64("text").alias("text_hash")]


def select_clean_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with "" and invalid UTF-8 with U+FFFD."""
    text = coalesce(make_valid_utf8("text"), lit(""))
    return docs.select(doc_id(), text.alias("text"), *extra_cols)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping only the left side's key columns."""
    aliases = {key: f"right_{key}" for key in keys}
    right = right.withColumnsRenamed(aliases)
    right_keys = [right[name] for name in aliases.values()]
    conditions = [
        col(key).eqNullSafe(right_key) for key, right_key in zip(keys, right_keys)
    ]
    return left.join(right, conditions, how).drop(*right_keys)


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def binary_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping nulls, other values and label conflicts."""
    return (
        labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy(doc_id())
        .agg(F.min("label").alias("lowest"), F.max("label").cast("int").alias("label"))
        .filter(col("lowest") == col("label"))
        .drop("lowest")
    )


def sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` :func:`binary_labels`, for any partitioning."""
    labels = binary_labels(labels)
    sample_key = uniform("doc_id")
    # Downsample first, or every task would send its own ``max_rows`` rows to the final top-k task.
    downsampled = labels.filter(sample_key * labels.count() < 2 * max_rows)
    return downsampled.orderBy(sample_key, "doc_id").limit(max_rows)


def merge_spans(
    spans: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge overlapping or adjacent ranges [``start``, ``end``) for each key.

    Each key must identify a single text, which bounds the size of each window partition.
    """
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    run_start = when(
        prev_max_end.isNull() | (col("start") > prev_max_end), col("start")
    )
    return (
        spans.withColumn("run", run_start)
        .withColumn("run", F.max("run").over(window))
        .groupBy(*keys, "run")
        .agg(F.max("end").alias("end"), *aggregates)
        .withColumnRenamed("run", "start")
    )
