"""Join helpers that scale even when the smaller side is too large to broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from topicyard.functions.counts import sum_or_zero
from topicyard.workspace import materialize

MAX_BROADCAST_BYTES_SETTING = "spark.topicyard.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024

_GRID_BUCKETS = 32


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a join hint to a materialized ``df``, the smaller join side, based on its size.

    Within the size limit it is broadcast, which avoids shuffling the larger side. Otherwise a
    sort-merge join is used, where adaptive query execution handles skewed keys.
    """
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized ``df`` has an estimated size within the broadcast limit."""
    (size_bytes,) = df.agg(
        sum_or_zero(_estimate_size_bytes(struct("*"), df.schema))
    ).first()
    return size_bytes <= _get_broadcast_limit(df)


def broadcast_if_size_fits(df: DataFrame, size_bytes: int) -> DataFrame:
    """Like :func:`broadcast_if_small`, but use a known size instead of estimating it."""
    return broadcast(df) if size_bytes <= _get_broadcast_limit(df) else df.hint("merge")


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and apply :func:`broadcast_if_small`."""
    return broadcast_if_small(materialize(df))


def build_report_grid(row_labels: DataFrame, column_labels: DataFrame) -> DataFrame:
    """Return the Cartesian product of two dimensions for a dense report, e.g. topics by hours.

    Both inputs hold labels, not messages. ``column_labels`` is hashed into buckets and
    ``row_labels`` is replicated per bucket, giving a parallel equi-join that needs no broadcast.
    """
    all_buckets = explode(sequence(lit(0), lit(_GRID_BUCKETS - 1)))
    hash_bucket = pmod(F.hash(*column_labels.columns), lit(_GRID_BUCKETS))
    return (
        row_labels.withColumn("_block", all_buckets)
        .join(column_labels.withColumn("_block", hash_bucket), "_block")
        .drop("_block")
    )


def _get_broadcast_limit(df: DataFrame) -> int:
    conf = df.sparkSession.conf
    return int(conf.get(MAX_BROADCAST_BYTES_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)))


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size: an 8-byte word plus any variable-length or nested data."""
    word_size = lit(8).cast("bigint")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            word_size,
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return word_size + zeroifnull(octet_length(value))
    if isinstance(data_type, ArrayType):
        sizes = transform(
            value, lambda element: _estimate_size_bytes(element, data_type.elementType)
        )
        return word_size + zeroifnull(
            aggregate(sizes, word_size, lambda acc, x: acc + x)
        )
    if isinstance(data_type, MapType):
        raise TypeError(
            f"cannot bound the size of a column of type {data_type.simpleString()}"
        )
    return word_size
