"""Detect skewed groups that are too large for one task, so the rest can be partitioned by key.

Detection uses a sample, which affects only how work is distributed, never the result. The skewed
key hashes are embedded in the query plan, so row assignment is deterministic across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, xxhash64

from topicyard.operators.ordered import DEFAULT_MIN_SLICE_ROWS, MIN_SLICE_ROWS_SETTING

_SAMPLES_PER_SLICE = 1000
# Sample counts at or below this threshold are too small to estimate a group's size.
_SAMPLE_COUNT_THRESHOLD = 10
_SEED = 17


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Sample rows for :class:`SkewProfile`. The fraction is 1% at the default slice size."""
    conf = df.sparkSession.conf
    slice_rows = int(conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    return df.sample(min(1.0, _SAMPLES_PER_SLICE / slice_rows), _SEED)


class SkewProfile:
    """Identifies skewed groups of ``keys``: those that would fill over half a shuffle partition.

    Only their hashes are collected to the driver, at most two per partition for any input size.
    ``tasks`` is the partition count for a stage that does the work of two, so each task gets half
    the usual rows: half a shuffle partition or about half a slice, whichever is larger.
    """

    def __init__(self, sample: DataFrame, keys: Sequence[str]) -> None:
        self._keys = list(keys)
        n_partitions = int(sample.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        # Hashes are never null, so the null group is the rollup's grand total.
        counts = sample.select(xxhash64(*keys).alias("group")).rollup("group").count()
        threshold = counts.agg(F.max("count") / (2 * n_partitions)).scalar()
        large_groups = counts.filter(
            col("count") > greatest(threshold, lit(_SAMPLE_COUNT_THRESHOLD))
        )
        group_sizes = dict(large_groups.collect())
        n_slices = 1 + group_sizes.pop(None, 0) // _SAMPLES_PER_SLICE
        self.tasks = 2 * min(n_partitions, n_slices)
        self.heavy_hashes = sorted(group_sizes)

    def is_heavy(self) -> Column:
        """Return whether a row belongs to a skewed group. The result is never null."""
        return xxhash64(*self._keys).isin(self.heavy_hashes)

    def light_groups(self, df: DataFrame) -> DataFrame:
        """Return non-skewed rows, repartitioned by key so later per-group steps need no shuffle."""
        return df.filter(~self.is_heavy()).repartition(self.tasks, *self._keys)
