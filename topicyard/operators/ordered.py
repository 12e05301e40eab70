"""Skew-tolerant running aggregates and row numbers.

A standard window sorts each group in one task, and a single topic, job or heartbeat payload may
account for a third of all rows. :class:`SlicedOrdering` samples the input and range-partitions only
the skewed groups into slices of similar size. Each slice is windowed independently, then merged
with the totals of the preceding slices. Sampling affects only the distribution of work, never the
result. Slice boundaries (cuts) are fixed in the plan, so a retried task assigns each row to the
same slice.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    from_json,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import TimestampType
from pyspark.sql.window import WindowSpec

from topicyard.workspace import materialize

MIN_SLICE_ROWS_SETTING = "spark.topicyard.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 100_000

_SAMPLES_PER_SLICE = 20
_SLICES_PER_SHUFFLE_PARTITION = 8
_MAX_SLICES = 32_768
_SEED = 17


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate within a group. ``before`` excludes the current row."""

    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    value: Column | str
    before: bool

    def over(self, window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, -1 if self.before else 0)
        return self.aggregate(self.value).over(frame)


def running_sum(value: Column | str, *, before: bool = False) -> RunningAggregate:
    """Define a cumulative sum that defaults to 0 when there are no values."""
    return RunningAggregate(
        F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b), value, before
    )


def running_max(value: Column | str, *, before: bool = False) -> RunningAggregate:
    """Define a cumulative maximum that ignores nulls."""
    return RunningAggregate(F.max, greatest, value, before)


def running_min(value: Column | str, *, before: bool = False) -> RunningAggregate:
    """Define a cumulative minimum that ignores nulls."""
    return RunningAggregate(F.min, least, value, before)


class SlicedOrdering:
    """A window partitioned by ``keys`` and sorted by ``order_by``, with skewed groups sliced.

    The constructor scans ``df`` once. It only needs the same distribution as the data later passed
    to :meth:`running`, so a cheap scan can replace an expensive aggregate of it. The ``order_by``
    columns are integers or timestamps, sorted ascending with nulls first. The ``ties`` columns can
    be of any type and break ties among any number of rows. ``keys`` should be narrow, as up to two
    key values per slice boundary are broadcast.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        ties: Sequence[str] = (),
    ) -> None:
        self._keys = list(keys)
        self._order = list(order_by)
        self._ties = list(ties)
        self._cuts = self._sample_cuts(df)

    def running(self, df: DataFrame, **aggs: RunningAggregate) -> DataFrame:
        """Add the named running aggregates. Tied rows are accumulated one at a time.

        Slicing takes two passes, so ``df`` is materialized first if any group is sliced.
        """
        return self._running(df, aggs, store=True)

    def _running(
        self, df: DataFrame, aggs: dict[str, RunningAggregate], *, store: bool
    ) -> DataFrame:
        if len(set(self._cuts)) < len(self._cuts):
            # Ties span entire slices. Break them with ids, materialized to be stable on retries.
            df = materialize(df.withColumn("_tie", monotonically_increasing_id()))
            if self._ties:
                total_order = _TieBreakOrdering(
                    df, self._keys, self._order, [*self._ties, "_tie"]
                )
            else:
                total_order = SlicedOrdering(df, self._keys, [*self._order, "_tie"])
            return total_order._running(df, aggs, store=False).drop("_tie")

        partition_cols = self._keys
        if self._cuts:
            partition_cols = [*self._keys, "_slice"]
            df = self._with_slice(materialize(df) if store else df)
        window = Window.partitionBy(*partition_cols).orderBy(*self._order, *self._ties)
        slice_aggs = {name: spec.over(window) for name, spec in aggs.items()}
        if not self._cuts:
            return df.withColumns(
                {
                    name: spec.merge(slice_aggs[name], lit(None))
                    for name, spec in aggs.items()
                }
            )

        # A group with n boundaries has n + 1 slices, so this is at most two rows per boundary.
        carries = broadcast(self._carries(df, aggs))
        join_condition = [
            col(name).eqNullSafe(col(f"_carry_{name}")) for name in partition_cols
        ]
        merged_aggs = {
            name: spec.merge(col(name), col(f"_carry_{name}"))
            for name, spec in aggs.items()
        }
        joined = df.withColumns(slice_aggs).join(carries, join_condition, "left")
        return joined.withColumns(merged_aggs).drop("_slice", *carries.columns)

    def _point(self, df: DataFrame) -> Column:
        """Build a row's global sort key: its group hash followed by its ordering values."""
        values = [
            (
                unix_micros(name)
                if isinstance(df.schema[name].dataType, TimestampType)
                else col(name).cast("bigint")
            )
            for name in self._order
        ]
        return array(xxhash64(*self._keys), *values)

    def _sample_cuts(self, df: DataFrame) -> list[tuple[int, ...]]:
        """Sample ``df`` and return sorted slice boundaries, capped at roughly ``_MAX_SLICES``.

        The sample is downsampled to a fixed limit before it is collected, regardless of input size.
        """
        conf = df.sparkSession.conf
        min_rows = int(conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
        shuffle_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        step = min(_SAMPLES_PER_SLICE, min_rows)
        max_samples = step * min(
            _MAX_SLICES, _SLICES_PER_SHUFFLE_PARTITION * shuffle_partitions
        )

        sample = df.sample(step / min_rows, _SEED).select(self._point(df)).persist()
        try:
            n_samples = sample.count()
            if n_samples <= step:
                return []
            return self._pick_cuts(
                sample.sample(min(1.0, max_samples / n_samples), _SEED + 1), step
            )
        finally:
            sample.unpersist()

    def _pick_cuts(self, sample: DataFrame, step: int) -> list[tuple[int, ...]]:
        """Select every ``step``-th sampled sort key in each group as a boundary, in order."""
        sort_keys = [tuple(key) for (key,) in sample.collect()]
        sort_keys.sort(
            key=lambda key: [-math.inf if value is None else value for value in key]
        )
        groups = (
            list(group) for _, group in groupby(sort_keys, key=lambda key: key[0])
        )
        return [boundary for group in groups for boundary in group[step::step]]

    def _cut_points(self, spark: SparkSession) -> DataFrame:
        """Return a single row containing all slice boundaries as a sorted array."""
        parsed = from_json(lit(json.dumps(self._cuts)), "array<array<bigint>>").alias(
            "cuts"
        )
        return spark.range(1, numPartitions=1).select(parsed)

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, the boundary count at or before the row, by unrolled binary search."""
        # Materialized boundaries reach each task as one flat block. A literal would be rebuilt
        # object by object, once per task and per search step.
        boundaries = materialize(self._cut_points(df.sparkSession)).scalar()
        df = df.withColumns({"_point": self._point(df), "_slice": lit(0)})
        for bit in reversed(range(len(self._cuts).bit_length())):
            stride = 1 << bit
            can_advance = get(boundaries, col("_slice") + (stride - 1)) <= col("_point")
            df = df.withColumn(
                "_slice", col("_slice") + when(can_advance, stride).otherwise(0)
            )
        return df.drop("_point")

    def _carries(
        self, sliced: DataFrame, aggs: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Compute the aggregates over all preceding slices for each slice of a skewed group."""
        skewed_hashes = ", ".join(
            f"{group}L" for group in sorted({cut[0] for cut in self._cuts})
        )
        per_slice = (
            sliced.filter(f"xxhash64({', '.join(self._keys)}) IN ({skewed_hashes})")
            .groupBy(*self._keys, "_slice")
            .agg(
                *[spec.aggregate(spec.value).alias(name) for name, spec in aggs.items()]
            )
        )
        by_slice = Window.partitionBy(*self._keys).orderBy("_slice")
        carries = per_slice.withColumns(
            {
                name: replace(spec, value=name, before=True).over(by_slice)
                for name, spec in aggs.items()
            }
        )
        return carries.toDF(*[f"_carry_{name}" for name in carries.columns])


class _TieBreakOrdering(SlicedOrdering):
    """An ordering whose sort keys include ``ties``, so a boundary can fall between tied rows.

    Tie-breaker values may be large and of any type, so Spark sorts the sample and materializes the
    boundaries. The driver holds only each boundary's group hash and rank in that group's sample.
    """

    def _point(self, df: DataFrame) -> Column:
        return struct(super()._point(df).alias("_place"), *self._ties)

    def _pick_cuts(self, sample: DataFrame, step: int) -> list[tuple[int, ...]]:
        sort_keys = sample.toDF("point").withColumn("group", col("point._place")[0])
        rank = F.row_number().over(Window.partitionBy("group").orderBy("point")) - 1
        ranked = sort_keys.withColumn("rank", rank)
        self._points = materialize(ranked.filter(f"rank > 0 AND rank % {step} = 0"))
        return sorted(map(tuple, self._points.select("group", "rank").collect()))

    def _cut_points(self, spark: SparkSession) -> DataFrame:
        return self._points.agg(sort_array(collect_list("point")).alias("cuts"))


def running(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    ties: Sequence[str] = (),
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add running aggregates to ``df``, which is scanned up to three times and should be cheap."""
    return SlicedOrdering(df, keys, order_by, ties)._running(df, aggs, store=False)


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    *,
    sliced: bool = True,
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1.

    Set ``sliced=False`` when no group is skewed, so that ``df`` is scanned only once.
    """
    if not sliced:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn(output_col, row_number.cast("bigint"))
    return running(df, keys, order_by, **{output_col: running_sum(lit(1))})
