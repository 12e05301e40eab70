"""Parquet tables with idempotent writes, for reports and job state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from topicyard.operators.pruning import RowFilter
from topicyard.sources import files

COMPACT_EVERY = 8

# Parquet keeps page-level statistics, so this is the smallest unit a lookup reads in a sorted file.
_PAGE_ROWS = 512


def write_report(df: DataFrame, table_dir: str, name: str) -> DataFrame:
    """Write ``df`` to the ``report=<name>`` partition of a table and read it back.

    A rerun with the same name overwrites only that partition.
    """
    path = files.partition_path(table_dir, "report", name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class VersionedTable:
    """A table with one ``version=<n>`` partition per micro-batch or run, written in order.

    A version is committed once its write completes and is immutable from then on. A job that
    derives each version from the previous one can therefore safely retry any step after a crash.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str) -> None:
        self.spark = spark
        self.root = root
        self.schema = StructType.fromDDL(schema)
        self._last_begun = files.ProgressMarker(spark, f"{root}/_last_begun")

    def has(self, version: int) -> bool:
        return files.is_write_complete(self.spark, self._path(version))

    def newest(self, before: int | None = None) -> int | None:
        """Return the latest committed version, or the latest below ``before`` if given.

        Falls back to a directory listing only if the version numbers have a gap at that point.
        """
        if before is None:
            before = (self._last_begun.read() or (-1,))[0] + 1
        for version in range(before - 1, before - 3, -1):
            if version < 0 or self.has(version):
                return version if version >= 0 else None
        version_dirs = files.list_complete_subfolders(self.spark, self.root)
        versions = (int(dir_name.removeprefix("version=")) for dir_name in version_dirs)
        return max((version for version in versions if version < before), default=None)

    def write(self, version: int, df: DataFrame) -> None:
        """Write ``df`` as ``version``, unless that version is already committed."""
        if not self.has(version):
            self.rewrite(version, df)

    def rewrite(self, version: int, df: DataFrame) -> None:
        """Overwrite ``version`` with ``df``. Only safe for a version that has no readers yet."""
        self._last_begun.save(version)
        writer = df.select(*self.schema.names).write.mode("overwrite")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.option("parquet.page.row.count.limit", _PAGE_ROWS)
        writer.parquet(self._path(version))

    def read(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, including the ``version`` column."""
        schema = StructType(list(self.schema)).add("version", "long")
        if not versions:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.root)
        return reader.parquet(*map(self._path, versions))

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the :meth:`newest` version, or return an empty DataFrame if there is none."""
        latest_version = self.newest(before)
        return self.read([] if latest_version is None else [latest_version]).drop(
            "version"
        )

    def _path(self, version: int) -> str:
        return f"{self.root}/version={version}"


class AppendLogTable:
    """An append-only table that stores each micro-batch exactly once, even if it is retried.

    Compaction is tiered: every ``compact_every`` batches are merged into one directory, that many
    compacted directories are merged again, and so on. Both the directories opened per read and the
    rewrites per row grow logarithmically with the number of batches. Files are sorted by
    ``sort_by``, so filters on those columns skip most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        sort_by: Sequence[str] = (),
        compact_every: int = COMPACT_EVERY,
    ) -> None:
        self._sort_by = list(sort_by)
        self._compact_every = compact_every
        self._batches = VersionedTable(spark, f"{root}/batches", schema)
        self._compacted = VersionedTable(spark, f"{root}/compacted", schema)

    def has(self, batch_id: int) -> bool:
        return self._batches.has(batch_id)

    def append(self, batch_id: int, df: DataFrame) -> None:
        self._batches.write(batch_id, self._sorted(df))
        end = batch_id + 1
        start = end - self._run_length(end)
        if start < batch_id:
            compacted_df = self._merged(self._log(start, end), whole=start == 0)
            if self._sort_by:
                compacted_df = self._sorted(
                    compacted_df.repartitionByRange(*self._sort_by)
                )
            else:
                compacted_df = compacted_df.hint("rebalance")
            self._compacted.write(batch_id, compacted_df)

    def read(
        self, before: int | None = None, row_filter: RowFilter | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch ``before``.

        ``row_filter`` runs before merging, so excluded rows are mostly not read and never shuffled.
        """
        if before is None:
            latest_batch_id = self._batches.newest()
            before = 0 if latest_batch_id is None else latest_batch_id + 1
        log_df = self._log(0, before)
        if row_filter is not None and before > 0:
            log_df = row_filter(log_df)
        return self._merged(log_df, whole=True).select(*self._batches.schema.names)

    def last_batch(self, before: int | None = None) -> DataFrame:
        """Return the rows appended by the latest batch, or the latest below ``before`` if given."""
        return self._batches.latest(before)

    def _run_length(self, end: int) -> int:
        """Return the number of batches to compact once batch ``end - 1`` is committed."""
        n_batches = 1
        while end % (n_batches * self._compact_every) == 0:
            n_batches *= self._compact_every
        return n_batches

    def _log(self, start: int, end: int) -> DataFrame:
        """Read batches ``[start, end)`` from the fewest directories, including ``version``."""
        compacted_ids, batch_ids = [], []
        while end > start:
            n_batches = self._run_length(end)
            if n_batches > 1 and self._compacted.has(end - 1):
                compacted_ids.append(end - 1)
                end -= n_batches
            else:
                end -= 1
                batch_ids += [end] if self._batches.has(end) else []
        log_df = self._batches.read(batch_ids)
        return (
            log_df.unionByName(self._compacted.read(compacted_ids))
            if compacted_ids
            else log_df
        )

    def _merged(self, log_df: DataFrame, *, whole: bool) -> DataFrame:
        """Return the rows of ``log_df`` to retain. ``whole`` means it covers the full history."""
        return log_df

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self._sort_by) if self._sort_by else df


class BalanceTable(AppendLogTable):
    """A table that sums ``balance`` per key across batches and drops keys whose balance is 0.

    The keys are the ``sort_by`` columns. Every other column keeps its maximum non-null value.
    """

    def _merged(self, log_df: DataFrame, *, whole: bool) -> DataFrame:
        other_cols = log_df.drop(*self._sort_by, "balance", "version").columns
        balances_df = log_df.groupBy(*self._sort_by).agg(
            F.sum("balance").alias("balance"),
            *[F.max(name).alias(name) for name in other_cols],
        )
        return balances_df.filter(col("balance") != 0)


class UpsertTable(AppendLogTable):
    """A table with one row per key, for state and reports too large to rewrite on every batch.

    Uses merge-on-read: each batch writes only its changes, and reads keep the latest one per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = COMPACT_EVERY,
    ) -> None:
        super().__init__(spark, root, f"{schema}, deleted BOOLEAN", keys, compact_every)

    def upsert(
        self, batch_id: int, df: DataFrame, delete: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``delete``, then upsert the rows of ``df``."""
        changes = df.withColumn("deleted", lit(False))
        if delete is not None:
            tombstones = delete.select(*self._sort_by, lit(True).alias("deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self.append(batch_id, changes)

    def read(
        self, before: int | None = None, row_filter: RowFilter | None = None
    ) -> DataFrame:
        return super().read(before, row_filter).drop("deleted")

    def _merged(self, log_df: DataFrame, *, whole: bool) -> DataFrame:
        window_spec = Window.partitionBy(*self._sort_by).orderBy(
            desc("version"), "deleted"
        )
        latest_df = log_df.withColumn("_age", row_number().over(window_spec)).filter(
            "_age = 1"
        )
        return latest_df.filter(~col("deleted")) if whole else latest_df
