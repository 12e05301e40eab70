"""Audit stored target topics against the source and persist the verdicts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from topicyard.functions.lines import format_verdict_line
from topicyard.functions.payloads import payload_key
from topicyard.functions.times import DAY, utc_date, within_days
from topicyard.operators.history import daily_balances, daily_verdicts
from topicyard.operators.reconcile import (
    select_audit_messages,
    build_audit_sides,
    compute_balances,
    union_sides,
    reconcile_balances,
)
from topicyard.operators.routing import (
    Route,
    classify_messages,
    select_outgoing_messages,
)
from topicyard.sources.reports import VersionedTable, write_report
from topicyard.workspace import materialize


def verify_delivery(
    source: DataFrame,
    targets: DataFrame,
    route: Route,
    report_dir: str,
    name: str = "audit",
) -> DataFrame:
    """Write and return a verdict and a report line for each of the route's topics.

    Invalid source messages, which are not expected in any topic, go to ``report_dir/quarantine``,
    and verdicts to ``report_dir/verdicts``. A rerun with the same ``name`` overwrites both.
    """
    _, actual = select_audit_messages(source, targets, route)
    sides = union_sides(
        select_outgoing_messages(classify_messages(source, route)),
        actual.withColumn("fault", lit(None)),
        "fault",
    )
    # Aggregate invalid messages as separate groups so that the source is decoded only once.
    quarantine_record = struct("partition_id", "msg_offset", "ts", "payload", "fault")
    invalid_record = when(isnotnull("fault"), quarantine_record).alias("bad")
    balances = materialize(
        compute_balances(sides, "topic", payload_key(), invalid_record)
    )
    invalid_rows = inline(array_repeat("bad", col("n_source").cast("int")))
    write_report(
        balances.filter(isnotnull("bad")).select(invalid_rows),
        f"{report_dir}/quarantine",
        name,
    )
    verdicts = reconcile_balances(balances.filter(isnull("bad"))).select(
        "topic",
        "n_source",
        "n_target",
        "missing",
        "surplus",
        "verified",
        "last_ts",
        format_verdict_line("topic", col("verified"), "last_ts").alias("line"),
    )
    return write_report(verdicts, f"{report_dir}/verdicts", name)


class IncrementalAudit:
    """An incremental daily audit that carries over only unmatched payloads between runs.

    Each run decodes only the days since the previous run. For earlier days, it only counts rows by
    timestamp. If a day has late-arriving rows, the audit reprocesses from the last run that ended
    before that day, which also corrects the affected verdicts. Callers must therefore pass full
    tables, not just new rows. Days that have only expired from the inputs are not reprocessed.
    """

    def __init__(self, spark: SparkSession, route: Route, state_dir: str) -> None:
        self._spark = spark
        self._route = route
        # Each state table has one version per run.
        self._open = VersionedTable(
            spark,
            f"{state_dir}/open",
            "topic STRING, payload_key BINARY, balance BIGINT",
        )
        self._verdicts = VersionedTable(
            spark,
            f"{state_dir}/verdicts",
            "topic STRING, msg_date DATE, n_source BIGINT, n_target BIGINT, missing BIGINT, "
            "surplus BIGINT, n_open BIGINT, verified BOOLEAN",
        )
        self._row_counts = VersionedTable(
            spark,
            f"{state_dir}/row_counts",
            "msg_date DATE, is_source BOOLEAN, n_audited BIGINT",
        )
        self._runs = VersionedTable(
            spark, f"{state_dir}/runs", "run BIGINT, through DATE"
        )

    def audited_through(self) -> date | None:
        """Return the last UTC date covered by the latest completed run."""
        return max((through for _, through in self._standing_runs()), default=None)

    def run(self, source: DataFrame, targets: DataFrame, through: date) -> None:
        """Audit new and late-arriving rows up to and including the date ``through``."""
        valid_runs = self._standing_runs()
        through = max([through, *(day for _, day in valid_runs)])
        counts = materialize(_row_counts(source, targets, through))
        if valid_runs and (
            first_late_day := self._first_late_day(counts, *valid_runs[-1])
        ):
            valid_runs = [
                (run_id, day) for run_id, day in valid_runs if day < first_late_day
            ]
        if valid_runs and valid_runs[-1][1] == through:
            return

        base_ids = [run_id for run_id, _ in valid_runs[-1:]]
        in_range = within_days(
            col("ts"), valid_runs[-1][1] + DAY if valid_runs else None, through
        )
        sides = build_audit_sides(
            source.filter(in_range), targets.filter(in_range), self._route
        )
        balances = materialize(
            daily_balances(sides, self._open.read(base_ids).drop("version"))
        )

        run_id = (self._open.newest() or 0) + 1
        run_df = self._spark.range(run_id, run_id + 1, 1, 1).select("id", lit(through))
        self._runs.rewrite(
            run_id, self._runs.read(base_ids).drop("version").union(run_df).coalesce(1)
        )
        self._row_counts.rewrite(run_id, counts.withColumnRenamed("count", "n_audited"))
        self._verdicts.rewrite(run_id, daily_verdicts(balances))
        # Writing the balances commits the run, so it must come last.
        self._open.write(
            run_id, balances.filter(col("is_closing") & (col("balance") != 0))
        )

    def open_balances(self) -> DataFrame:
        """Return the payloads that were unmatched at the end of the latest run."""
        return self._open.latest()

    def verdicts(self) -> DataFrame:
        """Return each topic's verdict for every audited day on which it was active."""
        return self._verdicts.read(
            [run_id for run_id, _ in self._standing_runs()]
        ).drop("version")

    def _standing_runs(self) -> list[tuple[int, date]]:
        """Return (run id, end date) for the latest run and its ancestors, at most one per day."""
        last_run_id = self._open.newest()
        if last_run_id is None:
            return []
        return sorted(
            map(tuple, self._runs.read([last_run_id]).drop("version").collect())
        )

    def _first_late_day(
        self, counts: DataFrame, last_run_id: int, watermark: date
    ) -> date | None:
        audited = counts.filter(col("msg_date") <= watermark)
        joined = audited.join(
            self._row_counts.read([last_run_id]), ["msg_date", "is_source"], "left"
        )
        late_days = joined.filter(col("count") > zeroifnull("n_audited"))
        return late_days.agg(F.min("msg_date")).first()[0]


def _row_counts(source: DataFrame, targets: DataFrame, through: date) -> DataFrame:
    """Count source and target rows per UTC day, reading only the timestamp column."""
    timestamps = source.select("ts", lit(True).alias("is_source")).union(
        targets.select("ts", lit(False))
    )
    in_range = timestamps.filter(within_days(col("ts"), None, through))
    return in_range.groupBy(utc_date("ts").alias("msg_date"), "is_source").count()
