"""Build reports and train models from a stored delivery log."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull

from topicyard.operators.joins import materialize_lookup
from topicyard.operators.metering import throughput_lines, throughput_reports
from topicyard.operators.models import (
    fit_risk_model,
    aggregate_loss_counts,
    evaluate_scorers,
    score_risk,
    unwritten_rate,
)
from topicyard.operators.sessions import IDLE_GAP
from topicyard.sources.reports import write_report
from topicyard.workspace import materialize


def report_throughput(
    log: DataFrame, report_dir: str, gap: timedelta = IDLE_GAP, name: str = "throughput"
) -> DataFrame:
    """Write the rates and report lines for each catch-up point and return the stored report."""
    reports = throughput_reports(log, gap).select("*", *throughput_lines())
    return write_report(reports, report_dir, name)


def train_unwritten_risk(
    log: DataFrame, is_holdout: Column, model_dir: str
) -> DataFrame:
    """Fit and save the risk model, then return the holdout rows scored by the saved model.

    ``model_dir/quality`` compares the model on the ``is_holdout`` rows against a baseline that
    uses only each job's rate of unwritten reads.
    """
    loss_counts = materialize(aggregate_loss_counts(log.filter(~is_holdout)))
    model = write_report(
        fit_risk_model(loss_counts), f"{model_dir}/model", "unwritten_risk"
    )
    scored = score_risk(log.filter(is_holdout), model).withColumn(
        "unwritten", isnull("write_ts")
    )

    job_rates = materialize_lookup(
        loss_counts.groupBy("job").agg(unwritten_rate().alias("job_share"))
    )
    eval_df = scored.join(job_rates, "job", "left").fillna(0.0, "job_share")
    metrics = evaluate_scorers(
        eval_df, col("unwritten"), {"model": "risk", "baseline": "job_share"}
    )
    write_report(metrics, f"{model_dir}/quality", "unwritten_risk")
    return scored
