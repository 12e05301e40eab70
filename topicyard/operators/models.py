"""Lightweight delivery models, fitted in closed form from a single aggregation of the log."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    floor,
    isnull,
    least,
    lit,
    log2,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from topicyard.functions.counts import sum_or_zero
from topicyard.functions.payloads import payload_size
from topicyard.functions.times import SECOND, to_micros, micros_between
from topicyard.operators.joins import broadcast_if_small
from topicyard.operators.ordered import running, running_sum
from topicyard.workspace import materialize

# Risk model factors in fitting order, each with its predictors and prior weight: the number of
# losses needed to move the multiplier halfway from 1 to the observed ratio. Interaction terms have
# many sparse groups, so they use the strongest prior.
_RISK_FACTORS = {
    "job": (("job",), 1.0),
    "size": (("size_band",), 10.0),
    "job_size": (("job", "size_band"), 50.0),
    "job_worker": (("job", "worker"), 50.0),
}
_PREDICTORS = {"job": "string", "worker": "string", "size_band": "bigint"}


def write_costs(log: DataFrame, max_latency: timedelta = SECOND) -> DataFrame:
    """Fit write latency per job as ``base_us + us_per_byte * size`` using least squares.

    Latencies that are negative or exceed ``max_latency`` do not reflect write cost and are
    excluded. If all sizes are equal, the slope is null and ``base_us`` is the mean latency.
    """
    latency, size = col("time"), col("size")
    training = log.select(
        "job",
        micros_between("read_ts", "write_ts").alias("time"),
        payload_size().alias("size"),
    ).filter(latency.between(0, to_micros(max_latency)))
    moments = training.groupBy("job").agg(
        count("*").alias("n_train"),
        avg(size).alias("mean_size"),
        avg(latency).alias("mean_time"),
        _variance(size).alias("var_size"),
        _variance(latency).alias("var_time"),
        covar_pop(size, latency).alias("covariance"),
    )
    slope = try_divide("covariance", "var_size")
    return moments.select(
        "job",
        "n_train",
        (col("mean_time") - zeroifnull(slope) * col("mean_size")).alias("base_us"),
        slope.alias("us_per_byte"),
        (slope * try_divide("covariance", "var_time")).alias("r_squared"),
    )


def aggregate_loss_counts(log: DataFrame) -> DataFrame:
    """Return the training counts ``n_read`` and ``n_unwritten`` per job, worker and size band."""
    return log.groupBy("job", "worker", _size_band()).agg(
        count("*").alias("n_read"), count_if(isnull("write_ts")).alias("n_unwritten")
    )


def unwritten_rate() -> Column:
    """Return the fraction of reads never written, aggregated over :func:`aggregate_loss_counts`."""
    return zeroifnull(try_divide(F.sum("n_unwritten"), F.sum("n_read")))


def fit_risk_model(counts: DataFrame) -> DataFrame:
    """Fit the probability that a read is never written, as a table of ``term`` and ``multiplier``.

    Risk is the base rate times one multiplier per factor. Each multiplier is the ratio of observed
    losses to those predicted by the preceding factors, shrunk towards 1 where data is sparse. A
    job, worker or size not seen in training therefore falls back to the more general estimate.
    """
    base_rate = counts.agg(unwritten_rate().alias("multiplier"))
    model = base_rate.select(_term("overall", ()), "multiplier")
    counts = counts.withColumn("predicted", col("n_read") * base_rate.scalar())
    for factor, (predictors, prior) in _RISK_FACTORS.items():
        counts = counts.select("*", _term(factor, predictors))
        lift = (F.sum("n_unwritten") + prior) / (F.sum("predicted") + prior)
        fitted = materialize(counts.groupBy("term").agg(lift.alias("multiplier")))
        counts = counts.join(fitted, "term")
        counts = counts.withColumn("predicted", col("predicted") * col("multiplier"))
        counts = counts.drop("term", "multiplier")
        model = model.unionByName(fitted)
    return model


def score_risk(log: DataFrame, model: DataFrame) -> DataFrame:
    """Add each read's ``risk`` using a model from :func:`fit_risk_model`. Ignores ``write_ts``."""
    multipliers = broadcast_if_small(model)
    base_rate = (
        model.filter(col("term.factor") == "overall").select("multiplier").scalar()
    )
    scored = log.select("*", _size_band(), base_rate.alias("risk"))
    for factor, (predictors, _) in _RISK_FACTORS.items():
        scored = (
            scored.select("*", _term(factor, predictors))
            .join(multipliers, "term", "left")
            .withColumn("risk", col("risk") * coalesce("multiplier", lit(1.0)))
            .drop("term", "multiplier")
        )
    return scored.withColumn("risk", least("risk", lit(1.0))).drop("size_band")


def evaluate_scorers(
    df: DataFrame, label: Column, score_cols: Mapping[str, str]
) -> DataFrame:
    """Compute each ``scorer``'s mean score and exact area under the ROC curve (AUC).

    ``score_cols`` maps scorer names to probability columns. Tied pairs count as 0.5. The AUC is
    null unless both classes are present.
    """
    labeled = df.select(
        label.alias("outcome"), *[col(c).alias(n) for n, c in score_cols.items()]
    )
    score_counts = materialize(
        labeled.unpivot("outcome", list(score_cols), "scorer", "score")
        .groupBy("scorer", "score")
        .agg(
            count_if("outcome").alias("hits"), count_if(~col("outcome")).alias("misses")
        )
        .withColumn("rank", (col("score") * 2.0**62).cast("bigint"))
    )
    ranked = running(
        score_counts, ["scorer"], ["rank"], beaten=running_sum("misses", before=True)
    )
    n_pos, n_neg = col("hits"), col("misses")
    u_statistic = F.sum(n_pos * (col("beaten") + n_neg / 2))
    return ranked.groupBy("scorer").agg(
        sum_or_zero(n_pos + n_neg).alias("n_rows"),
        sum_or_zero(n_pos).alias("n_positive"),
        (F.sum(col("score") * (n_pos + n_neg)) / F.sum(n_pos + n_neg)).alias(
            "mean_score"
        ),
        try_divide(u_statistic, F.sum(n_pos).cast("double") * F.sum(n_neg)).alias(
            "auc"
        ),
    )


def _variance(value: Column) -> Column:
    """Return the variance, or null for constant input to avoid partial-aggregate rounding error."""
    return when(F.min(value) < F.max(value), var_pop(value))


def _size_band() -> Column:
    """Bucket payload sizes on a log2 scale."""
    return floor(log2(payload_size() + 1)).alias("size_band")


def _term(factor: str, predictors: tuple[str, ...]) -> Column:
    values = [
        col(name) if name in predictors else lit(None).cast(sql_type).alias(name)
        for name, sql_type in _PREDICTORS.items()
    ]
    return struct(lit(factor).alias("factor"), *values).alias("term")
