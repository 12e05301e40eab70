"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Two fixed base rules are applied first. The cutoffs of the other rules are calibrated per stratum,
such as a language, on a labelled holdout ("learn then test": Angelopoulos et al., 2021):

- A cutoff is *certified* if an exact binomial test shows that its false rejection rate is within
  the rule's share of the risk budget. Cutoffs are tested from lenient to strict, a fixed sequence
  that needs no multiple-testing correction. A Bonferroni correction covers the rules and strata.
- The certified cutoff that misclassifies the fewest labelled documents is selected, so the risk
  budget is used only where it filters out bad documents.

If the holdout is a random sample, then with the stated confidence, in all strata simultaneously,
these rules together reject at most ``max_false_rejection`` of the good documents that pass the base
rules.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    create_map,
    explode,
    lit,
    size,
    try_divide,
    when,
    zeroifnull,
)

from topicyard.llm.documents import (
    TEXT_KEY,
    binary_labels,
    join_null_safe,
    text_key_columns,
)
from topicyard.llm.signals import text_counts
from topicyard.operators.joins import materialize_lookup
from topicyard.workspace import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Candidate cutoffs are a grid of thousandths, fixed independently of the labels.
_LEVELS = 1000


@dataclass(frozen=True)
class Rule:
    """A rule that rejects a document when the ratio of two counts exceeds a cutoff."""

    name: str
    part: str
    whole: str

    def level(self) -> Column:
        """Return ``part / whole`` in thousandths, rounded up, or 0 if the denominator is 0."""
        return zeroifnull(ceil(try_divide(col(self.part) * _LEVELS, self.whole)))


@dataclass(frozen=True)
class RiskPolicy:
    """Calibration settings: rules, stratification column, risk budget and confidence level."""

    rules: Sequence[Rule] = (
        Rule("symbols", "n_symbols", "word_chars"),
        Rule("capitals", "n_capitals", "word_chars"),
        Rule("duplicate_lines", "n_dup_lines", "n_lines"),
        Rule("stutter", "n_stutters", "n_words"),
    )
    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (
            self.rules and 0 < self.max_false_rejection < 1 and 0 < self.confidence < 1
        ):
            raise ValueError(
                "a policy needs rules, and a risk and confidence between 0 and 1"
            )


def measure(docs: DataFrame, policy: RiskPolicy = RiskPolicy()) -> DataFrame:
    """Compute ``stratum``, the :mod:`.signals` counts and ``base_failed`` for each row."""
    _, text_hash = text_key_columns()
    stratum = col(policy.stratum).cast("string").alias("stratum")
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return text_counts(docs, text_hash, stratum).withColumn("base_failed", base_failed)


def calibrate(
    metrics: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Calibrate cutoffs on all labelled rows; ``labels`` has ``doc_id`` and ``label`` (1 is good).

    Returns ``stratum``, ``rule``, ``cutoff`` (the highest passing ratio, in thousandths),
    ``n_good``, ``n_good_rejected`` and the test's ``p_value``. Null is treated as its own stratum.
    A row is omitted if there are too few good labels to certify a cutoff, or none reduces errors.
    """
    levels = create_map(
        *(c for rule in policy.rules for c in (lit(rule.name), rule.level()))
    )
    holdout = metrics.filter(~col("base_failed")).join(binary_labels(labels), "doc_id")
    histograms = materialize(
        holdout.select(
            *TEXT_KEY, "stratum", "label", explode(levels).alias("rule", "level")
        )
        .distinct()
        .groupBy("stratum", "rule", "level")
        .agg(F.sum("label").alias("good"), F.sum(1 - col("label")).alias("bad"))
    )
    n_tests = histograms.select("stratum", "rule").distinct().count()
    risk_per_rule = policy.max_false_rejection / len(policy.rules)
    significance = (1 - policy.confidence) / max(n_tests, 1)

    def calibrate_group(histogram: pa.Table) -> pa.Table:
        good_counts, bad_counts = np.zeros((2, _LEVELS + 1), np.int64)
        level = np.minimum(histogram["level"].to_numpy(), _LEVELS)
        np.add.at(good_counts, level, histogram["good"].to_numpy())
        np.add.at(bad_counts, level, histogram["bad"].to_numpy())
        cutoff_stats = choose_cutoff(
            good_counts, bad_counts, risk_per_rule, significance
        )
        group_keys = {key: histogram[key][:1] for key in ("stratum", "rule")}
        return pa.table(
            group_keys | {name: [value] for name, value in cutoff_stats.items()}
        )

    schema = (
        "stratum STRING, rule STRING, cutoff BIGINT, n_good BIGINT, n_good_rejected BIGINT, "
        "p_value DOUBLE"
    )
    cutoffs = histograms.groupBy("stratum", "rule").applyInArrow(
        calibrate_group, schema
    )
    return cutoffs.filter(col("cutoff") < _LEVELS)


def choose_cutoff(
    good_counts: np.ndarray, bad_counts: np.ndarray, risk: float, significance: float
) -> dict:
    """Select the certified cutoff with the fewest errors, given document counts per level.

    Ties go to the middle cutoff, which is furthest from both classes. The maximum level means that
    no cutoff applies.
    """
    false_rejections = good_counts.sum() - np.cumsum(good_counts)
    false_acceptances = np.cumsum(bad_counts)
    p_values = binomial_cdf(false_rejections, int(good_counts.sum()), risk)
    errors = np.where(
        p_values <= significance, false_rejections + false_acceptances, np.inf
    )
    best_cutoffs = np.flatnonzero(errors == errors.min())
    cutoff = (
        best_cutoffs[len(best_cutoffs) // 2]
        if errors.min() < bad_counts.sum()
        else len(good_counts) - 1
    )
    return {
        "cutoff": int(cutoff),
        "n_good": int(good_counts.sum()),
        "n_good_rejected": int(false_rejections[cutoff]),
        "p_value": float(p_values[cutoff]),
    }


def binomial_cdf(successes: np.ndarray, trials: int, rate: float) -> np.ndarray:
    """Return the binomial P(X <= ``successes``), summing every term representable as a double."""
    half_width = 40 * math.sqrt(trials * rate * (1 - rate)) + 1000
    k_min = max(0, int(trials * rate - half_width))
    k_max = min(trials, int(trials * rate + half_width))
    k = np.arange(k_min, k_max)
    log_terms = np.append(
        0.0, np.cumsum(np.log((trials - k) / (k + 1) * rate / (1 - rate)))
    )
    partial_sums = np.append(0.0, np.cumsum(np.exp(log_terms - log_terms.max())))
    return (
        partial_sums[np.clip(successes - k_min + 1, 0, len(partial_sums) - 1)]
        / partial_sums[-1]
    )


def apply_cutoffs(
    metrics: DataFrame, cutoffs: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Add ``failed_rules`` (the calibrated rules that reject the row) and the ``kept`` flag."""
    cutoffs_by_stratum = cutoffs.groupBy("stratum").agg(
        array(
            *(
                F.max(when(col("rule") == rule.name, col("cutoff")))
                for rule in policy.rules
            )
        ).alias("cutoffs")
    )
    failed_rules = [
        when(rule.level() > col("cutoffs")[i], rule.name)
        for i, rule in enumerate(policy.rules)
    ]
    return (
        join_null_safe(
            metrics, materialize_lookup(cutoffs_by_stratum), ["stratum"], "left"
        )
        .withColumn("failed_rules", array_compact(array(*failed_rules)))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .drop("cutoffs")
    )


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Compute metrics, calibrate cutoffs and apply them, returning one row per row of ``docs``.

    A null or empty text fails the base rules. A stratum without cutoffs uses only the base rules.
    Duplicate rows get the same result and count once in the holdout; a null id matches no label.
    """
    metrics = materialize(measure(docs, policy))
    return apply_cutoffs(metrics, calibrate(metrics, labels, policy), policy)
