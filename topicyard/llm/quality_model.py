"""Score document quality with an additive model over text statistics (:mod:`.additive`)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from topicyard.llm.additive import AdditiveModel, BoostingParams, fit_additive
from topicyard.llm.batches import Batches, map_batches
from topicyard.llm.documents import sample_labels
from topicyard.llm.signals import share, text_counts
from topicyard.workspace import materialize

MAX_EXAMPLES = 100_000

# Every feature except ``n_words`` is a ratio of two counts from :mod:`.signals`.
_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "stutters": ("n_stutters", "n_words"),
    "repeat_words": ("n_repeat_words", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "punctuation": ("n_punctuation", "word_chars"),
}
FEATURES = ("n_words", *_RATIOS)


def quality_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``FEATURES`` of each full text (all 0 for null or empty text)."""
    ratios = [share(num, denom).alias(name) for name, (num, denom) in _RATIOS.items()]
    return text_counts(docs).select("doc_id", col("n_words").cast("double"), *ratios)


def fit_quality_model(
    features: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    boosting: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Fit on at most ``max_examples`` hash-sampled rows of ``labels`` (``doc_id``, ``label``).

    Duplicate documents count once. The model's terms reference features by index in ``FEATURES``.
    """
    examples = (
        features.join(broadcast(sample_labels(labels, max_examples)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min(struct(*FEATURES)).alias("features"))
        .select("doc_id", "label", "features.*")
        .toArrow()
        .sort_by("doc_id")
    )
    return fit_additive(
        _to_feature_matrix(examples), examples["label"].to_numpy(), boosting
    )


def apply_quality_model(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the predicted probability of label 1, without a shuffle."""

    def score_batches(batches: Batches):
        for batch in batches:
            yield {
                "doc_id": batch["doc_id"],
                "score": model.probability(_to_feature_matrix(batch)),
            }

    return map_batches(features, score_batches, "doc_id BIGINT, score DOUBLE")


def score_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Fit a model and score each row of ``docs``, reading the texts once.

    Scores depend only on the text, so duplicate rows and rows with null ids are scored normally.
    If there are no usable labels, every score is 0.5.
    """
    features = materialize(quality_features(docs))
    return apply_quality_model(features, fit_quality_model(features, labels, **options))


def _to_feature_matrix(features: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([features[name].to_numpy() for name in FEATURES])
