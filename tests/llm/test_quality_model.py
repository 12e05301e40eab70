import numpy as np
from pyspark.sql.functions import avg

from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, labels, prose
from topicyard.llm.additive import BoostingParams, fit_additive
from topicyard.llm.documents import sample_labels
from topicyard.llm.quality_model import score_quality
from topicyard.llm.queries import quality_scores


def test_additive_model_learns_nonlinear_effect_and_pairwise_interaction():
    features = np.random.default_rng(1).uniform(-1, 1, (6000, 4))
    targets = (features[:, 1] * features[:, 3] > 0) & (np.abs(features[:, 0]) < 0.8)

    def fit(pairs):
        model = fit_additive(
            features[:4000], targets[:4000].astype(int), BoostingParams(pairs=pairs)
        )
        return model, np.mean(
            (model.probability(features[4000:]) > 0.5) == targets[4000:]
        )

    model, accuracy = fit(pairs=1)
    assert model.terms[-1].features == (1, 3)
    assert accuracy > 0.95 and fit(pairs=0)[1] < 0.7


def test_edge_case_rows_are_scored_by_text_only(spark):
    good_rows = [(n, prose(n, 50)) for n in range(30)]
    bad_rows = [(30 + n, prose(n, 50).replace(" ", "$$$ ")) for n in range(30)]
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        good_rows[0],
        (None, bad_rows[0][1]),
        (200, prose(1, 200_000)),
    ]
    label_rows = [(n, int(n < 30)) for n in range(60)] + [
        (0, 1),
        (1, 0),
        (None, 1),
        (100, None),
    ]
    scores = collect_sorted_rows(
        score_quality(
            documents(spark, good_rows + bad_rows + edge_cases),
            labels(spark, label_rows),
        )
    )
    scores_by_id = dict(scores)
    assert len(scores) == 60 + len(edge_cases) and all(
        0 < score < 1 for _, score in scores
    )
    assert scores_by_id[None] == scores_by_id[30] < 0.1 and scores_by_id[200] > 0.7


def test_label_sample_is_bounded_and_independent_of_partitioning(spark):
    labels_df = spark.range(5000).selectExpr("id AS doc_id", "id % 2 AS label")
    sample = collect_sorted_rows(sample_labels(labels_df, 100))
    assert len(sample) == 100 and sample == collect_sorted_rows(
        sample_labels(labels_df.repartition(3), 100)
    )


def test_handles_empty_labels_or_documents(spark):
    assert collect_sorted_rows(
        score_quality(documents(spark, [(1, "a")]), labels(spark, []))
    ) == [(1, 0.5)]
    assert score_quality(documents(spark, []), labels(spark, [(1, 1)])).isEmpty()
    (single_class_row,) = score_quality(
        documents(spark, [(1, None)]), labels(spark, [(1, 1)])
    ).collect()
    assert single_class_row.score > 0.5


def test_held_out_accuracy_on_sample_documents(spark, samples):
    sf_dir = samples / "sf0.01"
    ground_truth = spark.read.parquet(f"{sf_dir}/labels.parquet")
    result = (
        quality_scores(spark, str(sf_dir))
        .filter("held_out")
        .join(ground_truth, "doc_id")
    )
    positive_rates = dict(result.groupBy("quality").agg(avg("predicted")).collect())
    assert positive_rates[0] < 0.15 and positive_rates[1] > 0.97
