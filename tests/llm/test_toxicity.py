"""These tests use synthetic nonsense words in place of real insults."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, explode, sequence, when

from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, labels, prose
from topicyard.llm.block_max import BlockMaxIndex
from topicyard.llm.queries import in_fold, toxicity_scores
from topicyard.llm.toxicity import NeighbourSettings, score_toxicity

INSULTS = ["zorblat", "quenfip", "drazzle"]


@pytest.mark.parametrize("levels", [3, 10**6])
def test_index_finds_exact_nearest_neighbours_and_prunes_blocks(levels, monkeypatch):
    rng = np.random.default_rng(1)
    matrix = (
        rng.integers(1, levels + 1, (2000, 40))
        / levels
        * (rng.random((2000, 40)) < 0.05)
    )
    index = BlockMaxIndex(
        *matrix.nonzero(), matrix[matrix.nonzero()], n_terms=41, block_size=8
    )
    opened_blocks, original_open = [], index._open
    monkeypatch.setattr(
        index,
        "_open",
        lambda *args: opened_blocks.extend(args[0]) or original_open(*args),
    )
    for query in matrix[:100]:
        (terms,) = query.nonzero()
        dot_products = (matrix @ query).round(12)
        expected = [
            n
            for n in np.argsort(-dot_products, kind="stable")[:5]
            if dot_products[n] > 0
        ]
        neighbours, scores = index.nearest(
            np.append(terms, 40), np.append(query[terms], 1), 5
        )
        assert neighbours.tolist() == expected and scores == pytest.approx(
            dot_products[expected]
        )
    assert len(opened_blocks) < 0.25 * 100 * 250


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    toxic_suffixes = [
        " ".join(rng.choices(INSULTS, k=4)) if n % 4 == 0 else "" for n in range(160)
    ]
    return [(n, f"{prose(n, 60)} {suffix}") for n, suffix in enumerate(toxic_suffixes)]


def test_evidence_matches_brute_force_tf_idf(spark, corpus):
    label_rows = [(n, int(n % 4 == 0)) for n in range(120)]
    scored_rows = score_toxicity(
        documents(spark, corpus), labels(spark, label_rows)
    ).collect()
    vocabulary = {term for row in scored_rows for term in row.terms}
    assert vocabulary == {*INSULTS, *(f"{word[:4]}*" for word in INSULTS)}

    term_counts = [
        Counter(
            t
            for word in text.split()
            for t in (word, f"{word[:4]}*")
            if t in vocabulary
        )
        for _, text in corpus
    ]
    idf = {
        t: 1 + math.log(161 / (1 + sum(t in tf for tf in term_counts)))
        for t in vocabulary
    }
    vectors = np.array(
        [[tf[t] and (1 + math.log(tf[t])) * idf[t] for t in idf] for tf in term_counts]
    )
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    for row in scored_rows:
        cosines = vectors[:120] @ vectors[row.doc_id]
        top_cosines = sorted(cosines[cosines > 0], reverse=True)[:15]
        assert [e.cosine for e in row.evidence] == pytest.approx(top_cosines)
        assert [cosines[e.doc_id] for e in row.evidence] == pytest.approx(top_cosines)
        assert row.score > 0.9 if row.doc_id % 4 == 0 else row.score < 0.05


def test_edge_case_rows_are_scored_by_text_only(spark, corpus):
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 200),
        corpus[0],
        (None, "«ZORBLAT»!"),
        (300, "so,zorbish"),
    ]
    edge_cases.append((301, f"{prose(1, 200_000)} quenfip"))
    label_rows = [(n, int(n % 4 == 0)) for n in range(120)] + [
        (0, 1),
        (None, 1),
        (200, 0),
        (201, None),
    ]
    result_df = score_toxicity(
        documents(spark, corpus + edge_cases), labels(spark, label_rows)
    )
    scores = collect_sorted_rows(result_df, "doc_id", "score")
    assert len(scores) == len(corpus + edge_cases)
    assert {n for n, score in scores if score > 0.5} == {
        *range(0, 160, 4),
        None,
        300,
        301,
    }


def test_index_over_max_postings_is_sharded_with_same_result(
    spark, corpus, monkeypatch
):
    labels_df = labels(spark, [(n, int(n % 4 == 0)) for n in range(120)])
    docs_df = documents(spark, corpus)
    index_sizes = []
    monkeypatch.setattr(
        "topicyard.llm.toxicity.BlockMaxIndex",
        lambda *args: index_sizes.append(len(args[0])) or BlockMaxIndex(*args),
    )
    unsharded_rows = sorted(score_toxicity(docs_df, labels_df).collect())
    n_postings = max(index_sizes)
    index_sizes.clear()
    sharded_df = score_toxicity(docs_df, labels_df, NeighbourSettings(max_postings=10))
    assert sorted(sharded_df.collect()) == unsharded_rows
    assert max(index_sizes) < n_postings / 3


def test_retains_all_discriminative_terms(spark):
    words = [f"zorb{n}" for n in range(5000)]
    rows = [
        (n, f"{prose(n, 5)} {' '.join(words) if n < 10 else ''}") for n in range(40)
    ]
    labels_df = labels(spark, [(n, int(n < 10)) for n in range(40)])
    result_df = score_toxicity(documents(spark, [*rows, (40, max(words))]), labels_df)
    first, *_, last = sorted(result_df.collect())
    assert set(first.terms) == {*words, "zorb*"}
    assert set(last.terms) == {max(words), "zorb*"}


def test_deduplicates_training_examples_by_text(spark, corpus):
    duplicates = [corpus[0]] * 40 + [(n, corpus[4][1]) for n in range(200, 240)]
    label_rows = [(n, int(n % 4 == 0)) for n in range(120)] + [
        (n, 1) for n in range(200, 240)
    ]
    scored_rows = score_toxicity(
        documents(spark, corpus + duplicates), labels(spark, label_rows)
    ).collect()
    assert len(scored_rows) == len(corpus + duplicates)
    assert {t for row in scored_rows for t in row.terms} == {
        *INSULTS,
        *(f"{w[:4]}*" for w in INSULTS),
    }
    for row in scored_rows:
        evidence_ids = [example.doc_id for example in row.evidence]
        assert len(set(evidence_ids)) == len(evidence_ids) and all(
            n < 120 for n in evidence_ids
        )


def test_handles_empty_labels_or_documents(spark):
    unlabelled_df = score_toxicity(documents(spark, [(1, "a")]), labels(spark, []))
    assert collect_sorted_rows(unlabelled_df) == [(1, 0.5, [], [])]
    assert score_toxicity(documents(spark, []), labels(spark, [(1, 1)])).isEmpty()


def test_holdout_accuracy_and_calibration_on_sample_documents(spark, samples):
    data_dir = samples / "sf0.1"
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    result_df = (
        toxicity_scores(spark, str(data_dir))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    is_toxic = col("toxic") == 1
    recall, false_positive_rate, bias = result_df.agg(
        avg(when(is_toxic, col("predicted"))),
        avg(when(~is_toxic, col("predicted"))),
        avg(col("score") - col("toxic")),
    ).first()
    assert recall > 0.9 and false_positive_rate < 0.01 and abs(bias) < 0.02


def test_holdout_recall_when_one_third_of_rows_duplicate_long_toxic_texts(
    spark, samples, tmp_path
):
    docs_df = spark.read.parquet(f"{samples}/sf0.1/documents.parquet")
    labels_df = spark.read.parquet(f"{samples}/sf0.1/labels.parquet")
    # Duplicate the two toxic training texts with the most terms, using new IDs and the same label.
    should_duplicate = col("doc_id").isin(1386, 1166)
    base_id = col("doc_id") * 10**6
    new_ids = explode(sequence(base_id + 1, base_id + docs_df.count() // 4))
    dup_docs_df, dup_labels_df = (
        df.filter(should_duplicate).withColumn("doc_id", new_ids)
        for df in (docs_df, labels_df)
    )
    docs_df.union(dup_docs_df.repartition(8)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df.union(dup_labels_df.filter(~in_fold(4, 2))).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    result_df = (
        toxicity_scores(spark, str(tmp_path))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = Counter(collect_sorted_rows(result_df, "toxic", "predicted"))
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * (
        confusion_matrix[0, 1] + confusion_matrix[0, 0]
    )
