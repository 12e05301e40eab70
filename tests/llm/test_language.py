import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import documents, prose
from topicyard.llm.language import identify_language, train_dictionaries
from topicyard.llm.queries import language_predictions

ALPHABETS = {"first": "abc", "second": "xyz", "third": "αβγ"}


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (n, prose(n, 200, chars), lang)
        for lang, chars in ALPHABETS.items()
        for n in range(20)
    ]
    edge_cases = [
        (None, "abc", "first"),
        (1, "xyz", None),
        (2, None, "silent"),
        (3, "123", "digits"),
    ]
    return documents(spark, rows + rows[:5] + edge_cases, "lang STRING")


def test_dictionaries_are_bounded_and_independent_of_partitioning(examples):
    dictionaries = train_dictionaries(examples, excerpts=8)
    assert set(dictionaries) == set(ALPHABETS)
    assert all(len(sample.decode()) <= 8 * 257 for sample in dictionaries.values())
    assert train_dictionaries(examples.repartition(5), excerpts=8) == dictionaries
    with pytest.raises(ValueError, match="more than 2"):
        train_dictionaries(examples, max_languages=2)


def test_classifies_full_text_and_rejects_low_margin_predictions(spark, examples):
    cases = [
        (prose(100, 30, "αβγ").upper(), "third", "third"),
        (f"{prose(101, 20, 'abc')} {prose(102, 2000, 'xyz')}", "second", "second"),
        (prose(103, 200_000, "xyz"), "second", "second"),
        ("q", "first", "und"),
        *((text, "und", "und") for text in (None, "", "12 + 3", "́")),
    ]
    docs = documents(spark, [(n, text) for n, (text, _, _) in enumerate(cases)])
    result = identify_language(docs, train_dictionaries(examples))
    assert "Exchange" not in get_physical_plan(result)
    assert collect_sorted_rows(result, "doc_id", "best", "language") == [
        (n, *case[1:]) for n, case in enumerate(cases)
    ]


def test_handles_empty_training_set_and_empty_input(spark, examples):
    assert train_dictionaries(examples.limit(0)) == {}
    result = identify_language(documents(spark, [(None, "abc")] * 2), {})
    assert collect_sorted_rows(result, "best", "margin") == [("und", 0.0)] * 2
    assert identify_language(documents(spark, []), {"first": b"abc abc abc"}).isEmpty()


def test_held_out_accuracy_on_sample_documents(spark, samples):
    sf_dir = samples / "sf0.01"
    ground_truth = spark.read.parquet(f"{sf_dir}/documents.parquet")
    result = (
        language_predictions(spark, str(sf_dir))
        .filter("held_out")
        .join(ground_truth, "doc_id")
    )
    correct = (col("lang") == col("lang_pred")).cast("int")
    overall_accuracy, accepted_accuracy, scores_in_range = result.agg(
        avg(correct),
        avg(when(~col("rejected"), correct)),
        F.min(col("score").between(0, 1)),
    ).first()
    assert 0.97 < overall_accuracy <= accepted_accuracy and scores_in_range
