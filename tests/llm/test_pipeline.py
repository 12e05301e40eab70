import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, replace_random_words, prose
from topicyard.llm.pieces import default_model_path
from topicyard.llm.tables import BENCHMARK, DOCUMENTS, LABELS

QUESTION = prose(900, 20)
METADATA_SCHEMA = "lang STRING, source STRING, n_chars BIGINT"


@pytest.fixture
def data_dir(spark, tmp_path):
    for table, rows in [(BENCHMARK, [(1, QUESTION)]), (LABELS, [(0, 1, 0)])]:
        spark.createDataFrame(rows, table.schema).write.parquet(table.path(tmp_path))
    return str(tmp_path)


def test_pipeline_applies_all_stages(spark, data_dir):
    passage = prose(901, 55)
    texts = [
        prose(0, 200),
        "too short",
        "over and over again " * 20,
        prose(0, 200),
        replace_random_words(prose(0, 200), 1, 2),
        f"{prose(5, 100)}.{passage}",
        f"{passage}!{prose(6, 100)}",
        f"{prose(7, 100)} {QUESTION}",
        passage,
    ]
    rows = [(n, text, "en", "web", len(text)) for n, text in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS.schema).write.parquet(
        DOCUMENTS.path(data_dir)
    )
    expected_texts = {0: texts[0], 5: f"{prose(5, 100)}.", 6: f"!{prose(6, 100)}"}
    tokenizer = SentencePieceProcessor(model_file=default_model_path())
    result = collect_sorted_rows(corpus_pipeline.run(spark, data_dir), "doc_id", "ids")
    assert result == [
        (doc_id, tokenizer.encode(text)) for doc_id, text in expected_texts.items()
    ]


@pytest.mark.parametrize(
    "stage, ids_left",
    [
        (corpus_pipeline.apply_quality_rules, [None, 3, 4, 4]),
        (corpus_pipeline.remove_near_duplicates, [None, 1, 2, 3, 4]),
        (corpus_pipeline.remove_repeated_passages, [None, 1, 2, 3]),
        (corpus_pipeline.drop_contaminated, [None, 1, 2, 3, 4, 4]),
    ],
)
def test_stages_preserve_or_drop_edge_case_rows(strained, data_dir, stage, ids_left):
    rows = {
        None: (None, prose(0, 60), None, None, None),
        1: (1, None, "en", "web", 5),
        2: (2, "", "en", None, 0),
        3: (3, prose(3, 50_000), None, "web", None),
        4: (4, prose(4, 60), "en", "web", 7),
    }
    docs = documents(strained, [*rows.values(), rows[4]], METADATA_SCHEMA)
    result = stage(strained, docs, data_dir)
    assert result.dtypes == docs.select(*corpus_pipeline.COLUMNS).dtypes
    assert collect_sorted_rows(result) == [rows[doc_id] for doc_id in ids_left]


def test_empty_corpus_produces_empty_output(spark, data_dir):
    spark.createDataFrame([], DOCUMENTS.schema).write.parquet(DOCUMENTS.path(data_dir))
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
