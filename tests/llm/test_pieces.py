import pytest
from sentencepiece import SentencePieceProcessor

from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from topicyard.llm import pieces


@pytest.fixture(scope="module")
def model() -> str:
    return pieces.default_model_path()


def expected_rows(model: str, rows: list[tuple]) -> list[tuple]:
    tokenizer = SentencePieceProcessor(model_file=model)
    encoded = [(doc_id, tokenizer.encode(text or "")) for doc_id, text in rows]
    decoded = [
        (doc_id, ids, tokenizer.decode(ids) if ids else "") for doc_id, ids in encoded
    ]
    return sorted(decoded, key=lambda row: (row[0] is not None, row))


@pytest.mark.parametrize("options", [{}, {"block_bytes": 1, "shards": 3}])
def test_token_ids_and_decoded_text_match_sentencepiece(spark, model, options):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, 40, " ▁\r\nab{};.") for seed in range(60)),
        *("a" + " " * n + "b" + " " * n for n in range(40)),
        "<s> </s> <unk> <0x41>",
        "x" * 50_000,
        prose(1, 250_000),
    ]
    rows = [
        *enumerate(texts),
        (5, "Two words"),
        (5, "the same id again"),
        (None, "no id"),
    ]
    result = pieces.decode(
        pieces.encode(documents(spark, rows), model, **options), model
    )
    assert collect_sorted_rows(result) == expected_rows(model, rows)


def test_sample_documents_match_sentencepiece(spark, model, samples):
    docs = spark.read.parquet(str(samples / "sf0.001" / "documents.parquet"))
    result = pieces.encode(docs, model, round_trip=True)
    assert collect_sorted_rows(result) == expected_rows(
        model, collect_sorted_rows(docs, "doc_id", "text")
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_null_or_empty_text(spark, model, rows):
    result = pieces.decode(pieces.encode(documents(spark, rows), model), model)
    assert collect_sorted_rows(result) == [(doc_id, [], "") for doc_id, _ in rows]


def test_null_token_ids_decode_to_empty_string(spark, model):
    encoded = spark.createDataFrame([(1, None)], "doc_id BIGINT, ids ARRAY<INT>")
    assert collect_sorted_rows(pieces.decode(encoded, model)) == [(1, None, "")]


def test_encode_uses_two_shuffles_and_leaves_no_persistent_tables(spark, model):
    plan = get_physical_plan(
        pieces.encode(documents(spark, [(1, "some words")]), model)
    )
    assert plan.count("Arguments: hashpartitioning") == 2
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_rejects_model_with_pieces_crossing_word_boundaries(spark, model, tmp_path):
    piece = "of▁the".encode()
    entry = bytes([0x0A, len(piece) + 2, 0x0A, len(piece)]) + piece
    with open(model, "rb") as original:
        (tmp_path / "crossing.model").write_bytes(original.read() + entry)
    with pytest.raises(ValueError, match="cross"):
        pieces.encode(documents(spark, []), str(tmp_path / "crossing.model"))
