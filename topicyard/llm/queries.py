"""Corpus reports. Each query takes ``(spark, data_dir)`` and reads the tables in that directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from topicyard.llm import pieces
from topicyard.llm.contamination import find_contamination
from topicyard.llm.documents import TEXT_KEY, text_key_columns
from topicyard.llm.language import UNDETERMINED, identify_language, train_dictionaries
from topicyard.llm.near_duplicates import near_duplicates
from topicyard.llm.quality_model import score_quality
from topicyard.llm.quality_rules import evaluate_quality
from topicyard.llm.repeats import remove_repeats, repeated_words
from topicyard.llm.screening import join_sparse
from topicyard.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from topicyard.llm.toxicity import score_toxicity

DECISION_THRESHOLD = 0.3


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col``, aliased to ``label``, from the labels table."""
    return LABELS.read(spark, data_dir).select("doc_id", col(label_col).alias("label"))


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id's decimal string, modulo ``n_folds``, equals ``fold``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect on each document of removing all repeated passages of 400 bytes or more.

    ``n_bytes`` is the original size and ``n_removed`` the number of bytes removed. ``kept_sha256``
    hashes the exact remaining bytes; ``kept_text`` also drops partially removed characters.
    A passage of over 50 words may fall below the byte threshold, so ``n_repeated_words`` counts the
    input words in all such repeated passages, whether or not they are removed.
    """

    def sum_span_lengths(spans_col: str) -> Column:
        total = aggregate(
            spans_col, lit(0), lambda acc, span: acc + span["end"] - span["start"]
        )
        return zeroifnull(total).cast("bigint")

    docs = DOCUMENTS.read(spark, data_dir)
    word_spans = repeated_words(docs, min_words=51).withColumnRenamed(
        "spans", "word_spans"
    )
    deduplicated = remove_repeats(docs, min_bytes=400).select(
        "doc.*", "spans", "kept_bytes", "kept_text"
    )
    report = deduplicated.select(
        *text_key_columns(),
        zeroifnull(octet_length("text")).cast("bigint").alias("n_bytes"),
        sum_span_lengths("spans").alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        "kept_text",
    )
    return (
        join_sparse(report, word_spans, TEXT_KEY, "left")
        .withColumn("n_repeated_words", sum_span_lengths("word_spans"))
        .drop("text_hash", "word_spans")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and a similarity threshold of 0.8."""
    return near_duplicates(
        DOCUMENTS.read(spark, data_dir), shingle_words=4, threshold=0.8
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the corpus.

    ``score`` is the margin over the runner-up, and ``rejected`` flags a margin that is too small.
    """
    docs = DOCUMENTS.read(spark, data_dir)
    is_holdout = in_fold(3, 1)
    return identify_language(docs, train_dictionaries(docs.filter(~is_holdout))).select(
        "doc_id",
        is_holdout.alias("held_out"),
        col("best").alias("lang_pred"),
        col("margin").alias("score"),
        (col("language") == UNDETERMINED).alias("rejected"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good, training on 80% of the labels."""
    is_holdout = in_fold(5, 0)
    train_labels = read_labels(spark, data_dir, "quality").filter(~is_holdout)
    return _apply_decision_threshold(
        score_quality(DOCUMENTS.read(spark, data_dir), train_labels), is_holdout
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict toxicity probabilities, with evidence, training on 75% of the labels."""
    is_holdout = in_fold(4, 2)
    train_labels = read_labels(spark, data_dir, "toxic").filter(~is_holdout)
    scores = score_toxicity(DOCUMENTS.read(spark, data_dir), train_labels)
    return _apply_decision_threshold(scores, is_holdout, "terms", "evidence")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = DOCUMENTS.read(spark, data_dir)
    return pieces.encode(docs, pieces.default_model_path(), round_trip=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        _list_digest(col("ids").cast("array<string>")).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 13-grams from benchmark items."""
    contamination = find_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _list_digest(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base rules and the cutoffs certified for its language."""
    labels = read_labels(spark, data_dir, "quality")
    return evaluate_quality(DOCUMENTS.read(spark, data_dir), labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def _apply_decision_threshold(
    scores: DataFrame, is_holdout: Column, *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted, *extra_cols
    )


def _list_digest(strings: Column) -> Column:
    return sha2(array_join(strings, ","), 256)
