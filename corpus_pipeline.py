"""Prepare raw documents for training: filter, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages but the last return the columns of
``documents``. Extra columns are dropped, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from topicyard.llm import pieces
from topicyard.llm.contamination import find_contamination
from topicyard.llm.documents import TEXT_KEY, text_key_columns
from topicyard.llm.near_duplicates import drop_near_duplicates
from topicyard.llm.quality_rules import evaluate_quality
from topicyard.llm.queries import read_labels
from topicyard.llm.repeats import remove_repeats
from topicyard.llm.screening import join_sparse
from topicyard.llm.tables import BENCHMARK, DOCUMENTS
from topicyard.workspace import materialize, new_run_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Lower bound on the size of a 50-word passage, even in prose with very short words.
MIN_REPEAT_BYTES = 200


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null texts and documents that fail the base rules or certified per-language cutoffs."""
    verdicts = evaluate_quality(docs, read_labels(spark, sf_dir, "quality"))
    return _exclude_rejected(docs, verdicts.filter(~col("kept")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (the lowest ID) per near-duplicate group, plus rows with no ID or no words."""
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=5, threshold=0.8)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages and drop documents left blank as a result."""
    cleaned_df = remove_repeats(docs.select(*COLUMNS), MIN_REPEAT_BYTES)
    is_unchanged = size("spans") == 0
    n_chars = when(is_unchanged, col("doc.n_chars")).otherwise(length("kept_text"))
    doc = col("doc").withField("text", col("kept_text")).withField("n_chars", n_chars)
    return cleaned_df.filter(is_unchanged | col("kept_text").rlike(r"\S")).select(
        *(doc[name].alias(name) for name in COLUMNS)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in 13-grams shared with benchmark items."""
    contamination_df = find_contamination(docs, BENCHMARK.read(spark, sf_dir))
    return _exclude_rejected(docs, contamination_df.filter("contaminated"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, the token ``ids``, ``n_tokens`` and the SHA-256 of the decoded text."""
    return pieces.encode(docs, pieces.default_model_path(), round_trip=True).select(
        "doc_id",
        "ids",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2("text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory."""
    run_dir = new_run_dir(spark, "corpus")
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs


def _exclude_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected_df``, shuffling few of the retained documents."""
    keyed_df = docs.select(*text_key_columns(), *COLUMNS[1:])
    rejected_keys = materialize(rejected_df.select(*TEXT_KEY))
    return join_sparse(keyed_df, rejected_keys, TEXT_KEY, "left_anti").select(*COLUMNS)
