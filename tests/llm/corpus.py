"""Builders for small test corpora. All texts, including the low-quality ones, are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "\x00 nul and no break and   line",
    "ÉTÉ été İ ß 漢字 😀 ▁marker ▁▁ �",
    "  leading and   trailing  ",
    "1234 5678 !!!",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "bucket bytes copies count doc end kept label length n_words position score spans start "
    "stratum text_hash words"
).split()


def prose(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    """Generate random words. Texts with different seeds share no long substring."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new ones."""
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ID, text and ``extra_schema`` columns, plus conflicting columns."""
    schema = ", ".join(filter(None, ["doc_id BIGINT, text STRING", extra_schema]))
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def labels(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id BIGINT, label INT").coalesce(2)
