import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length, lit, md5

from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents
from topicyard.llm.contamination import find_contamination
from topicyard.llm.repeats import remove_repeats

# Synthetic repeated phrase, also used as a benchmark item.
REPEATED_PHRASE = "over the hills over the hills "


@pytest.fixture(scope="module")
def lookalikes(spark):
    """Two null-ID texts with colliding 32-bit hashes. Only the first has ``REPEATED_PHRASE``."""
    suffix = md5(col("id").cast("string"))
    prefixed_df = spark.range(200_000).select(
        concat(lit(REPEATED_PHRASE), suffix).alias("a")
    )
    plain_df = spark.range(200_000).select(suffix.alias("b"))
    colliding_pair = min(
        prefixed_df.join(plain_df, F.hash("a") == F.hash("b")).collect()
    )
    return documents(spark, [(None, text) for text in colliding_pair])


def test_contamination_check_handles_hash_collision_with_null_ids(spark, lookalikes):
    benchmark = spark.createDataFrame(
        [(1, REPEATED_PHRASE)], "item_id BIGINT, text STRING"
    )
    result = find_contamination(lookalikes, benchmark)
    assert collect_sorted_rows(result, "n_words", "n_hit") == [(1, 0), (7, 6)]


def test_repeat_removal_handles_hash_collision_with_null_ids(lookalikes):
    result = remove_repeats(lookalikes, min_bytes=12)
    assert collect_sorted_rows(
        result.select(length("doc.text"), length("kept_text"))
    ) == [(32, 32), (62, 32)]
