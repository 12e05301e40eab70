import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from tests.compare import collect_sorted_rows
from topicyard.llm.screening import join_wide_lookup, join_sparse, prefilter_by_hash


@pytest.mark.parametrize(
    "how, expected",
    [
        ("inner", [(None, "a", "n"), (2, "c", "x"), (2, "c", "y")]),
        ("left_semi", [(None, "a"), (2, "c")]),
        ("left_anti", [(1, "b"), (1, "b")]),
        (
            "left",
            [
                (None, "a", "n"),
                (1, "b", None),
                (1, "b", None),
                (2, "c", "x"),
                (2, "c", "y"),
            ],
        ),
    ],
)
def test_sparse_join_returns_same_rows_with_and_without_broadcast(
    spark, strained, how, expected
):
    conflicting_columns = {
        name: lit("clash") for name in ("cell", "bits", "right_doc_id")
    }
    for session in (spark, strained):
        doc_rows = [(None, "a"), (1, "b"), (1, "b"), (2, "c")]
        docs_df = session.createDataFrame(
            doc_rows, "doc_id INT, text STRING"
        ).withColumns(conflicting_columns)
        lookup_rows = [(None, "n"), (2, "x"), (2, "y"), (9, "z")]
        lookup_df = session.createDataFrame(lookup_rows, "doc_id BIGINT, note STRING")
        joined_df = join_sparse(docs_df, lookup_df, ["doc_id"], how)
        assert joined_df.columns[:5] == docs_df.columns
        assert collect_sorted_rows(joined_df.drop(*conflicting_columns)) == expected


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    n_keys = 3_000_000
    filtered_df = prefilter_by_hash(
        spark.range(2 * n_keys), spark.range(n_keys), xxhash64("id")
    )
    counts = dict(filtered_df.groupBy(col("id") < n_keys).count().collect())
    assert counts[True] == n_keys
    assert counts[False] < n_keys / 200


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("size", [0, 900])
def test_wide_lookup_join_matches_standard_join(spark, how, size):
    key_expr = "int(CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN nullif(id % 5, 0) ELSE id END) AS key"
    left_df = spark.range(size).selectExpr(key_expr, "id DIV 6 AS asker")
    lookup_df = spark.range(200).selectExpr(
        "nullif(id % 150, 1) AS key", "string(id) AS page"
    )
    joined_df = join_wide_lookup(left_df, lookup_df, "key", "asker", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(lookup_df, "key", how)
    )


def test_wide_lookup_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    left_df = session.range(40_000).selectExpr("id DIV 40000 AS key", "id AS asker")
    lookup_df = session.range(10).selectExpr("id AS key", "'page' AS page")
    joined_df = join_wide_lookup(left_df, lookup_df, "key", "asker")
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 10_000
