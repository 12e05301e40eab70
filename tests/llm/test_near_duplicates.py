import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, replace_random_words, prose
from topicyard.llm.components import connected_components
from topicyard.llm.minmax import MinMaxHash, shingle_sets
from topicyard.llm.near_duplicates import drop_near_duplicates, near_duplicates
from topicyard.llm.queries import near_duplicate_groups
from topicyard.workspace import Scratch


def find_component_min_ids(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(rows: list[tuple], shingle_words: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_words]) for start in starts
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (n_common := len(shingles[a] & shingles[b]))
        and 100 * n_common >= 80 * (len(shingles[a]) + len(shingles[b]) - n_common)
    ]
    min_ids = find_component_min_ids(shingles, edges)
    return sorted((d, len(shingles[d]), min_ids[d], min_ids[d] == d) for d in shingles)


def test_groups_match_brute_force(strained):
    words = prose(1, 400).split()
    boilerplate = prose(2, 80)
    long_text = prose(3, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\n\tWORDS",
        "ÉTÉ x",
        "été x",
        # A chain in which only adjacent texts are similar.
        *(" ".join(words[start : start + 100]) for start in range(0, 300, 10)),
        # One cluster spanning the similarity threshold, and one that shares only boilerplate.
        *(
            replace_random_words(prose(4, 100), seed, 1 + seed % 5)
            for seed in range(150)
        ),
        *(f"{boilerplate} {prose(100 + seed, 9 + seed % 20)}" for seed in range(100)),
        # Jaccard similarities of exactly 8 / 10 and 7 / 9.
        *(prose(5, n) for n in (11, 13)),
        *(prose(6, n) for n in (10, 12)),
        *[prose(7, 30)] * 200,
        long_text,
        replace_random_words(long_text, 1, 500),
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, -20))
    assert collect_sorted_rows(
        near_duplicates(documents(strained, rows), 4)
    ) == brute_force_near_duplicates(rows, 4)


def test_report_matches_brute_force_on_sample_documents(spark, samples):
    sf_dir = samples / "sf0.001"
    rows = collect_sorted_rows(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        near_duplicate_groups(spark, str(sf_dir))
    ) == brute_force_near_duplicates(rows, 4)


def test_keeps_null_ids_and_deduplicates_identical_rows(spark):
    text, other = prose(1, 200), prose(2, 200)
    rows = [
        (1, text),
        (1, text),
        (2, replace_random_words(text, 1, 1)),
        (None, text),
        (3, other),
        (4, None),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows).selectExpr("*", "map(1, 2) AS unordered")
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "kept") == [
        (doc_id, text, "clash")
        for doc_id, text in [(None, text), (1, text), (3, other), (4, None)]
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        near_duplicates(documents(spark, []), threshold=0)


def test_minmax_hash_is_unbiased_with_lower_variance_than_minhash():
    words = prose(1, 5).split()
    shingles = shingle_sets(pa.array([" ".join(words[:4]), " ".join(words[1:])]), 1)
    a, b = MinMaxHash(bands=10_000).signatures(shingles)
    matches = a == b
    assert matches.mean(axis=0) == pytest.approx([0.6, 0.6], abs=0.02)
    assert np.var(matches.mean(axis=1)) < 0.9 * 0.6 * 0.4 / 2


def test_connected_components_on_long_paths_and_star_graphs(spark):
    path = random.Random(1).sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((999, n) for n in range(300, 600)), (1001, 1000)]
    df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high LONG, low LONG"
    )
    min_ids = find_component_min_ids({node for edge in edges for node in edge}, edges)
    with Scratch(spark, "test") as scratch:
        actual = collect_sorted_rows(connected_components(df, scratch))
    assert actual == sorted(
        (node, min_id) for node, min_id in min_ids.items() if node != min_id
    )
