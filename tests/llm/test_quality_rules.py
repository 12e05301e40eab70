import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, labels, prose
from topicyard.llm.quality_rules import (
    RiskPolicy,
    binomial_cdf,
    calibrate,
    choose_cutoff,
    evaluate_quality,
    measure,
)
from topicyard.llm.queries import quality_verdicts

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_base_rules(doc_id: int, text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
    )
    return doc_id, *counts, len(words) < 20 or 100 * n_repeated > 30 * len(words)


def test_counts_match_brute_force(spark):
    phrase = prose(1, 9)
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * n for n in (7, 8, 8, 9, 30)),
        *(f"{phrase} {prose(2, n)} {phrase}" for n in (41, 42)),
        *(prose(3, n) for n in (19, 20, 200_000)),
        *(prose(seed, 60, "a\n\r <") for seed in range(40)),
        "x\n\nx\n \n \nx\r\nx\n\x1c\n\x1c",
    ]
    rows = [(n, text, "en") for n, text in enumerate(texts)]
    metrics_df = measure(documents(spark, rows, "lang STRING"))
    assert collect_sorted_rows(metrics_df, *BASE_COLUMNS) == [
        brute_force_base_rules(n, text) for n, text in enumerate(texts)
    ]


def test_report_matches_brute_force_on_sample_documents(spark, samples):
    sf_dir = samples / "sf0.001"
    docs = collect_sorted_rows(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id", "text"
    )
    assert collect_sorted_rows(quality_verdicts(spark, str(sf_dir)), *BASE_COLUMNS) == [
        brute_force_base_rules(*d) for d in docs
    ]


@pytest.mark.parametrize(
    "trials, rate", [(0, 0.1), (1, 0.5), (59, 0.05), (900, 0.0125)]
)
def test_binomial_cdf_matches_exact_values(trials, rate):
    pmf = [
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(trials + 1)
    ]
    assert binomial_cdf(np.arange(trials + 1), trials, rate) == pytest.approx(
        np.cumsum(pmf)
    )


def test_binomial_cdf_handles_large_holdout():
    cdf = binomial_cdf(np.array([0, 10**8, 10**10]), 10**10, 0.01)
    assert cdf == pytest.approx([0, 0.5, 1], abs=1e-3)


def test_false_rejection_bound_holds_across_holdouts():
    # Good documents are uniform, with enough bad ones that only the risk bound limits the cutoff.
    rng = np.random.default_rng(1)
    bad_counts = np.full(1000, 100)
    holdouts = rng.multinomial(500, np.full(1000, 0.001), size=1000)
    cutoffs = np.array(
        [
            choose_cutoff(good_counts, bad_counts, 0.1, 0.05)["cutoff"]
            for good_counts in holdouts
        ]
    )
    false_rejection_rates = (999 - cutoffs) / 1000
    assert np.mean(false_rejection_rates > 0.1) <= 0.05 < false_rejection_rates.mean()


def test_calibrates_cutoffs_per_stratum_and_skips_small_strata(strained):
    def make_text(seed, symbols):
        return prose(seed, 40).replace(" ", f"{symbols} ")

    groups = [
        ("prose", "", 1, 150, True),
        ("prose", "#", 0, 20, False),
        (None, "#", 1, 150, True),
        (None, "######", 0, 20, False),
        ("thin", "", 1, 20, True),
        ("thin", "######", 0, 20, True),
    ]
    cases = [group for group in groups for _ in range(group[3])]
    rows = [
        (n, make_text(n, symbols), lang) for n, (lang, symbols, *_) in enumerate(cases)
    ]
    docs = documents(strained, rows, "lang STRING")
    labels_df = labels(strained, [(n, case[2]) for n, case in enumerate(cases)])
    policy = RiskPolicy(max_false_rejection=0.2)
    verdicts = collect_sorted_rows(
        evaluate_quality(docs, labels_df, policy), "doc_id", "kept"
    )
    assert verdicts == [(n, case[4]) for n, case in enumerate(cases)]

    # Duplicate rows and labels must not inflate the sample size of a small stratum.
    duplicated_docs = documents(strained, rows * 10, "lang STRING")
    cutoffs = calibrate(
        measure(duplicated_docs, policy), labels_df.union(labels_df), policy
    )
    assert collect_sorted_rows(
        cutoffs, "stratum", "rule", "n_good", "n_good_rejected"
    ) == [
        (None, "symbols", 150, 0),
        ("prose", "symbols", 150, 0),
    ]


def test_handles_empty_labels_or_documents(spark):
    rows = [(None, prose(1, 30), None), (1, None, "en")]
    verdicts = evaluate_quality(
        documents(spark, rows, "lang STRING"), labels(spark, [])
    )
    assert collect_sorted_rows(verdicts, "doc_id", "kept") == [(None, True), (1, False)]
    assert evaluate_quality(
        documents(spark, [], "lang STRING"), labels(spark, [(1, 1)])
    ).isEmpty()
