import hashlib
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, replace_random_words, prose
from topicyard.llm.queries import repeated_passages
from topicyard.llm.repeats import remove_repeats, repeat_groups, repeated_words
from topicyard.llm.suffix_array import common_prefix_length, left_diverse_intervals


def brute_force_remove_repeats(
    texts: list[str | None], window: int
) -> list[tuple[list, bytes]]:
    """Return each text's removed spans and remaining bytes by counting every byte window."""
    encoded_docs = [(text or "").encode() for text in texts]
    window_counts = Counter(
        doc[n : n + window]
        for doc in encoded_docs
        for n in range(len(doc) - window + 1)
    )
    results = []
    for doc in encoded_docs:
        repeat_mask = bytearray(len(doc))
        for n in range(len(doc) - window + 1):
            if window_counts[doc[n : n + window]] > 1:
                repeat_mask[n : n + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", repeat_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_repeated in zip(doc, repeat_mask)
                    if not is_repeated
                ),
            )
        )
    return results


def brute_force_repeated_words(
    texts: list[str | None], window: int
) -> list[list[tuple[int, int]]]:
    """Return each text's repeated word spans by counting every word window."""
    tokenized_docs = [tuple((text or "").encode().split()) for text in texts]
    window_counts = Counter(
        doc[n : n + window]
        for doc in tokenized_docs
        for n in range(len(doc) - window + 1)
    )
    results = []
    for doc in tokenized_docs:
        repeat_mask = bytearray(len(doc))
        for n in range(len(doc) - window + 1):
            if window_counts[doc[n : n + window]] > 1:
                repeat_mask[n : n + window] = b"\1" * window
        results.append([match.span() for match in re.finditer(b"\1+", repeat_mask)])
    return results


def make_edge_case_texts(window: int) -> list[str | None]:
    passage = prose(1, window // 2)
    base_text = prose(2, window)
    window_sized_text = prose(3, window, "abc")[:window]
    return [
        *EDGE_CASE_TEXTS,
        *(
            f"{prose(10 + n, 3 * n)} {passage} {prose(50 + n, 40 - n)}"
            for n in range(25)
        ),
        *(replace_random_words(base_text, n, 2) for n in range(25)),
        *(f"{n}{window_sized_text}{n}" for n in range(2)),
        *(f"{n}{window_sized_text[::-1][1:]}{n}" for n in range(2)),
        *(
            f"{boundary_char}{prose(4, window)}{boundary_char}"
            for boundary_char in "éèũ"
        ),
        *(prose(n, 300, "ab").replace(" ", "") for n in range(3)),
        f"{prose(5, window)}|{prose(6, 9)}|{prose(5, window)}",
        "z" * window,
        "y" * (window + 1),
        "be " * window + prose(7, 30) + " to" * window,
        # Concatenated, the next two texts would match the third, but matches never span documents.
        prose(8, window, "abc")[: window - 3],
        prose(8, window, "abc")[window - 3 : window + 3],
        prose(8, window, "abc"),
        prose(9, 30_000) + passage,
    ]


@given(st.text("abc", max_size=40), st.integers(1, 4))
def test_left_diverse_intervals_match_maximal_repeats(text, min_length):
    data = text.encode()
    suffix_array = sorted(range(len(data)), key=lambda n: data[n:])
    lcp = [
        common_prefix_length(data[a:], data[b:])
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    preceding_bytes = [data[n - 1] if n else -1 for n in suffix_array]
    actual = [
        (n, sorted(suffix_array[a:b]))
        for n, a, b in left_diverse_intervals(lcp, preceding_bytes, min_length)
    ]

    occurrences = defaultdict(list)
    for start in range(len(data)):
        for end in range(start + min_length, len(data) + 1):
            occurrences[data[start:end]].append(start)
    padded = b"^" + data + b"$"
    assert sorted(actual) == sorted(
        (len(substring), starts)
        for substring, starts in occurrences.items()
        if len({padded[n] for n in starts}) > 1
        and len({padded[n + len(substring) + 1] for n in starts}) > 1
    )


@pytest.mark.parametrize("window, max_bucket", [(400, 1024), (100, 4), (9, 1024)])
def test_remove_repeats_matches_brute_force(strained, window, max_bucket):
    texts = make_edge_case_texts(window)
    result_df = remove_repeats(
        documents(strained, list(enumerate(texts))), window, max_bucket
    )
    rows = sorted(result_df.collect(), key=lambda row: row.doc.doc_id)
    assert [(row.spans, row.kept_bytes) for row in rows] == brute_force_remove_repeats(
        texts, window
    )
    for row, text in zip(rows, texts):
        boundaries = [0, *(offset for span in row.spans for offset in span), None]
        segments = [
            (text or "").encode()[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        assert row.kept_text == (
            text and "".join(segment.decode(errors="ignore") for segment in segments)
        )
        assert (row.doc.text, row.doc.spans) == (text, "clash")


@pytest.mark.parametrize("window, max_bucket", [(51, 4), (2, 1024)])
def test_repeated_words_matches_brute_force(strained, window, max_bucket):
    texts = make_edge_case_texts(120)
    result_df = repeated_words(
        documents(strained, list(enumerate(texts))), window, max_bucket
    )
    assert collect_sorted_rows(result_df, "doc_id", "spans") == [
        (doc_id, spans)
        for doc_id, spans in enumerate(brute_force_repeated_words(texts, window))
        if spans
    ]


def test_repeated_words_handles_empty_input_and_rejects_short_window(spark):
    assert repeated_words(documents(spark, []), 51).count() == 0
    with pytest.raises(ValueError, match="min_words"):
        repeated_words(documents(spark, []), 1)


def test_rows_with_duplicate_or_null_ids_are_separate_documents(spark):
    a, b, c = (prose(seed, 30) for seed in range(3))
    rows = [(1, a), (1, a), (2, b), (2, c), (None, f"{b}!"), (None, None)]
    result_df = remove_repeats(documents(spark, rows), 50)
    assert collect_sorted_rows(result_df, "doc.doc_id", "kept_text") == [
        *[(None, None), (None, "!")],
        *[(1, ""), (1, ""), (2, ""), (2, c)],
    ]


def test_long_repeat_forms_one_group_with_all_occurrences(spark):
    passage = prose(1, 300)
    rows = [(n, f"{'-' * n}{n}{passage}{n}") for n in range(4)] + [
        (9, f"{passage}+{passage}")
    ]
    size = len(passage.encode())
    groups_df = repeat_groups(documents(spark, rows), 60)
    assert groups_df.select("repeat_id").distinct().count() == 1
    occurrences = [(0, 1), (1, 2), (2, 3), (3, 4), (9, 0), (9, size + 1)]
    assert collect_sorted_rows(
        groups_df, "doc_id", "start", "length", "n_occurrences"
    ) == [(*occurrence, size, 6) for occurrence in occurrences]


def test_repeat_is_not_split_by_more_frequent_nested_repeat(spark):
    inner = prose(1, 400)
    outer = f"{prose(2, 30)}<{inner}>{prose(3, 30)}[{inner}"
    rows = [
        (None, f"1{outer}1"),
        (2, f"22{outer}2"),
        (3, f"({inner})"),
        (3, f"({inner})"),
    ]
    groups_df = (
        repeat_groups(documents(spark, rows), 40).drop("doc_id", "start").distinct()
    )
    size = len(inner.encode())
    assert collect_sorted_rows(groups_df, "length", "n_occurrences") == [
        (size, 6),
        (size + 2, 2),
        (len(outer.encode()), 2),
    ]


def test_groups_are_maximal_and_cover_every_repeated_window(spark):
    window = 40
    texts = make_edge_case_texts(window)[:-1]
    encoded_docs = [(text or "").encode() for text in texts]
    groups = defaultdict(list)
    for row in repeat_groups(
        documents(spark, list(enumerate(texts))), window, 8
    ).collect():
        groups[row.repeat_id, row.length, row.n_occurrences].append(
            (row.doc_id, row.start)
        )

    substrings, covered_windows = set(), set()
    for (_, length, n_occurrences), occurrences in groups.items():
        doc_id, start = occurrences[0]
        substring = encoded_docs[doc_id][start : start + length]
        pattern = re.compile(b"(?=%s)" % re.escape(substring))
        expected = [
            (n, match.start())
            for n, doc in enumerate(encoded_docs)
            for match in pattern.finditer(doc)
        ]
        assert (sorted(occurrences), n_occurrences) == (expected, len(expected))
        preceding_bytes = {
            encoded_docs[n][max(offset - 1, 0) : offset] for n, offset in occurrences
        }
        following_bytes = {
            encoded_docs[n][offset + length : offset + length + 1]
            for n, offset in occurrences
        }
        assert all(
            len(context) > 1 or b"" in context
            for context in (preceding_bytes, following_bytes)
        )
        substrings.add(substring)
        covered_windows |= {
            (substring[n : n + window], n_occurrences)
            for n in range(length - window + 1)
        }
    assert len(substrings) == len(groups)
    window_counts = Counter(
        doc[n : n + window]
        for doc in encoded_docs
        for n in range(len(doc) - window + 1)
    )
    assert {
        (substring, count) for substring, count in window_counts.items() if count > 1
    } <= covered_windows


def test_byte_repeats_handle_empty_input_and_reject_short_window(spark):
    assert remove_repeats(documents(spark, []), 400).count() == 0
    assert repeat_groups(documents(spark, []), 400).count() == 0
    with pytest.raises(ValueError):
        remove_repeats(documents(spark, []), 7)


def test_report_matches_brute_force_on_sample_documents(spark, samples):
    data_dir = samples / "sf0.001"
    doc_ids, texts = zip(
        *collect_sorted_rows(
            spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    sizes = [len(text.encode()) for text in texts]
    assert collect_sorted_rows(repeated_passages(spark, str(data_dir))) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(byte_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
            kept_bytes.decode(errors="ignore"),
            sum(end - start for start, end in word_spans),
        )
        for doc_id, size, (byte_spans, kept_bytes), word_spans in zip(
            doc_ids,
            sizes,
            brute_force_remove_repeats(texts, 400),
            brute_force_repeated_words(texts, 51),
        )
    ]


def test_report_includes_deduplicated_text(spark, tmp_path):
    # Synthetic data: shared passages of exactly 400 and 399 bytes, plus one unique text.
    long_passage = prose(1, 200, "abc")[:400]
    short_passage = prose(2, 200, "abc")[:399]
    unique_text = prose(3, 200, "abc")
    texts = [
        f"<{long_passage}>",
        f"({long_passage})",
        f"<{short_passage}>",
        f"({short_passage})",
        unique_text,
        None,
    ]
    docs_df = documents(spark, list(enumerate(texts))).select("doc_id", "text")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    report_df = repeated_passages(spark, str(tmp_path))
    assert collect_sorted_rows(
        report_df, "doc_id", "n_bytes", "n_removed", "kept_text"
    ) == [
        (0, 402, 400, "<>"),
        (1, 402, 400, "()"),
        (2, 401, 0, texts[2]),
        (3, 401, 0, texts[3]),
        (4, len(unique_text), 0, unique_text),
        (5, 0, 0, None),
    ]


def test_report_counts_repeats_over_fifty_words_below_removal_threshold(
    strained, tmp_path
):
    # Synthetic data: shared passages of 51 and 50 words, plus one of 51 single-letter words.
    long_passage = prose(1, 51, "abc")
    short_passage = prose(2, 50, "abc")
    unique_text = prose(3, 60, "abc")
    initials = " ".join(word[0] for word in long_passage.split())
    rows = [
        (1, f"one {long_passage} two", 51),
        (2, f"three {long_passage} four".replace(" ", "\n"), 51),
        (3, f"one {short_passage} two", 0),
        (4, f"three {short_passage} four", 0),
        (None, initials, 51),
        (5, initials, 51),
        (5, initials, 51),
        (5, unique_text, 0),
        (6, None, 0),
    ]
    docs_df = documents(strained, [row[:2] for row in rows]).select("doc_id", "text")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    report_df = repeated_passages(strained, str(tmp_path))
    actual = collect_sorted_rows(
        report_df, "doc_id", "kept_text", "n_repeated_words", "n_removed"
    )
    assert Counter(actual) == Counter((*row, 0) for row in rows)
