"""Find benchmark passages in a corpus by winnowing, with built-in functions only.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every run of k words and keeps the least
hash of each window as a fingerprint. The choice depends only on the window's words, so two texts
that share a window share its fingerprint. Fingerprints of both sides are joined, and each hit is
extended word by word in both directions. No shared window is missed, and none rests on a hash.

A to Z are lower-cased, and a word is a run of ASCII letters, digits and non-ASCII characters.
"""

import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode_outer,
    flatten,
    get,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    reverse,
    sequence,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from topicyard.llm.documents import (
    TEXT_KEY,
    join_null_safe,
    merge_spans,
    text_key_columns,
)
from topicyard.llm.screening import prefilter_by_hash
from topicyard.workspace import materialize

_WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"


@dataclass(frozen=True)
class _WinnowingTier:
    """The winnowing that finds windows of ``shortest`` to ``longest`` words."""

    shortest: int
    longest: int

    @property
    def gram(self) -> int:
        return min(self.shortest, max(4, self.shortest - 5))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_hit_percent: int = 5
) -> DataFrame:
    """Mark the words of ``docs`` that lie in a window of a ``benchmark`` item.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window`` consecutive words of an item,
    or a whole item that has fewer. Returns for each row the ``TEXT_KEY`` columns and:

    - ``n_words``, and ``n_hit``, the words inside any occurrence of a window;
    - ``spans``: the maximal runs of those, as ranges [``start``, ``end``) of word positions;
    - ``item_ids``: the distinct items with a window in the text, sorted;
    - ``contaminated``: whether some words are hit, and at least ``min_hit_percent`` of all.

    A null text has no words, on either side. An item with a null id hits words but is not listed.
    Repeated items count once. Each row of ``docs`` is judged by its text, whatever its id.
    """
    if window < 1:
        raise ValueError("window must be positive")
    docs = docs.select(*text_key_columns(), "text")
    items = benchmark.select("item_id", _extract_words().alias("words"))
    items = materialize(items.withColumn("needed", least(F.size("words"), lit(window))))
    lengths = {row.needed for row in items.select("needed").distinct().collect()}
    worded = docs.select(*TEXT_KEY, _extract_words().alias("words"))
    hits = reduce(
        DataFrame.union,
        [
            _find_matching_spans(worded, items, tier)
            for tier in _build_tiers(lengths, window)
        ],
    )

    by_doc = (
        merge_spans(hits, TEXT_KEY, collect_set("item_id").alias("item_ids"))
        .groupBy(*TEXT_KEY)
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
            sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )
    n_words = zeroifnull(regexp_count("text", lit(_WORD_PATTERN))).cast("bigint")
    n_hit = zeroifnull("n_hit")
    contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))
    sizes = docs.select(*TEXT_KEY, n_words.alias("n_words"))
    return join_null_safe(sizes, by_doc, TEXT_KEY, "left").withColumns(
        {
            "n_hit": n_hit,
            "spans": coalesce("spans", F.array()),
            "item_ids": coalesce("item_ids", F.array()),
            "contaminated": contaminated,
        }
    )


def _extract_words() -> Column:
    text = coalesce("text", lit(""))
    lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowered, lit(_WORD_PATTERN), 0)


def _build_tiers(lengths: set[int], window: int) -> list[_WinnowingTier]:
    """Group window lengths within a factor of two, so that one short item does not shorten the
    grams, and multiply the false hits, of all the others.
    """
    tiers = []
    for length in sorted(lengths - {0} or {window}, reverse=True):
        longest = (
            tiers.pop().longest if tiers and 2 * length >= tiers[-1].longest else length
        )
        tiers.append(_WinnowingTier(length, longest))
    return tiers


def _find_matching_spans(
    docs: DataFrame, items: DataFrame, tier: _WinnowingTier
) -> DataFrame:
    """Ranges of words that a document shares with an item of the tier, a window or more long."""
    own = items.filter(col("needed").between(tier.shortest, tier.longest))
    wanted = materialize(_compute_fingerprints(own, tier).drop("position").distinct())
    wanted = wanted.withColumnsRenamed({"before": "item_before", "after": "item_after"})
    left = _common_prefix_length("before", "item_before")
    right = _common_prefix_length("after", "item_after")
    return (
        prefilter_by_hash(_compute_fingerprints(docs, tier), wanted, col("fingerprint"))
        .join(wanted, "fingerprint")
        .withColumns({"start": col("position") - left, "end": col("position") + right})
        .filter(col("end") - col("start") >= col("needed"))
        .select(*TEXT_KEY, "item_id", "start", "end")
    )


def _compute_fingerprints(rows: DataFrame, tier: _WinnowingTier) -> DataFrame:
    """Winnow ``words`` into rows of ``fingerprint`` and ``position``.

    Each comes with as many words as its windows can reach: those ``before`` it, nearest first, and
    those from it onwards (``after``). Hits can then be extended without shuffling whole texts.
    """
    grams_per_window = tier.shortest - tier.gram + 1

    def least_gram(start: Column) -> Column:
        grams = F.slice("grams", start, grams_per_window)
        return (start - 2 + array_position(grams, array_min(grams))).cast("int")

    def gram_hash(start: Column) -> Column:
        return xxhash64(F.slice("hashes", start, tier.gram))

    # Each array is a column of its own, so that it is computed once and not for every element.
    chosen = array_distinct(
        transform(_window_starts("grams", grams_per_window), least_gram)
    )
    position = col("position")
    n_before = least(position, lit(tier.longest - tier.gram))
    return (
        rows.withColumn("hashes", transform("words", lambda word: xxhash64(word)))
        .withColumn("grams", transform(_window_starts("hashes", tier.gram), gram_hash))
        .withColumn("chosen", chosen)
        # A plain explode would add a filter, into which all of the above would be inlined.
        .withColumn("position", explode_outer("chosen"))
        .filter(position.isNotNull())
        .select(
            *rows.drop("words").columns,
            position,
            get("grams", position).alias("fingerprint"),
            reverse(F.slice("words", position - n_before + 1, n_before)).alias(
                "before"
            ),
            F.slice("words", position + 1, tier.longest).alias("after"),
        )
    )


def _window_starts(array: str, size: int) -> Column:
    """Where a run of ``size`` elements can start, counted from 1."""
    last = F.size(array) - (size - 1)
    return when(last > 0, sequence(lit(1), last))


def _common_prefix_length(a: str, b: str) -> Column:
    """How many leading words two arrays have in common."""
    same = zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    return (array_position(array_append(same, False), False) - 1).cast("int")
