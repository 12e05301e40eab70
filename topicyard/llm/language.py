"""Identify languages by compression.

Each language has a Zstandard raw-content dictionary: a plain text sample that the compressor can
back-reference. The full text is compressed with every dictionary, and the smallest output
determines the language. Compression runs per segment, because a long text would otherwise act as
its own dictionary and only its beginning would matter. Texts and samples are first normalised to
lower-case letters and single spaces, as case, digits and markup say little about language.
"""

from collections.abc import Mapping

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    create_map,
    explode,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from topicyard.llm.batches import Batches, map_batches, split_batches
from topicyard.llm.documents import select_clean_texts, uniform

UNDETERMINED = "und"

_EXCERPT_CHARS = 256
_OVERSAMPLING_FACTOR = 2
_SEGMENT_BYTES = 2048
_COMPRESSION_LEVEL = 5
_MIN_MATCH = 4


def train_dictionaries(
    examples: DataFrame, excerpts: int = 512, max_languages: int = 256
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang`` in ``examples``.

    Rows with a null ``lang`` or no letters are ignored. Each dictionary holds up to ``excerpts``
    distinct 256-character excerpts, hash-sampled across documents. Raises ``ValueError`` if there
    are more than ``max_languages`` languages.
    """
    examples = examples.filter("lang IS NOT NULL").filter(col("text").rlike(r"\p{L}"))
    lang_counts = examples.groupBy("lang").count().take(max_languages + 1)
    if len(lang_counts) > max_languages:
        raise ValueError(f"the examples have more than {max_languages} languages")
    if not lang_counts:
        return {}
    n_docs = create_map(*(lit(value) for row in lang_counts for value in row))[
        col("lang")
    ]
    sampled_docs = select_clean_texts(examples, "lang").filter(
        uniform("doc_id", "text") * n_docs < _OVERSAMPLING_FACTOR * excerpts
    )
    chunks = regexp_extract_all(_normalize_text(), lit(f".{{1,{_EXCERPT_CHARS}}}"), 0)
    lang_window = Window.partitionBy("lang").orderBy(xxhash64("excerpt"), "excerpt")
    excerpts_by_lang = (
        sampled_docs.select("lang", explode(chunks).alias("excerpt"))
        .distinct()
        .withColumn("place", row_number().over(lang_window))
        .filter(col("place") <= excerpts)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("place", "excerpt")))["excerpt"])
    )
    return {
        lang: " ".join(parts).encode() for lang, parts in excerpts_by_lang.collect()
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Detect each row's language from its text alone, without a shuffle. Returns ``doc_id`` and:

    - ``best``: the language with the smallest compressed size, with ties broken alphabetically;
    - ``margin``: the fraction of bytes saved (0 to 1) relative to the runner-up, or to the
      no-dictionary baseline if that is smaller;
    - ``language``: ``best``, or ``und`` if the margin is below ``min_margin``.

    If the text is null or has no letters, or there are no dictionaries, ``best`` and ``language``
    are ``und`` and the margin is 0.
    """
    languages = sorted(dictionaries)
    samples = [dictionaries[language] for language in languages]
    labels = np.array([*languages, UNDETERMINED], object)

    def classify(batches: Batches):
        compressors = [_build_compressor(sample) for sample in (*samples, b"")]
        for batch in split_batches(batches):
            texts = batch["text"].to_pylist()
            sizes = np.array(
                [[_compressed_size(c, text) for text in texts] for c in compressors]
            )
            best = np.full(len(texts), len(languages))
            margin = np.zeros(len(texts))
            if languages:
                has_letters = np.array([bool(text) for text in texts])
                best_size = sizes[:-1].min(axis=0)
                runner_up_size = np.sort(sizes, axis=0)[1]
                best[has_letters] = sizes[:-1].argmin(axis=0)[has_letters]
                margin[has_letters] = 1 - (best_size / runner_up_size)[has_letters]
            yield {"doc_id": batch["doc_id"], "best": labels[best], "margin": margin}

    normalized_text = when(col("text").rlike(r"\p{L}"), _normalize_text()).otherwise("")
    input_df = select_clean_texts(docs).withColumn(
        "text", normalized_text.cast("binary")
    )
    language = when(col("margin") >= min_margin, col("best")).otherwise(UNDETERMINED)
    classified = map_batches(
        input_df, classify, "doc_id BIGINT, best STRING, margin DOUBLE"
    )
    return classified.withColumn("language", language)


def _normalize_text() -> Column:
    """Normalise ``text`` to lower-case words, separated and surrounded by single spaces."""
    padded = concat(lit(" "), lower("text"), lit(" "))
    return regexp_replace(padded, r"[^\p{L}\p{M}]+", " ")


def _compressed_size(compressor: zstandard.ZstdCompressor, text: bytes) -> int:
    starts = range(0, max(len(text), 1), _SEGMENT_BYTES)
    return sum(
        len(compressor.compress(text[start : start + _SEGMENT_BYTES]))
        for start in starts
    )


def _build_compressor(sample: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor with ``sample`` as its dictionary and minimal frame overhead."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        dict_size=len(sample),
        min_match=_MIN_MATCH,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(sample, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
