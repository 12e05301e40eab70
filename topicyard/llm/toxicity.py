"""Score toxicity with a k-nearest-neighbours (k-NN) classifier, using the neighbours as evidence.

A text's terms are its lower-case words and their stems. Abuse is usually a few words in a long
text, so using every term would match examples by subject. Feature selection therefore keeps the
terms that predict the label (Yang and Pedersen, 1997). Weights are TF-IDF, with document
frequencies from the whole corpus, and the cosine similarity search is exact (:mod:`.block_max`).
Votes are weighted by distance and calibrated into probabilities by Platt scaling, fitted on the
examples' leave-one-out votes (Platt, 1999). Weakly predictive terms can retrieve clean neighbours
that outvote the rest, so the same leave-one-out votes also tune the odds ratio threshold below
which a term gets zero weight.
"""

from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    concat,
    count_if,
    exp,
    explode,
    lit,
    log,
    min_by,
    pmod,
    rint,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from topicyard.llm.additive import sigmoid
from topicyard.llm.batches import (
    Batches,
    Tokens,
    flatten_to_bytes,
    map_batches,
    map_text_batches,
    sizes_to_offsets,
    run_starts,
)
from topicyard.llm.block_max import BlockMaxIndex
from topicyard.llm.documents import (
    TEXT_KEY,
    binary_labels,
    sample_labels,
    text_key_columns,
    select_clean_texts,
)
from topicyard.workspace import materialize

_STEM_CHARS = 4
# Weight of a prior vote for "clean", which limits the influence of a few distant neighbours.
_PRIOR_WEIGHT = 0.1
# Keeps the vote of an example at distance 0 finite.
_MIN_DISTANCE = 0.1
# Multiples of the minimum odds ratio to try as the term selection threshold.
_THRESHOLD_FACTORS = (1, 4, 16)
# Translation table that maps non-alphanumeric ASCII characters to spaces.
_SEPARATORS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
# Neighbours sort by descending similarity, with ties in the same order as within any index.
_NEIGHBOURS_TYPE = (
    "ARRAY<STRUCT<minus_cosine DOUBLE, term INT, minus_weight DOUBLE, "
    "doc_id BIGINT, text_hash BIGINT, label INT>>"
)


@dataclass(frozen=True)
class NeighbourSettings:
    """k-NN settings. The index is always built and searched one shard at a time."""

    neighbours: int = 15
    max_examples: int = 100_000  # Labelled ids, sampled by hash after deduplication.
    max_postings: int = 5_000_000  # (example, term) pairs in an average shard.
    min_significance: float = (
        15.0  # A term's G statistic; 15 is a p-value of about 0.0001.
    )
    min_odds_ratio: float = 10.0


@dataclass(frozen=True)
class ToxicityModel:
    """Sharded labelled examples and the Platt scaling parameters that calibrate their votes."""

    vocabulary: list[str]
    idf: np.ndarray
    shards: list[DataFrame]
    neighbours: int
    slope: float = 0.0
    intercept: float = 0.0

    def search(self, vectors: DataFrame, k: int) -> DataFrame:
        """Add ``nearest`` (top ``k`` examples across shards) and ``counted`` (weighted terms)."""
        results = vectors.withColumn("nearest", array().cast(_NEIGHBOURS_TYPE))
        results = self._search_shard(results, self.shards[0], k)
        for shard in self.shards[1:]:
            results = self._search_shard(materialize(results.drop("counted")), shard, k)
        return results

    def votes_of_others(self, examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Return the leave-one-out vote and the label for each example."""
        other_neighbours = F.filter(
            "nearest",
            lambda e: (e["doc_id"] != col("doc_id"))
            | (e["text_hash"] != col("text_hash")),
        )
        vote = _compute_weighted_vote(
            F.slice(other_neighbours, 1, self.neighbours)
        ).alias("vote")
        votes = self.search(examples, self.neighbours + 1).select(
            *TEXT_KEY, "label", vote
        )
        votes = votes.toArrow().sort_by([(name, "ascending") for name in TEXT_KEY])
        return votes["vote"].to_numpy(), votes["label"].to_numpy()

    def _search_shard(self, queries: DataFrame, shard: DataFrame, k: int) -> DataFrame:
        """Merge the top ``k`` examples from one shard into the running ``nearest`` results."""
        idf = self.idf
        vocabulary = pa.array(self.vocabulary, pa.string())
        index, fields = _index_examples(shard.toArrow(), idf)

        def search(batches: Batches):
            empty_result = np.empty(0, np.int64), np.empty(0)
            for batch in filter(len, batches):
                offsets, terms, weights = _compute_tfidf_vectors(batch, idf)
                matches = [
                    (
                        index.nearest(terms[a:b], weights[a:b], k)
                        if a < b
                        else empty_result
                    )
                    for a, b in pairwise(offsets)
                ]
                example_indices, cosines = (
                    np.concatenate(part) for part in zip(*matches)
                )
                neighbours = pa.StructArray.from_arrays(
                    [-cosines, *(field[example_indices] for field in fields.values())],
                    ["minus_cosine", *fields],
                )
                yield dict(zip(batch.column_names, batch.columns)) | {
                    "counted": pa.ListArray.from_arrays(
                        offsets, vocabulary.take(terms)
                    ),
                    "found": _to_list_array(
                        [len(nearest) for nearest, _ in matches], neighbours
                    ),
                }

        input_schema = ", ".join(
            f"{name} {sql_type}" for name, sql_type in queries.dtypes
        )
        results = map_batches(
            queries,
            search,
            f"{input_schema}, counted ARRAY<STRING>, found {_NEIGHBOURS_TYPE}",
        )
        top_k = F.slice(sort_array(concat("nearest", "found")), 1, k)
        return results.withColumn("nearest", top_k).drop("found")


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: NeighbourSettings = NeighbourSettings(),
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``label``; 1 is toxic) and score each row of ``docs``.

    Returns ``doc_id``, ``score``, the contributing ``terms``, and ``evidence``: the ``doc_id``,
    ``label`` and ``cosine`` of the nearest examples, most similar first with deterministic ties.
    A score depends only on the text, so duplicate rows and null ids are scored normally. A text
    with none of the selected terms, such as a null or empty one, has no evidence and gets the score
    of an all-clean vote. If there are no usable labels, every score is 0.5. Examples with the same
    text and label are deduplicated, keeping the smallest id.
    """
    sample = broadcast(materialize(sample_examples(docs, labels, settings)))
    odds_ratios = select_terms(docs, sample, settings)
    vectors = materialize(count_terms(docs, list(odds_ratios)))
    return apply_toxicity_model(
        vectors, fit_toxicity_model(vectors, sample, odds_ratios, settings)
    )


def sample_examples(
    docs: DataFrame, labels: DataFrame, settings: NeighbourSettings
) -> DataFrame:
    """Sample distinct (text, ``label``) pairs, each with a ``TEXT_KEY`` and its ``rows`` count."""
    key_counts = (
        select_clean_texts(docs)
        .select(*text_key_columns())
        .groupBy(*TEXT_KEY)
        .agg(F.count("*").alias("rows"))
    )
    deduplicated = materialize(
        key_counts.join(binary_labels(labels), "doc_id")
        .groupBy("text_hash", "label")
        .agg(F.min("doc_id").alias("doc_id"), min_by("rows", "doc_id").alias("rows"))
        .coalesce(docs.sparkSession.sparkContext.defaultParallelism)
    )
    sampled_ids = sample_labels(deduplicated, settings.max_examples).select("doc_id")
    return deduplicated.join(broadcast(sampled_ids), "doc_id", "left_semi")


def select_terms(
    docs: DataFrame, sample: DataFrame, settings: NeighbourSettings
) -> dict[str, float]:
    """Return the terms strongly associated with toxic examples, mapped to their odds ratios.

    ``sample`` comes from :func:`sample_examples`, so duplicate texts are counted once.
    """
    n, n_toxic = sample.agg(F.count("*"), count_if(col("label") == 1)).first()
    if not 0 < n_toxic < n:
        return {}
    examples = _keyed_texts(docs).join(sample, list(TEXT_KEY))
    counts = (
        map_text_batches(
            examples,
            _count_document_frequencies,
            "term STRING, toxic DOUBLE, clean DOUBLE",
        )
        .groupBy("term")
        .agg(*(rint(F.sum(name)).alias(name) for name in ("toxic", "clean")))
    )
    a, b = col("toxic"), col("clean")
    c, d = n_toxic - a, n - n_toxic - b
    marginals = _x_log_x(a + b, c + d, lit(n_toxic), lit(n - n_toxic))
    g_statistic = 2 * (_x_log_x(a, b, c, d, lit(n)) - marginals)
    odds_ratio = (a + 0.5) * (d + 0.5) / ((b + 0.5) * (c + 0.5))
    selected_terms = counts.filter(
        (g_statistic >= settings.min_significance)
        & (odds_ratio >= settings.min_odds_ratio)
    )
    ranked_terms = selected_terms.orderBy(-g_statistic, "term").select(
        "term", odds_ratio
    )
    return dict(ranked_terms.collect())


def count_terms(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Return ``TEXT_KEY``, ``terms`` as ascending ``vocabulary`` indices, and their ``counts``."""
    schema = "doc_id BIGINT, text_hash BIGINT, terms ARRAY<INT>, counts ARRAY<INT>"
    count_batch = partial(_count_terms, vocabulary=pa.array(vocabulary, pa.string()))
    return map_text_batches(_keyed_texts(docs), count_batch, schema)


def fit_toxicity_model(
    vectors: DataFrame,
    sample: DataFrame,
    odds_ratios: dict[str, float],
    settings: NeighbourSettings,
) -> ToxicityModel:
    """Compute IDF over all ``vectors``, index those in ``sample`` and calibrate their votes."""
    vocabulary = list(odds_ratios)
    ratios = np.array(list(odds_ratios.values()))
    doc_frequencies = np.zeros(len(vocabulary))
    for term, n_docs in (
        vectors.select(explode("terms")).groupBy("col").count().collect()
    ):
        doc_frequencies[term] = n_docs
    idf = 1 + np.log((1 + vectors.count()) / (1 + doc_frequencies))

    examples = vectors.join(sample.drop("rows"), list(TEXT_KEY)).distinct()
    n_partitions = vectors.sparkSession.sparkContext.defaultParallelism
    examples = materialize(examples.repartition(n_partitions))
    n_postings = examples.agg(F.sum(size("terms"))).first()[0] or 1
    n_shards = -(-n_postings // settings.max_postings)
    indexed = examples.filter("size(terms) > 0")
    shards = [
        indexed.filter(pmod("text_hash", lit(n_shards)) == n) for n in range(n_shards)
    ]

    models, errors = [], []
    for threshold in settings.min_odds_ratio * np.array(_THRESHOLD_FACTORS):
        model = ToxicityModel(
            vocabulary, idf * (ratios >= threshold), shards, settings.neighbours
        )
        votes, labels = model.votes_of_others(examples)
        slope, intercept = _fit_platt_scaling(votes, labels)
        models.append(replace(model, slope=slope, intercept=intercept))
        errors.append(np.sum((sigmoid(slope * votes + intercept) - labels) ** 2))
    return models[np.argmin(errors)]


def apply_toxicity_model(vectors: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the result of :func:`count_terms` for the model's vocabulary, without a shuffle."""

    def to_evidence(example: Column) -> Column:
        fields = (example[name].alias(name) for name in ("doc_id", "label"))
        return struct(*fields, (-example["minus_cosine"]).alias("cosine"))

    log_odds = model.slope * _compute_weighted_vote(col("nearest")) + model.intercept
    return model.search(vectors, model.neighbours).select(
        "doc_id",
        (1 / (1 + exp(-log_odds))).alias("score"),
        col("counted").alias("terms"),
        transform("nearest", to_evidence).alias("evidence"),
    )


def _keyed_texts(docs: DataFrame) -> DataFrame:
    return select_clean_texts(docs).select(*text_key_columns(), "text")


def _compute_weighted_vote(neighbours: Column) -> Column:
    """Return the toxic fraction of the votes, giving more weight to more similar neighbours."""

    def weight(example: Column) -> Column:
        cosine_squared = example["minus_cosine"] * example["minus_cosine"]
        return cosine_squared / (1 - cosine_squared + _MIN_DISTANCE)

    toxic_weight = aggregate(
        neighbours, lit(0.0), lambda acc, e: acc + weight(e) * e["label"]
    )
    return toxic_weight / aggregate(
        neighbours, lit(_PRIOR_WEIGHT), lambda acc, e: acc + weight(e)
    )


def _x_log_x(*counts: Column) -> Column:
    return sum(when(count > 0, count * log(count)).otherwise(0.0) for count in counts)


def _to_list_array(sizes, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(sizes_to_offsets(np.asarray(sizes)), values)


def _extract_terms(strings: pa.Array) -> Tokens:
    """Extract two terms per word: the normalized word and its stem (a prefix followed by ``*``)."""
    data, offsets = flatten_to_bytes(strings)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.tobytes().translate(_SEPARATORS)),
    ]
    words = Tokens.words(
        pa.Array.from_buffers(pa.large_string(), len(strings), buffers)
    )
    normalized = pc.utf8_lower(words.vocabulary).cast(pa.string())
    normalized = pc.replace_substring_regex(normalized, r"[^\pL\pM\pN]+", "")
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(normalized, 0, _STEM_CHARS), "", "*"
    )
    terms = pa.concat_arrays([normalized, stems]).dictionary_encode()
    term_ids = terms.indices.to_numpy().reshape(2, -1)[:, words.ids].ravel()
    return Tokens(terms.dictionary, term_ids, np.tile(words.owners, 2))


def _build_postings(
    row_ids: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row, term) pairs and their term frequencies."""
    pairs = np.sort(row_ids << 32 | term_ids)
    starts = run_starts(pairs)
    return (
        pairs[starts] >> 32,
        pairs[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(pairs)),
    )


def _count_document_frequencies(batch: pa.RecordBatch) -> dict:
    """Count the toxic and clean examples that contain each term.

    Duplicate rows get fractional weights that sum to one, which avoids shuffling the text.
    """
    terms = _extract_terms(batch["text"])
    row_ids, term_ids, _ = _build_postings(terms.owners, terms.ids)
    is_toxic = batch["label"].to_numpy()[row_ids] == 1
    n_terms = len(terms.vocabulary)
    weights = 1 / batch["rows"].to_numpy()[row_ids]
    return {
        "term": terms.vocabulary,
        "toxic": np.bincount(term_ids[is_toxic], weights[is_toxic], minlength=n_terms),
        "clean": np.bincount(
            term_ids[~is_toxic], weights[~is_toxic], minlength=n_terms
        ),
    }


def _count_terms(batch: pa.RecordBatch, vocabulary: pa.Array) -> dict:
    terms = _extract_terms(batch["text"])
    vocab_ids = pc.index_in(terms.vocabulary, vocabulary)
    vocab_ids = vocab_ids.fill_null(-1).to_numpy()[terms.ids]
    row_ids, term_ids, counts = _build_postings(
        terms.owners[vocab_ids >= 0], vocab_ids[vocab_ids >= 0]
    )
    sizes = np.bincount(row_ids, minlength=len(batch))
    keys = {name: batch[name] for name in TEXT_KEY}
    return keys | {
        "terms": _to_list_array(sizes, term_ids),
        "counts": _to_list_array(sizes, counts),
    }


def _compute_tfidf_vectors(
    vectors: pa.Table | pa.RecordBatch, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse (offsets, terms, weights), with L2-normalized (1 + ln count) * idf weights."""
    sizes = pc.list_value_length(vectors["terms"]).to_numpy()
    terms, counts = (
        pc.list_flatten(vectors[name]).to_numpy() for name in ("terms", "counts")
    )
    row_ids = np.repeat(np.arange(len(sizes)), sizes)
    row_ids, terms, counts = (a[idf[terms] > 0] for a in (row_ids, terms, counts))
    weights = (1 + np.log(counts)) * idf[terms]
    offsets = np.searchsorted(row_ids, np.arange(len(sizes) + 1))
    return offsets, terms, weights / np.sqrt(np.bincount(row_ids, weights**2))[row_ids]


def _index_examples(
    examples: pa.Table, idf: np.ndarray
) -> tuple[BlockMaxIndex, dict[str, np.ndarray]]:
    """Index the examples, sorted by their highest-weighted term to keep block bounds tight.

    Also returns each example's neighbour struct fields, in index order.
    """
    examples = examples.filter(np.diff(_compute_tfidf_vectors(examples, idf)[0]) > 0)
    offsets, terms, weights = _compute_tfidf_vectors(examples, idf)
    row_ids = np.repeat(np.arange(len(examples)), np.diff(offsets))
    top_term_indices = np.lexsort((-weights, row_ids))[offsets[:-1]]
    fields = {
        "term": terms[top_term_indices],
        "minus_weight": -weights[top_term_indices],
    }
    fields |= {name: examples[name].to_numpy() for name in (*TEXT_KEY, "label")}
    order = np.lexsort(list(fields.values())[::-1])
    index = BlockMaxIndex(np.argsort(order)[row_ids], terms, weights, len(idf))
    return index, {name: field[order] for name, field in fields.items()}


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept of a logistic fit, smoothing labels to keep them finite."""
    n_toxic = labels.sum()
    n_clean = len(labels) - n_toxic
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    design = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = sigmoid(design @ coefficients)
        hessian = design.T * (
            probabilities * (1 - probabilities)
        ) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (targets - probabilities))
        coefficients += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return float(coefficients[0]), float(coefficients[1])
