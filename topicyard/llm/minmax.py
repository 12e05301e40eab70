"""Shingle sets and their min-max signatures (Ji, Li, Yan, Tian and Zhang, 2013).

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard
similarity, and the same holds for the maximum. Keeping both gives two unbiased estimates per
permutation. They are sampled without replacement, so their combined variance is slightly lower
than that of two independent minima.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from topicyard.llm.batches import Tokens, expand_ranges, mix64, sizes_to_offsets


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit hashes of shingles of ``shingle_words`` words.

    Only ASCII letters are lower-cased. A shorter text yields one shingle, or none if it has no words.
    """
    words = Tokens.words(texts)
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_pylist()
    hashes = np.array(
        [xxhash.xxh3_64_intdigest(word.lower()) for word in vocabulary], np.uint64
    )

    # Zero padding completes short texts and prevents shingles from crossing text boundaries.
    padding = shingle_words - 1
    n_words = np.bincount(words.owners, minlength=len(texts))
    offsets = sizes_to_offsets(n_words + padding)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[np.arange(len(words.ids)) + padding * words.owners] = hashes[words.ids]

    n_shingles = np.maximum(n_words - padding, np.minimum(n_words, 1))
    starts = expand_ranges(offsets[:-1], n_shingles)
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_words):
        shingles = mix64(shingles + padded[starts + offset])
    return [
        _deduplicate_sorted(shingles[start:end])
        for start, end in pairwise(sizes_to_offsets(n_shingles))
    ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


@dataclass(frozen=True)
class MinMaxHash:
    """Min-max hash signatures, split into ``bands`` bands for locality-sensitive hashing (LSH).

    With the defaults, 64 permutations give 128 values, and sets of similarity 0.8 share no band
    with a probability of (1 - 0.8 ** 4) ** 32, about 5 in 100 million.
    """

    bands: int = 32
    permutations_per_band: int = 2
    seed: int = 1

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return the minimum and maximum hash per set and permutation. Empty sets get zeros."""
        n_permutations = self.bands * self.permutations_per_band
        keys = mix64(np.arange(2 * n_permutations, dtype=np.uint64) + (self.seed << 32))
        sizes = np.array([len(shingles) for shingles in sets])
        shingles = np.concatenate(sets)
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        min_max = np.zeros((len(sets), n_permutations, 2), np.uint64)
        for i, (mask, multiplier) in enumerate(keys.reshape(-1, 2)):
            permuted = (shingles ^ mask) * (multiplier | 1)
            min_max[sizes > 0, i, 0] = np.minimum.reduceat(permuted, starts)
            min_max[sizes > 0, i, 1] = np.maximum.reduceat(permuted, starts)
        return min_max

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return the LSH bucket for each set and band: a hash of the band's index and values."""
        values = self.signatures(sets).reshape(len(sets), self.bands, -1)
        buckets = np.arange(self.bands, dtype=np.uint64)
        for i in range(values.shape[2]):
            buckets = mix64(buckets + values[:, :, i])
        return buckets.view(np.int64)
