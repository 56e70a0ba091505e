"""Shingling, MinHash signatures, Bayesian pruning of candidate pairs and exact Jaccard verification."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from hazeloom.functions.hashing import GOLDEN_GAMMA, mix64
from hazeloom.llm.batches import split_by_size
from hazeloom.llm.ragged import Ragged
from hazeloom.llm.words import distinct, hash_ngrams, words

# A signature stores one byte per minimum, so different minima collide with this probability.
CHANCE_COLLISION_PROBABILITY = 1 / 256
_SHINGLE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for matching documents whose Jaccard similarity is at least ``threshold_percent``.

    A pair exactly at the default threshold shares no band with probability 2e-5, and one at 0.8 with 1e-7.
    Signatures are compared ``batch_hashes`` hashes at a time. ``miss_probability`` bounds the posterior
    probability that a pruned pair meets the threshold, summed over all batches. ``block_documents`` and
    ``block_shingles`` limit the work per task and do not affect which pairs are compared.
    """

    shingle_words: int = 5
    threshold_percent: int = 75
    bands: int = 40
    band_hashes: int = 5
    batch_hashes: int = 40
    miss_probability: float = 1e-5
    block_documents: int = 4096
    block_shingles: int = 1 << 20

    @property
    def hashes(self) -> int:
        return self.bands * self.band_hashes


def build_shingle_sets(texts: pa.Array, settings: MinHashSettings) -> Ragged:
    """Return the sorted 64-bit hashes of each text's distinct shingles.

    A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    return distinct(
        hash_ngrams(words(texts, lower=True), settings.shingle_words, pad=True)
    )


def compute_signatures(shingle_sets: Ragged, num_hashes: int) -> np.ndarray:
    """Compute MinHash signatures with one byte per set and hash function. Empty sets get all zeros."""
    multipliers = (
        mix64(np.arange(1, num_hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA).astype(
            np.uint32
        )
        | 1
    )
    minima = np.zeros((num_hashes, len(shingle_sets)), np.uint32)
    nonempty_rows = np.flatnonzero(shingle_sets.sizes)
    for batch in split_by_size(shingle_sets.sizes[nonempty_rows], _SHINGLE_BATCH_SIZE):
        rows = nonempty_rows[batch]
        starts = shingle_sets.bounds[rows]
        values = (
            shingle_sets.values[starts[0] : shingle_sets.bounds[rows[-1] + 1]].astype(
                np.uint32
            )
            | 1
        )
        starts = starts - starts[0]
        minima[:, rows] = [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in multipliers
        ]
    return np.ascontiguousarray(mix64(minima.T.astype(np.uint64)), np.uint8)


def compute_pruning_thresholds(settings: MinHashSettings) -> dict[int, int]:
    """Map each number of hashes compared to the minimum number of matches a pair needs to pass pruning.

    Assumes a uniform prior over the similarity and binomial match counts (Satuluri and Parthasarathy, 2012).
    """
    similarity = (np.arange(2000) + 0.5) / 2000
    match_prob = similarity + (1 - similarity) * CHANCE_COLLISION_PROBABILITY
    meets_threshold = 100 * similarity + 0.05 >= settings.threshold_percent
    batch_ends = [
        *range(settings.batch_hashes, settings.hashes, settings.batch_hashes),
        settings.hashes,
    ]
    thresholds = {}
    for num_compared in batch_ends:
        matches = np.arange(num_compared + 1)[:, None]
        log_likelihood = matches * np.log(match_prob) + (
            num_compared - matches
        ) * np.log1p(-match_prob)
        posterior = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
        similar_prob = posterior[:, meets_threshold].sum(axis=1) / posterior.sum(axis=1)
        thresholds[num_compared] = int(
            np.argmax(similar_prob >= settings.miss_probability / len(batch_ends))
        )
    return thresholds


def passes_pruning(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    thresholds: dict[int, int],
) -> np.ndarray:
    """Return a mask of the pairs that pass every pruning threshold. Pruned pairs are skipped in later batches."""
    active = np.arange(len(left))
    matches = 0
    start = 0
    for stop, min_matches in thresholds.items():
        is_match = (
            signatures[left[active], start:stop]
            == signatures[right[active], start:stop]
        )
        matches = matches + is_match.sum(axis=1, dtype=np.int32)
        active = active[matches >= min_matches]
        matches = matches[matches >= min_matches]
        start = stop
    mask = np.zeros(len(left), bool)
    mask[active] = True
    return mask


class ExactJaccardVerifier:
    """Checks the exact Jaccard similarity between the full shingle sets in a tile.

    Each set is stored as its symmetric difference from the shingles found in most of the tile's sets. This
    preserves the symmetric difference between any two sets and is much smaller for near duplicates.
    """

    def __init__(self, sets: Ragged, tile_bounds: np.ndarray):
        self._sizes = sets.sizes
        differences = []
        for start, stop in pairwise(tile_bounds):
            shingles, doc_counts = np.unique(
                sets.values[sets.bounds[start] : sets.bounds[stop]], return_counts=True
            )
            majority_shingles = shingles[2 * doc_counts > stop - start]
            differences += [
                np.setxor1d(sets[row], majority_shingles, assume_unique=True)
                for row in range(start, stop)
            ]
        diff_hashes = Ragged.of_rows(differences)
        self._differences = Ragged(
            np.unique(diff_hashes.values, return_inverse=True)[1], diff_hashes.bounds
        )
        self._difference_sizes = diff_hashes.sizes

    def reaches(
        self, left: np.ndarray, right: np.ndarray, threshold_percent: int
    ) -> np.ndarray:
        diff_sizes = self._difference_sizes[left] + self._difference_sizes[right]
        for batch in split_by_size(diff_sizes, _SHINGLE_BATCH_SIZE):
            sides = (self._differences.take(rows[batch]) for rows in (left, right))
            keys = np.sort(
                np.concatenate([side.owners << 32 | side.values for side in sides])
            )
            diff_sizes[batch] -= 2 * np.bincount(
                keys[1:][keys[1:] == keys[:-1]] >> 32,
                minlength=batch.stop - batch.start,
            )
        total_sizes = self._sizes[left] + self._sizes[right]
        return 100 * (total_sizes - diff_sizes) >= threshold_percent * (
            total_sizes + diff_sizes
        )
