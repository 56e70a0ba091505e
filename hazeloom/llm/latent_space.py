"""Latent semantic analysis of passages by randomised SVD, without collecting the TF-IDF matrix to the driver.

Given the passage-term matrix A and a random test matrix Omega, each task accumulates A^T (A Omega) over its rows.
The Nystrom method recovers the right singular vectors from the sum (Tropp, Yurtsever, Udell and Cevher, 2017).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hazeloom.execution import sum_arrays
from hazeloom.llm.batches import Columns, map_slices
from hazeloom.llm.ragged import Ragged, ranges
from hazeloom.llm.words import hash_terms

# Number of hash buckets used to count how many passages contain each term.
FREQUENCY_SLOTS = 1 << 18
# Terms in less than this fraction of passages get about the same IDF, so one rare word cannot dominate a passage.
RARE_TERM_FRACTION = 1e-3
_ROW_BATCH_SIZE = 64


@dataclass(frozen=True)
class LatentSpaceSettings:
    """Model hyperparameters. Signed feature hashing into ``columns`` bounds the model size for any vocabulary.

    Each of the ``power_iterations`` refines the singular vectors at the cost of one more pass over the corpus.
    """

    passage_words: int = 24
    columns: int = 2048
    rank: int = 128
    oversampling: int = 16
    power_iterations: int = 0
    seed: int = 7


@dataclass(frozen=True)
class LatentSpace:
    """A fitted model. ``basis`` columns are right singular vectors; ``usual_weight`` is the RMS norm of TF-IDF rows."""

    idf: np.ndarray
    basis: np.ndarray
    singular_values: np.ndarray
    usual_weight: float

    def relative_weight(self, passages: np.ndarray) -> np.ndarray:
        return (
            np.linalg.norm(tf_idf(passages, self.idf, len(self.basis))[1], axis=1)
            / self.usual_weight
        )

    def project(self, passages: np.ndarray) -> np.ndarray:
        """Project passages into the latent space, damping the top components, which only encode language and topic.

        Damping is capped so that no component shrinks more than the projection shrinks a typical direction. A heavily
        duplicated passage forms a top component itself and must remain detectable.
        """
        relative_strength = self.singular_values / max(
            np.median(self.singular_values), 1e-9
        )
        damping = np.clip(
            relative_strength, 1, math.sqrt(len(self.basis) / len(relative_strength))
        )
        scaled_basis = (self.basis / damping).astype(np.float32, order="C")
        return _sparse_dense_matmul(
            *tf_idf(passages, self.idf, len(self.basis)), scaled_basis
        )


def fit_latent_space(
    texts_df: DataFrame, settings: LatentSpaceSettings = LatentSpaceSettings()
) -> LatentSpace:
    """Fit IDF weights and a truncated SVD on all passages in the ``text`` column. Tasks emit only fixed-size sums."""

    def count_frequencies(passages: np.ndarray) -> np.ndarray:
        buckets = _deduplicate_terms(passages).ravel()
        buckets = (buckets[buckets != 0] % FREQUENCY_SLOTS).view(np.int64)
        return np.append(np.bincount(buckets, minlength=FREQUENCY_SLOTS), len(passages))

    counts = _sum_over_passages(
        texts_df, count_frequencies, FREQUENCY_SLOTS + 1, settings
    )
    frequencies = counts[:-1]
    num_passages = counts[-1]
    idf = (
        1
        + np.log(
            (1 + num_passages) / (1 + frequencies + RARE_TERM_FRACTION * num_passages)
        )
    ).astype(np.float32)

    sketch = np.random.default_rng(settings.seed).normal(
        size=(settings.columns, settings.rank + settings.oversampling)
    )
    for _ in range(1 + settings.power_iterations):
        omega = np.linalg.qr(sketch)[0]
        sketch = _sum_over_passages(
            texts_df,
            _make_gram_multiplier(omega.astype(np.float32), idf),
            omega.shape,
            settings,
        )
    # A small shift keeps the core matrix invertible when the corpus has fewer passages than the rank.
    shift = 1e-5 * np.linalg.norm(sketch) + 1e-12
    sketch += shift * omega
    core = omega.T @ sketch
    factor = np.linalg.solve(np.linalg.cholesky((core + core.T) / 2), sketch.T).T
    basis, sigma, _ = np.linalg.svd(factor, full_matrices=False)
    singular_values = np.sqrt(np.maximum(sigma[: settings.rank] ** 2 - shift, 0))
    rms_norm = math.sqrt(frequencies @ idf**2 / num_passages) if num_passages else 1.0
    return LatentSpace(idf, basis[:, : settings.rank], singular_values, rms_norm)


def split_passages(sequences: Ragged, size: int, spare: int = 0) -> Ragged:
    """Split each sequence into zero-padded rows of ``size`` terms, followed by ``spare`` all-zero rows."""
    row_offsets = Ragged.of_sizes(
        np.empty(0), -(-sequences.sizes // size) + spare
    ).bounds
    padded = np.zeros(row_offsets[-1] * size, np.uint64)
    padded[ranges(row_offsets[:-1] * size, sequences.sizes)] = sequences.values
    return Ragged(padded.reshape(-1, size), row_offsets)


def tf_idf(
    passages: np.ndarray, idf: np.ndarray, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sparse TF-IDF rows as column indices and signed weights. Each term counts once per passage."""
    hashes = _deduplicate_terms(passages)
    high_bits = (hashes >> 32).astype(np.uint32)
    weights = np.copysign(
        idf[(hashes % FREQUENCY_SLOTS).view(np.int64)], high_bits.view(np.float32)
    ) * (hashes != 0)
    return (high_bits % np.uint32(num_features)).astype(
        np.min_scalar_type(num_features)
    ), weights


def _deduplicate_terms(passages: np.ndarray) -> np.ndarray:
    sorted_terms = np.sort(passages, axis=1)
    sorted_terms[:, 1:] *= sorted_terms[:, 1:] != sorted_terms[:, :-1]
    return sorted_terms


def _sparse_dense_matmul(
    col_indices: np.ndarray, weights: np.ndarray, dense: np.ndarray
) -> np.ndarray:
    product = np.empty((len(col_indices), 1, dense.shape[1]), np.float32)
    for start in range(0, len(col_indices), _ROW_BATCH_SIZE):
        batch = slice(start, start + _ROW_BATCH_SIZE)
        np.matmul(
            weights[batch, None, :],
            dense.take(col_indices[batch], axis=0),
            out=product[batch],
        )
    return product[:, 0]


def _make_gram_multiplier(
    omega: np.ndarray, idf: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    def multiply(passages: np.ndarray) -> np.ndarray:
        col_indices, weights = tf_idf(passages, idf, len(omega))
        projected = _sparse_dense_matmul(col_indices, weights, omega)
        nonzero_indices = np.flatnonzero(weights)
        col_indices = col_indices.ravel()[nonzero_indices]
        sorted_indices = nonzero_indices[np.argsort(col_indices, kind="stable")]
        col_counts = np.bincount(col_indices, minlength=len(omega))
        transposed = [
            Ragged.of_sizes(array, col_counts)
            for array in (
                weights.ravel()[sorted_indices],
                sorted_indices // passages.shape[1],
            )
        ]
        return np.array(
            [
                values @ projected.take(row_indices, axis=0)
                for values, row_indices in zip(*transposed)
            ]
        )

    return multiply


def _sum_over_passages(
    texts_df: DataFrame,
    map_fn: Callable[[np.ndarray], np.ndarray],
    shape: int | tuple[int, ...],
    settings: LatentSpaceSettings,
) -> np.ndarray:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros(shape)
        for batch in batches:
            total += map_fn(
                split_passages(hash_terms(batch["text"]), settings.passage_words).values
            )
        if total.any():
            yield [[total.tobytes()]]

    return sum_arrays(
        map_slices(texts_df.select("text"), sum_partition, "total binary"), shape
    )
