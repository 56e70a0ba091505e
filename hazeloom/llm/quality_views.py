"""Feature extraction for the two co-training views. Both feature vectors start with an intercept term of 1."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hazeloom.llm.ragged import Ragged
from hazeloom.llm.words import (
    STEM_BYTES,
    character_counts,
    distinct,
    hash_ngrams,
    lookup_vocabulary_indices,
    hash_stems,
    hash_terms,
)

# Number of feature hashing buckets for sources and languages.
ORIGIN_HASH_BUCKETS = 48
_FORMS_PER_TERM = 1 + len(STEM_BYTES)
# Thresholds for binarizing the size features.
_LENGTH_THRESHOLDS = 4.0 ** np.arange(2, 9)
_LINE_THRESHOLDS = 2.0 ** np.arange(3, 12)
_WORD_THRESHOLDS = np.arange(4, 10, 0.5)
_RATIO_THRESHOLDS = np.arange(0.1, 0.8, 0.05)


def word_forms(texts: pa.Array) -> Ragged:
    """Return each term's hash followed by its stem hashes, so labels generalize across forms of a word."""
    terms = hash_terms(texts)
    forms = np.column_stack(
        [terms.values, hash_stems(texts).values.reshape(-1, len(STEM_BYTES))]
    )
    return Ragged(forms.ravel(), terms.bounds * _FORMS_PER_TERM)


def extract_content_features(texts: pa.Array, vocabulary: np.ndarray) -> np.ndarray:
    """Extract character class proportions, repetition ratios and indicators for vocabulary words and stems."""
    char_counts = character_counts(texts)
    forms = word_forms(texts)
    terms = Ragged(forms.values[::_FORMS_PER_TERM], forms.bounds // _FORMS_PER_TERM)
    bigrams = hash_ngrams(terms, 2)
    duplicate_bigram_ratio = (bigrams.sizes - distinct(bigrams).sizes) / np.maximum(
        bigrams.sizes, 1
    )
    repeats_previous = np.append(
        np.diff(terms.values, prepend=np.uint64(0)) == 0, False
    )
    repeats_previous[terms.bounds] = False
    adjacent_repeat_ratio = terms.count(repeats_previous[:-1]) / np.maximum(
        terms.sizes, 1
    )
    char_ratios = char_counts / np.maximum(char_counts.sum(axis=1, keepdims=True), 1)
    ratios = np.column_stack(
        [char_ratios, duplicate_bigram_ratio, adjacent_repeat_ratio]
    )
    word_indicators = np.zeros((len(texts), len(vocabulary) + 1))
    word_indicators[
        forms.owners, lookup_vocabulary_indices(vocabulary, forms.values)
    ] = 1
    # Multiply the ratios by 10 to put them on the same scale as the indicators.
    return np.column_stack(
        [np.ones(len(texts)), 10 * ratios, word_indicators[:, :-1]]
    ).astype(np.float16)


def extract_metadata_features(
    texts: pa.Array, languages: pa.Array, sources: pa.Array, lengths: pa.Array
) -> np.ndarray:
    """Extract crawl metadata features: language, source, reported length, layout and compression ratio."""
    text_bytes = Ragged.of_binary(texts)
    n_lines, n_words = (
        pc.count_substring(texts, separator).fill_null(0).to_numpy() + 1
        for separator in "\n "
    )
    codec = pa.Codec("zstd", compression_level=1)
    compressed_sizes = np.array([codec.compress(text).size for text in text_bytes])
    size_features = [
        (lengths.fill_null(0).to_numpy(), _LENGTH_THRESHOLDS),
        (text_bytes.sizes / n_lines, _LINE_THRESHOLDS),
        (text_bytes.sizes / n_words, _WORD_THRESHOLDS),
        (compressed_sizes / np.maximum(text_bytes.sizes, 1), _RATIO_THRESHOLDS),
    ]
    origin_indicators = np.zeros((len(texts), ORIGIN_HASH_BUCKETS))
    for seed, names in enumerate((languages, sources)):
        buckets = [
            xxhash.xxh32_intdigest(str(name).encode(), seed) % ORIGIN_HASH_BUCKETS
            for name in names.to_pylist()
        ]
        origin_indicators[np.arange(len(texts)), buckets] = 1
    size_indicators = [
        values[:, None] > thresholds for values, thresholds in size_features
    ]
    return np.column_stack(
        [np.ones(len(texts)), *size_indicators, origin_indicators]
    ).astype(np.float16)
