"""Vectorized 64-bit word hashing and character classification for batches of texts."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hazeloom.functions.hashing import GOLDEN_GAMMA, mix64
from hazeloom.llm.ragged import Ragged, ranges

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Prefix lengths for truncation stemming, which is language-independent.
STEM_BYTES = (4, 5, 6, 7)

# Maps each character class to its UTF-8 lead bytes.
CHARACTER_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": WHITE_SPACE,
    "punctuation": b".,;:'\"()-",
    "emphasis": b"!?",
    "symbol": b"#*$%&|<>",
    "other_ascii": b"+/=@[\\]^_`{}~" + bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
    "accented": bytes(range(0xC2, 0xCE)),
    "other_script": bytes(range(0xCE, 0x100)),
}

_CLASS_MEMBERSHIP = np.array(
    [
        [byte in members for members in CHARACTER_CLASSES.values()]
        for byte in range(256)
    ],
    float,
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_WHITESPACE_TRANSLATION = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE))
_TERM_TRANSLATION = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
)


def words(texts: pa.Array, lower: bool = False) -> Ragged:
    """Split on ASCII whitespace and hash each word. If ``lower`` is set, lowercase ASCII letters first."""
    return _hash_tokens(
        texts, _WHITESPACE_TRANSLATION.lower() if lower else _WHITESPACE_TRANSLATION
    )


def hash_terms(texts: pa.Array) -> Ragged:
    """Hash each lowercased alphanumeric term, treating all non-ASCII characters as letters."""
    return _hash_tokens(pc.utf8_lower(texts), _TERM_TRANSLATION)


def hash_stems(texts: pa.Array) -> Ragged:
    """Hash each term's prefix at every length in ``STEM_BYTES``, using the whole term if it is shorter."""
    tokens = _runs(pc.utf8_lower(texts), _TERM_TRANSLATION)
    prefixes = (
        tokens.longs[tokens.starts] & _LOW_BYTE_MASKS[np.minimum(tokens.lengths, 8)]
    )
    return Ragged(
        mix64((prefixes[:, None] & _LOW_BYTE_MASKS[list(STEM_BYTES)]).ravel()),
        tokens.bounds * len(STEM_BYTES),
    )


def hash_ngrams(sequences: Ragged, size: int, pad: bool = False) -> Ragged:
    """Hash every n-gram of length ``size``. With ``pad``, a shorter non-empty row produces one hash."""
    lengths = sequences.sizes
    counts = np.maximum(lengths - size + 1, (lengths > 0) & pad)
    padded = np.insert(sequences.values, np.repeat(sequences.bounds[1:], size - 1), 0)
    hashes = np.zeros(max(len(padded) - size + 1, 0), np.uint64)
    for shift in range(size):
        hashes *= GOLDEN_GAMMA
        hashes += padded[shift : shift + len(hashes)]
    starts = sequences.bounds[:-1] + np.arange(len(sequences)) * (size - 1)
    return Ragged.of_sizes(mix64(hashes[ranges(starts, counts)]), counts)


def distinct(rows: Ragged) -> Ragged:
    """Return the distinct values of each row in ascending order."""
    sorted_rows = Ragged(rows.values.copy(), rows.bounds)
    for row in sorted_rows:
        row.sort()
    is_first = np.ones(len(sorted_rows.values) + 1, bool)
    is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
    is_first[sorted_rows.bounds] = True
    return sorted_rows.keep(is_first[:-1])


def lookup_vocabulary_indices(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return each hash's index in a small, sorted ``vocabulary``, or ``len(vocabulary)`` if it is absent."""
    prefilter = np.zeros(1 << 16, bool)
    prefilter[vocabulary.astype(np.uint16)] = True
    candidates = np.flatnonzero(prefilter[hashes.astype(np.uint16)])
    positions = np.minimum(
        np.searchsorted(vocabulary, hashes[candidates]), len(vocabulary) - 1
    )
    indices = np.full(len(hashes), len(vocabulary))
    indices[candidates] = np.where(
        vocabulary[positions] == hashes[candidates], positions, len(vocabulary)
    )
    return indices


def character_counts(texts: pa.Array) -> np.ndarray:
    """Count each text's code points by class in ``CHARACTER_CLASSES``."""
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in Ragged.of_binary(texts)], float
    )
    return (byte_counts.reshape(-1, 256) @ _CLASS_MEMBERSHIP).astype(np.int64)


class _TokenOffsets(NamedTuple):
    """Token offsets into the ``joined`` buffer.

    ``longs`` views the buffer as a uint64 at every byte offset, and ``bounds`` delimits each text's tokens.
    """

    joined: bytes
    longs: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def _runs(texts: pa.Array, translation: bytes) -> _TokenOffsets:
    """Apply the byte translation table and return the offsets of the space-delimited tokens."""
    raw = Ragged.of_binary(texts)
    joined = b" ".join([b"", *raw, b" " * 16]).translate(translation)
    in_token = np.frombuffer(joined, np.uint8) != 0x20
    edges = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
    starts = np.ascontiguousarray(edges[::2])
    longs = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    bounds = np.searchsorted(starts, raw.bounds + np.arange(len(raw.bounds)))
    return _TokenOffsets(joined, longs, starts, edges[1::2] - starts, bounds)


def _hash_tokens(texts: pa.Array, translation: bytes) -> Ragged:
    """Hash each token. Tokens of up to 16 bytes are read as at most two uint64s; longer ones fall back to xxHash."""
    joined, longs, starts, lengths, bounds = _runs(texts, translation)
    hashes = mix64(
        (longs[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    over_8 = np.flatnonzero(lengths > 8)
    hashes[over_8] = mix64(hashes[over_8] ^ longs[starts[over_8] + lengths[over_8] - 8])
    over_16 = over_8[lengths[over_8] > 16]
    spans = zip(starts[over_16].tolist(), lengths[over_16].tolist())
    hashes[over_16] = np.array(
        [xxhash.xxh3_64_intdigest(joined[pos : pos + size]) for pos, size in spans],
        np.uint64,
    )
    return Ragged(hashes, bounds)
