"""Tokenization using a ``tokenizers`` file, with a per-worker cache of token ids by word."""

from __future__ import annotations

import itertools
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from hazeloom.functions.hashing import mix64
from hazeloom.llm.ragged import Ragged
from hazeloom.llm.worker_memory import get_or_build_cached

ID_TYPE = "<u4"

# The word cache takes about 70 MB per worker, or 100 MB if token ids need more than 16 bits.
_SLOTS, _IDS_PER_SLOT = 1 << 21, 8
# Tokenize in batches to limit memory: an encoding takes several hundred bytes even for a single word.
_PIECE_BATCH_SIZE = 1 << 11
# UTF-8 lead bytes that never start a whitespace character.
_IS_VISIBLE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0x100)]
)
_ASCII_LETTER = np.array([byte < 0x80 and chr(byte).isalpha() for byte in range(256)])


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


class DocumentEncoder:
    """Encodes texts on executors. The tokenizer file is broadcast from the driver, so they need no local copy.

    Call ``map_slices`` with ``keep=True`` so that each worker's word cache persists across tasks.
    """

    def __init__(self, spark: SparkSession, path: str, eos_id: int):
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )
        self._end_id = eos_id

    def __call__(self, texts: pa.Array) -> Ragged:
        """Encode each text without adding special tokens, then append the EOS id. Nulls are treated as empty."""
        ids = get_or_build_cached(WordEncoder, self._definition.value).encode(texts)
        return Ragged.of_sizes(
            np.insert(ids.values, ids.bounds[1:], self._end_id), ids.sizes + 1
        )


class WordEncoder:
    """Produces exactly the same ids as the tokenizer, but caches them per word.

    Plain byte-level BPE never merges across pre-tokens, so a text can be split at any guaranteed pre-token
    boundary. For other tokenizers, texts are encoded whole.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(json.loads(definition))
        self._known = _WordCache(max(self._tokenizer.get_vocab().values(), default=0))

    def encode(self, texts: pa.Array) -> Ragged:
        raw = Ragged.of_binary(texts)
        piece_bounds = (
            _find_word_starts(raw) if self._by_word else np.unique(raw.bounds)
        )
        pieces = Ragged(raw.values, piece_bounds).to_binary().dictionary_encode()
        unique_pieces = Ragged.of_binary(pieces.dictionary)
        keys = _WordCache.keys_of(unique_pieces)
        is_cached, cached_ids = self._known.look_up(keys)
        new_ids = self._tokenize(pieces.dictionary.filter(~is_cached))
        self._known.remember(keys[~is_cached], new_ids)
        gather_indices = (
            np.where(
                is_cached, np.cumsum(is_cached), len(cached_ids) + np.cumsum(~is_cached)
            )
            - 1
        )
        encoded = pa.concat_arrays([cached_ids.to_binary(), new_ids.to_binary()]).take(
            gather_indices
        )
        ids = Ragged.of_binary(encoded.take(pieces.indices), ID_TYPE)
        return Ragged(ids.values, ids.bounds[np.searchsorted(piece_bounds, raw.bounds)])

    def _tokenize(self, pieces: pa.Array) -> Ragged:
        ids, sizes = [np.zeros(0, ID_TYPE)], []
        for start in range(0, len(pieces), _PIECE_BATCH_SIZE):
            texts = [
                piece.decode(errors="replace")
                for piece in pieces.slice(start, _PIECE_BATCH_SIZE).to_numpy(False)
            ]
            rows = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(itertools.chain.from_iterable(rows), ID_TYPE))
            sizes += map(len, rows)
        return Ragged.of_sizes(np.concatenate(ids), sizes)


class _WordCache:
    """A fixed-size hash table of token ids for short words, keyed by word bytes, with two candidate slots per key."""

    def __init__(self, max_token_id: int):
        self._keys = np.zeros((_SLOTS, 2), np.uint64)
        self._counts = np.zeros(_SLOTS, np.uint8)
        self._ids = np.zeros((_SLOTS, _IDS_PER_SLOT), np.min_scalar_type(max_token_id))

    @staticmethod
    def keys_of(words: Ragged) -> np.ndarray:
        """Pack each word and its length into two uint64s. Words over 15 bytes get a zero key and are never cached."""
        sizes = np.where(words.sizes < 16, words.sizes, 0).astype(np.uint8)
        keys = sliding_window_view(np.pad(words.values, (0, 16)), 16)[words.bounds[:-1]]
        keys *= np.arange(16, dtype=np.uint8) < sizes[:, None]
        keys[:, -1] = sizes
        return keys.view(np.uint64)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, Ragged]:
        """Return a mask of cache hits and the token ids of those hits."""
        primary, secondary = self._slots(keys)
        slots = np.where(self._holds(primary, keys), primary, secondary)
        is_cached = self._holds(slots, keys) & (keys[:, 1] != 0)
        counts = self._counts.take(slots[is_cached])
        ids = self._ids.take(slots[is_cached], axis=0)
        return is_cached, Ragged.of_sizes(
            ids[np.arange(_IDS_PER_SLOT) < counts[:, None]].astype(ID_TYPE), counts
        )

    def remember(self, keys: np.ndarray, ids: Ragged) -> None:
        """Insert each cacheable word into its primary slot if free, otherwise overwrite its secondary slot."""
        cacheable = np.flatnonzero((keys[:, 1] != 0) & (ids.sizes <= _IDS_PER_SLOT))
        primary, secondary = self._slots(keys[cacheable])
        slots, first_indices = np.unique(
            np.where(self._keys[primary, 1] == 0, primary, secondary), return_index=True
        )
        rows = cacheable[first_indices]
        padded = np.pad(ids.values, (0, _IDS_PER_SLOT))
        self._keys[slots], self._counts[slots] = keys[rows], ids.sizes[rows]
        self._ids[slots] = sliding_window_view(padded, _IDS_PER_SLOT)[ids.bounds[rows]]

    def _slots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(mix64(keys[:, 0]) ^ keys[:, 1]).view(np.int64)
        return hashes & _SLOTS - 1, hashes >> 32 & _SLOTS - 1

    def _holds(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        matches = self._keys.take(slots, axis=0) == keys
        return matches[:, 0] & matches[:, 1]


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n.,")
            for token in definition["added_tokens"]
        )
    )


def _find_word_starts(raw: Ragged) -> np.ndarray:
    """Return the byte offsets of guaranteed pre-token boundaries.

    These are the text boundaries, a space or newline before a word, the start of a word after a newline, and a
    period or comma after an ASCII letter.
    """
    data = raw.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[raw.bounds] = True
    separators = np.flatnonzero((data[:-1] == 0x20) | (data[:-1] == 0x0A))
    separators = separators[
        _IS_VISIBLE_LEAD_BYTE[data[separators + 1]] & ~is_boundary[separators + 1]
    ]
    is_boundary[separators] = True
    is_boundary[separators[data[separators] == 0x0A] + 1] = True
    before_punctuation = np.flatnonzero((data[1:] == 0x2C) | (data[1:] == 0x2E))
    is_boundary[before_punctuation[_ASCII_LETTER[data[before_punctuation]]] + 1] = True
    return np.flatnonzero(is_boundary)
