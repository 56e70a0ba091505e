"""Detect quoted or paraphrased benchmark items in a corpus using latent semantic retrieval.

Overlapping document passages are compared with item passages by cosine similarity in a latent space. Each
candidate is verified using the longest common subsequence (LCS) with the item and the presence of its answer.
Long verbatim excerpts are found by exact n-gram lookup, since they may cover too little of an item to pass that check.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeloom.llm.batches import (
    ROW_BYTES,
    Columns,
    broadcast_if_small,
    split_by_size,
    map_slices,
    materialize_and_clean_shuffle,
)
from hazeloom.llm.latent_space import (
    LatentSpace,
    LatentSpaceSettings,
    split_passages,
    fit_latent_space,
)
from hazeloom.llm.ragged import Ragged, ranges
from hazeloom.llm.words import hash_ngrams, lookup_vocabulary_indices, hash_terms
from hazeloom.operators.keyed import union_all

LEAKS_SCHEMA = "doc_id long, text_key long, item_id long, cosine double, overlap double, answer_found boolean"
_COSINE_BATCH_SIZE = 1 << 18
_CANDIDATE_BATCH_SIZE = 1 << 12
_PRESENCE_SLOTS = 1 << 11


@dataclass(frozen=True)
class LeakSettings:
    """Settings for benchmark leak detection.

    A candidate leaks an item if their LCS covers ``min_overlap`` of the item's words and at least ``min_words``
    words (all of them for shorter items). If the answer is also present, this threshold is multiplied by
    ``answer_discount``. Items without an answer use their last ``closing_words`` words as the answer.
    A document containing ``run_words`` consecutive words of an item leaks it, regardless of overlap or similarity.

    ``min_cosine`` applies to items that fill a passage. It is lowered for items that are shorter or consist of
    common words, since the surrounding text dominates the passage vector.
    Items are searched in blocks of about ``block_bytes`` to bound per-task memory.
    """

    space: LatentSpaceSettings = LatentSpaceSettings()
    min_cosine: float = 0.42
    min_overlap: float = 0.5
    min_words: int = 12
    answer_discount: float = 0.7
    closing_words: int = 4
    block_bytes: int = 1 << 21
    run_words: int = 18


def find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per document row and leaked item of ``benchmark_df(item_id, text[, answer])``.

    ``overlap`` is the fraction of the item's words in the LCS, and ``text_key`` distinguishes rows with duplicate
    or null ids. Matching ignores case and punctuation. Null or empty texts and items never match.
    Duplicate items count once, either input may be empty, and extra columns are ignored.
    """
    answer = F.col("answer") if "answer" in benchmark_df.columns else F.lit(None)
    items_df = benchmark_df.select(
        F.col("item_id").cast("long"), "text", answer.cast("string").alias("answer")
    ).distinct()
    items_df = materialize_and_clean_shuffle(items_df)
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text"
    )
    space = fit_latent_space(
        texts_df.select("text").union(items_df.select("text")), settings.space
    )
    total_bytes = (
        items_df.agg(F.sum(F.octet_length("text").cast("long") + ROW_BYTES)).first()[0]
        or 1
    )
    num_blocks = math.ceil(total_bytes / settings.block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    return union_all(
        _search_index(
            texts_df,
            _ItemIndex(items_df.where(block_id == i).toArrow(), space, settings),
        )
        for i in range(num_blocks)
    )


def flag_leaks(docs_df: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Return a ``contaminated`` flag, the number of leaked items and the best match for each document row.

    The best match has the highest overlap, with ties broken by the highest item id.
    """
    best_match = F.max(F.struct("overlap", "item_id", "cosine", "answer_found")).alias(
        "best"
    )
    agg_df = leaks_df.groupBy("doc_id", "text_key").agg(
        best_match, F.count_distinct(F.struct("item_id")).alias("n_items")
    )
    keys_df = docs_df.select("doc_id", F.xxhash64("text").alias("text_key"))
    return keys_df.join(
        agg_df,
        _leak_join_condition(keys_df["doc_id"], keys_df["text_key"], agg_df),
        "left",
    ).select(
        keys_df["doc_id"],
        F.col("best").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.item_id",
        "best.overlap",
        "best.cosine",
        "best.answer_found",
    )


def drop_leaks(docs_df: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Drop contaminated rows, preserving all columns."""
    keys_df = broadcast_if_small(leaks_df.select("doc_id", "text_key"))
    return docs_df.join(
        keys_df,
        _leak_join_condition(docs_df["doc_id"], F.xxhash64(docs_df["text"]), keys_df),
        "left_anti",
    )


def lcs_length(first: Sequence[int], second: Sequence[int]) -> int:
    """Compute the LCS length with a bit-parallel algorithm, using one bit per position of ``first``."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(first):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(first)) - 1
    for mask in filter(None, map(position_masks.get, second)):
        matched = row & mask
        row = ((row + matched) | (row - matched)) & full_mask
    return len(first) - row.bit_count()


def _leak_join_condition(
    doc_id: Column, text_key: Column, leaks_df: DataFrame
) -> Column:
    return doc_id.eqNullSafe(leaks_df["doc_id"]) & (text_key == leaks_df["text_key"])


def _search_index(texts_df: DataFrame, index: _ItemIndex) -> DataFrame:
    broadcast_index = texts_df.sparkSession.sparkContext.broadcast(index)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            if matches := broadcast_index.value.leaks_in(hash_terms(batch["text"])):
                rows, *match_columns = zip(*matches)
                yield [
                    *batch.select(["doc_id", "text_key"]).take(list(rows)).columns,
                    *match_columns,
                ]

    leaks_df = materialize_and_clean_shuffle(
        map_slices(texts_df, search_partition, LEAKS_SCHEMA)
    )
    broadcast_index.unpersist()
    return leaks_df


class _ItemIndex:
    """Search index for one block of benchmark items, with passages embedded at a quarter-passage stride."""

    def __init__(self, items: pa.Table, space: LatentSpace, settings: LeakSettings):
        self._space, self._settings = space, settings
        self._size = size = settings.space.passage_words
        self._ids = items["item_id"].to_pylist()
        self._words, self._answers = (
            hash_terms(items[name].combine_chunks()) for name in ("text", "answer")
        )
        lengths = self._words.sizes
        self._words_needed = np.maximum(
            settings.min_overlap * lengths, np.minimum(settings.min_words, lengths)
        )
        origins = [
            (item, int(start))
            for item, length in enumerate(lengths)
            if length
            for start in np.linspace(
                0,
                max(length - size, 0),
                1 + math.ceil(4 * max(length - size, 0) / size),
            )
        ]
        self._origins = np.array(origins, int).reshape(-1, 2)
        passages = np.zeros((len(self._origins), size), np.uint64)
        for passage, (item, start) in zip(passages, self._origins):
            words = self._words[item][start : start + size]
            passage[: len(words)] = words
        length_scale = np.sqrt(np.count_nonzero(passages, axis=1) / size)
        self._needed = settings.min_cosine * np.clip(
            space.relative_weight(passages), length_scale / 2, length_scale
        )
        # Divide each vector by its cosine threshold, so a dot product of at least 1 indicates a candidate.
        self._vectors = np.ascontiguousarray(
            _l2_normalize(space.project(passages)) / self._needed[:, None], np.float32
        )
        self._runs, self._run_origins = _build_ngram_index(
            self._words, settings.run_words
        )

    def leaks_in(
        self, documents: Ragged
    ) -> list[tuple[int, int | None, float, float, bool]]:
        """Return the best verified match per document and item as (row, item id, cosine, overlap, answer found)."""
        best_matches: dict[tuple[int, int], tuple[float, bool, float]] = {}
        for rows, items, starts, cosines in self._candidates(documents):
            mask = self._have_enough_words(documents, rows, items, starts)
            for row, item, start, cosine in zip(
                *(array[mask].tolist() for array in (rows, items, starts, cosines))
            ):
                if result := self._confirm(documents[row], item, start):
                    best_matches[row, item] = max(
                        best_matches.get((row, item), ()), (*result, cosine)
                    )
        retrieved_pairs = set(best_matches)
        for row, item, start, offset in self._excerpts(documents):
            if (row, item) not in retrieved_pairs:
                result = self._confirm(documents[row], item, start, quoted=True)
                cosine = self._cosine(
                    documents[row][start + offset :], self._words[item][offset:]
                )
                best_matches[row, item] = max(
                    best_matches.get((row, item), ()), (*result, cosine)
                )
        return [
            (row, self._ids[item], cosine, overlap, answer_found)
            for (row, item), (overlap, answer_found, cosine) in best_matches.items()
        ]

    def _candidates(self, documents: Ragged) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield candidate arrays: document rows, item indices, implied item starts in the documents, and cosines."""
        if not len(self._origins):
            return
        stride = self._size // 2
        half_passages = split_passages(documents, stride, spare=1)
        projected = self._space.project(half_passages.values)
        doc_indices = half_passages.owners
        nonempty_indices = np.flatnonzero(half_passages.values[:, 0])
        batch_size = max(_COSINE_BATCH_SIZE // len(self._vectors), 64)
        pending = []
        num_pending = 0
        for batch_start in range(0, len(nonempty_indices), batch_size):
            indices = nonempty_indices[batch_start : batch_start + batch_size]
            scores = (
                self._vectors
                @ _l2_normalize(projected[indices] + projected[indices + 1]).T
            )
            passages, columns = np.divmod(np.flatnonzero(scores >= 1), len(indices))
            pending.append(
                (
                    indices[columns],
                    passages,
                    scores[passages, columns] * self._needed[passages],
                )
            )
            num_pending += len(passages)
            if num_pending >= _CANDIDATE_BATCH_SIZE or batch_start + batch_size >= len(
                nonempty_indices
            ):
                indices, passages, cosines = map(np.concatenate, zip(*pending))
                rows, (items, offsets) = doc_indices[indices], self._origins[passages].T
                yield rows, items, (
                    indices - half_passages.bounds[rows]
                ) * stride - offsets, cosines
                pending, num_pending = [], 0

    def _excerpts(self, documents: Ragged) -> Iterator[tuple[int, int, int, int]]:
        """Yield exact n-gram matches as (row, item, implied item start in the document, n-gram offset in the item)."""
        ngrams = hash_ngrams(documents, self._settings.run_words)
        ngram_ids = Ragged(
            lookup_vocabulary_indices(self._runs, ngrams.values), ngrams.bounds
        )
        for row in np.flatnonzero(
            ngram_ids.count(ngram_ids.values < len(self._runs))
        ).tolist():
            positions = np.flatnonzero(ngram_ids[row] < len(self._runs))
            matched_ids, first_idx = np.unique(
                ngram_ids[row][positions], return_index=True
            )
            postings = self._run_origins.take(matched_ids)
            items, offsets = postings.values.T
            matches = np.column_stack(
                [items, positions[first_idx][postings.owners] - offsets, offsets]
            )
            for excerpt in matches[
                np.unique(matches[:, :2], axis=0, return_index=True)[1]
            ].tolist():
                yield row, *excerpt

    def _cosine(self, first: np.ndarray, second: np.ndarray) -> float:
        """Return the cosine similarity between the leading passages of two texts."""
        passages = np.array(
            [
                np.pad(text[: self._size], (0, self._size))[: self._size]
                for text in (first, second)
            ]
        )
        return float(np.dot(*_l2_normalize(self._space.project(passages))))

    def _have_enough_words(
        self, documents: Ragged, rows: np.ndarray, items: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Prefilter candidates by unordered word overlap in the surrounding window, an upper bound on LCS length."""
        window_starts = np.maximum(starts - self._size, 0)
        sizes = (
            np.minimum(
                starts + self._words.sizes[items] + self._size, documents.sizes[rows]
            )
            - window_starts
        )
        overlap_counts = np.zeros(len(rows))
        for chunk in split_by_size(sizes + _PRESENCE_SLOTS, 1 << 20):
            window_words = documents.values[
                ranges(
                    documents.bounds[rows[chunk]] + window_starts[chunk], sizes[chunk]
                )
            ]
            item_words = self._words.take(items[chunk])
            bitmap = np.zeros((len(item_words), _PRESENCE_SLOTS), bool)
            bitmap[
                np.repeat(np.arange(len(item_words)), sizes[chunk]),
                window_words & _PRESENCE_SLOTS - 1,
            ] = True
            overlap_counts[chunk] = item_words.count(
                bitmap[item_words.owners, item_words.values & _PRESENCE_SLOTS - 1]
            )
        return (
            overlap_counts >= self._settings.answer_discount * self._words_needed[items]
        )

    def _confirm(
        self, document: np.ndarray, item: int, start: int, quoted: bool = False
    ) -> tuple[float, bool] | None:
        settings = self._settings
        words = self._words[item]
        answer = self._answers[item]
        stop = start + len(words) + self._size
        window_words = document[max(start - self._size, 0) : stop]
        num_matched = lcs_length(words.tolist(), window_words.tolist())
        threshold = 0 if quoted else self._words_needed[item]
        if num_matched < settings.answer_discount * threshold:
            return None
        answer = answer if len(answer) else words[-settings.closing_words :]
        answer_found = (
            answer.tobytes()
            in document[max(start - self._size, 0) : stop + len(answer)].tobytes()
        )
        return (
            (num_matched / len(words), answer_found)
            if answer_found or num_matched >= threshold
            else None
        )


def _build_ngram_index(items: Ragged, ngram_size: int) -> tuple[np.ndarray, Ragged]:
    """Build an inverted index: sorted word n-gram hashes and, for each, its (item, first offset) postings."""
    ngrams = hash_ngrams(items, ngram_size)
    rows = ngrams.owners
    keys, first_idx = np.unique(
        np.column_stack([ngrams.values, rows.view(np.uint64)]),
        axis=0,
        return_index=True,
    )
    hashes, counts = np.unique(keys[:, 0], return_counts=True)
    return hashes, Ragged.of_sizes(
        np.column_stack([rows[first_idx], first_idx - ngrams.bounds[rows[first_idx]]]),
        counts,
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors
        / np.sqrt(np.einsum("ij,ij->i", vectors, vectors) + np.float32(1e-20))[:, None]
    )
