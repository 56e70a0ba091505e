"""Pack tokenized documents into training sequences with best-two-fit bin packing (Friesen and Langston, 1991)."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeloom.llm.batches import (
    ROW_BYTES,
    SLICE_BYTES,
    Columns,
    split_by_size,
    map_slices,
)
from hazeloom.llm.ragged import Ragged
from hazeloom.llm.tokens import DocumentEncoder

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
# With more pools than this, each task packs multiple pools sequentially.
MAX_TASKS = 100_000


class _Piece(NamedTuple):
    doc_id: int | None
    number: int
    start: int
    ids: np.ndarray


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    end_id: int = 0,
    pool_bytes: int = 1 << 24,
) -> DataFrame:
    """Pack each document's token ids, followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split: the first piece holds the remainder and the rest are
    full. Returns one row per piece with its ``ids`` as little-endian unsigned 32-bit integers, its ``start``
    in the document, its ``sequence_id`` and its ``offset`` in that sequence. Pieces in a sequence are contiguous.

    Documents are hash-partitioned into pools of about ``pool_bytes`` of text, and each pool is packed
    independently. A pool fills thousands of sequences, so the wasted space is negligible. The result does not
    depend on the order or partitioning of the input.

    A null or empty text is encoded as just ``end_id``. Duplicate rows and rows with a null id are packed like
    any other. Empty input returns no pieces, and extra columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    encoder = DocumentEncoder(documents.sparkSession, tokenizer, end_id)
    texts = documents.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text").cast("long") + ROW_BYTES)).first()[0]
        or 1
    )
    num_pools = math.ceil(total_bytes / pool_bytes)
    row_hash = F.xxhash64("doc_id", "text")
    pooled = texts.withColumn("pool", F.pmod(row_hash, F.lit(num_pools)).cast("int"))
    partitioned = pooled.repartitionById(min(num_pools, MAX_TASKS), "pool")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sequence_counts: dict[int, int] = defaultdict(int)
        for pool, pieces in _iter_pools(batches, encoder, capacity, pool_bytes):
            sequences = best_two_fit([len(piece.ids) for piece in pieces], capacity)
            sizes = np.array(
                [
                    sum(pieces[item].ids.nbytes + ROW_BYTES for item in items)
                    for items in sequences
                ]
            )
            for chunk in split_by_size(sizes, SLICE_BYTES):
                yield _pieces_to_columns(
                    pieces,
                    sequences[chunk],
                    first_id=(pool << 32) + sequence_counts[pool] + chunk.start,
                )
            sequence_counts[pool] += len(sequences)

    return map_slices(
        partitioned.sortWithinPartitions("pool", row_hash, "doc_id"),
        pack_partition,
        PIECES_SCHEMA,
        keep=True,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus the ``doc_ids`` and ``offsets`` for an attention mask."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into bins and return each bin as a list of indices into ``lengths``.

    Each bin is filled greedily with the largest item that fits. If it then holds multiple items and has space
    left, its smallest item is swapped for the best-fitting pair of unpacked items, if that fills the bin better.
    """
    unpacked = _ItemsByLength(lengths)
    bins = []
    while unpacked.lengths:
        items, free_space = [], capacity
        while length := unpacked.largest_within(free_space):
            items.append(unpacked.take(length))
            free_space -= length
        if free_space and len(items) > 1:
            smallest = lengths[items[-1]]
            if pair := unpacked.tightest_pair(
                more_than=smallest, at_most=smallest + free_space
            ):
                unpacked.put(items.pop(), smallest)
                items += [unpacked.take(length) for length in pair]
        bins.append(items)
    return bins


class _ItemsByLength:
    """Unpacked items, indexed by length."""

    def __init__(self, lengths: Sequence[int]):
        self._items: dict[int, list[int]] = defaultdict(list)
        self.lengths: list[int] = []
        for item, length in enumerate(lengths):
            self.put(item, length)

    def put(self, item: int, length: int) -> None:
        if not self._items[length]:
            insort(self.lengths, length)
        self._items[length].append(item)

    def take(self, length: int) -> int:
        if len(self._items[length]) == 1:
            del self.lengths[bisect_left(self.lengths, length)]
        return self._items[length].pop()

    def largest_within(self, max_length: int) -> int:
        index = bisect_right(self.lengths, max_length)
        return self.lengths[index - 1] if index else 0

    def tightest_pair(self, more_than: int, at_most: int) -> tuple[int, int] | None:
        best = None
        low = 0
        high = bisect_right(self.lengths, at_most) - 1
        while low <= high and more_than < at_most:
            short = self.lengths[low]
            long = self.lengths[high]
            if short + long > at_most:
                high -= 1
                continue
            if short + long > more_than and (low < high or len(self._items[short]) > 1):
                best, more_than = (long, short), short + long
            low += 1
        return best


def _iter_pools(
    batches: Iterator[pa.RecordBatch],
    encoder: DocumentEncoder,
    capacity: int,
    pool_bytes: int,
) -> Iterator[tuple[int, list[_Piece]]]:
    """Yield the pieces of each pool. A pool skewed by a heavily duplicated row is yielded in multiple chunks."""
    current_pool, pieces, buffered_bytes = None, [], 0
    for batch in batches:
        for pool, doc_id, ids in zip(
            batch["pool"].to_pylist(),
            batch["doc_id"].to_pylist(),
            encoder(batch["text"]),
        ):
            if pieces and (pool != current_pool or buffered_bytes > 2 * pool_bytes):
                yield current_pool, pieces
                pieces, buffered_bytes = [], 0
            current_pool = pool
            buffered_bytes += ids.nbytes + ROW_BYTES
            for piece_index, stop in enumerate(
                range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
            ):
                start = max(stop - capacity, 0)
                pieces.append(_Piece(doc_id, piece_index, start, ids[start:stop]))
    if pieces:
        yield current_pool, pieces


def _pieces_to_columns(
    pieces: list[_Piece], sequences: list[list[int]], first_id: int
) -> Columns:
    doc_ids, piece_indices, starts, ids = zip(
        *(pieces[item] for items in sequences for item in items)
    )
    tokens = Ragged.of_rows(ids)
    sequence_ids = np.repeat(
        first_id + np.arange(len(sequences)), [len(items) for items in sequences]
    )
    offsets = [
        offset
        for items in sequences
        for offset in accumulate((len(pieces[i].ids) for i in items[:-1]), initial=0)
    ]
    return [
        doc_ids,
        piece_indices,
        starts,
        tokens.sizes,
        tokens.to_binary(),
        sequence_ids,
        offsets,
    ]
