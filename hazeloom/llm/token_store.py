"""A tokenized corpus stored as wavelet-matrix shards, with decoding, random access, counting and search.

``<path>/shards`` holds one Zstandard-compressed Parquet file per shard, with a single row: the shard's
documents, alphabet, bit planes and rank directories. Spark's writer commits the files, so any file system is
supported and task retries leave no partial output. ``<path>/parts`` records the corpus offset at which each
write partition's shards start.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeloom.llm.batches import Columns, map_slices
from hazeloom.llm.ragged import Ragged
from hazeloom.llm.tokens import ID_TYPE, DocumentEncoder
from hazeloom.llm.wavelet import WaveletMatrix
from hazeloom.sources.inline import create_small_df

SHARDS_SCHEMA = (
    "part int, offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "alphabet binary, planes binary, ranks binary"
)
PARTS_SCHEMA = "part int, part_start long"
MAX_SHARD_DOCUMENTS = 1 << 17
_OCCURRENCE_BATCH_SIZE = 1 << 14


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int = 2,
    shard_tokens: int = 1 << 22,
) -> TokenStore:
    """Write each document's token ids, followed by ``eos_id``, to a new directory in ascending ``doc_id`` order.

    A shard is closed after the document that brings it to ``shard_tokens``, so documents are never split. A null
    or empty text is encoded as just ``eos_id``. Null ``doc_id`` values sort first, and rows with duplicate ids
    are all written, ordered by a hash of their text. Empty input produces a store with no shards, and extra
    columns are ignored.
    """
    spark = documents.sparkSession
    encoder = DocumentEncoder(spark, tokenizer_path, eos_id)
    texts = documents.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("tie"), "text"
    )
    ordered = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )

    def build_shards(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        offset = 0
        for doc_ids, token_ids in _iter_shard_contents(slices, encoder, shard_tokens):
            alphabet, symbols = _remap_ids_by_frequency(token_ids.values)
            matrix = WaveletMatrix.build(symbols)
            buffers = [
                array.tobytes() for array in (alphabet, matrix.planes, matrix.ranks)
            ]
            row = [
                TaskContext.get().partitionId(),
                offset,
                matrix.length,
                doc_ids,
                token_ids.sizes,
                *buffers,
            ]
            yield [[value] for value in row]
            offset += matrix.length

    options = {
        "maxRecordsPerFile": 1,
        "compression": "zstd",
        "parquet.enable.dictionary": False,
    }
    map_slices(ordered, build_shards, SHARDS_SCHEMA, keep=True).write.options(
        **options
    ).parquet(f"{path}/shards")
    part_sizes = sorted(
        spark.read.schema(SHARDS_SCHEMA)
        .parquet(f"{path}/shards")
        .groupBy("part")
        .sum("n_tokens")
        .collect()
    )
    part_starts = zip(
        (part for part, _ in part_sizes),
        accumulate((size for _, size in part_sizes), initial=0),
    )
    create_small_df(spark, part_starts, PARTS_SCHEMA).coalesce(1).write.parquet(
        f"{path}/parts"
    )
    return TokenStore(spark, path)


class TokenStore:
    """Reader for a token store. Positions are zero-based token offsets into the whole corpus."""

    def __init__(self, spark: SparkSession, path: str):
        # Small enough to broadcast: one row per write partition.
        parts = F.broadcast(spark.read.schema(PARTS_SCHEMA).parquet(f"{path}/parts"))
        shards = (
            spark.read.schema(SHARDS_SCHEMA)
            .parquet(f"{path}/shards")
            .join(parts, "part")
        )
        self._shards = shards.withColumn("start", F.col("part_start") + F.col("offset"))

    def documents(self) -> DataFrame:
        """Return every document with its ``start`` position and its ``ids`` as little-endian uint32 values."""

        def decode_shard(shard: _Shard) -> Iterator[Columns]:
            token_ids = Ragged(shard.alphabet[shard.matrix.decode()], shard.bounds)
            yield [
                shard.doc_ids,
                shard.start + shard.bounds[:-1],
                token_ids.sizes,
                token_ids.to_binary(),
            ]

        return self._ask(
            decode_shard, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the token at each distinct in-range position, without decoding any shard."""
        targets = np.unique(np.array(positions, np.int64))

        def lookup_tokens(shard: _Shard) -> Iterator[Columns]:
            shard_targets = targets[
                (targets >= shard.start) & (targets < shard.start + shard.matrix.length)
            ]
            yield [
                shard_targets,
                shard.alphabet[shard.matrix.access(shard_targets - shard.start)],
            ]

        first = F.col("start")
        last = F.col("start") + F.col("n_tokens") - 1
        contains_target = F.exists(
            F.lit(targets.tolist()).cast("array<long>"),
            lambda pos: pos.between(first, last),
        )
        return self._ask(lookup_tokens, "position long, token_id long", contains_target)

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the occurrences of each given token id in the corpus, using rank queries."""
        unique_ids = sorted(set(token_ids))

        def count_tokens(shard: _Shard) -> Iterator[Columns]:
            yield [unique_ids, [shard.find(token_id)[1] for token_id in unique_ids]]

        shard_counts = self._ask(count_tokens, "token_id long, occurrences long")
        return shard_counts.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return each ``position`` of a token with its ``doc_id`` and in-document ``offset``, using select queries."""

        def find_occurrences(shard: _Shard) -> Iterator[Columns]:
            symbol, count = shard.find(token_id)
            for start in range(0, count, _OCCURRENCE_BATCH_SIZE):
                positions = shard.matrix.select(
                    symbol, np.arange(start, min(start + _OCCURRENCE_BATCH_SIZE, count))
                )
                doc_indices = np.searchsorted(shard.bounds, positions, side="right") - 1
                yield [
                    shard.start + positions,
                    shard.doc_ids.take(doc_indices),
                    positions - shard.bounds[doc_indices],
                ]

        return self._ask(find_occurrences, "position long, doc_id long, offset long")

    def _ask(
        self,
        query: Callable[[_Shard], Iterable[Columns]],
        schema: str,
        predicate: Column | None = None,
    ) -> DataFrame:
        def query_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in slices:
                for row in batch.to_struct_array():
                    yield from query(_Shard.of(row))

        # Keep the worker's word cache: writes and reads often alternate, and the cache is slow to rebuild.
        return map_slices(
            self._shards if predicate is None else self._shards.where(predicate),
            query_partition,
            schema,
            keep=True,
        )


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    alphabet: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def of(cls, row: pa.StructScalar) -> _Shard:
        return cls(
            row["start"].as_py(),
            row["doc_ids"].values,
            np.concatenate([[0], row["doc_tokens"].values.to_numpy().cumsum()]),
            np.frombuffer(row["alphabet"].as_py(), ID_TYPE),
            WaveletMatrix.from_bytes(
                row["n_tokens"].as_py(), row["planes"].as_py(), row["ranks"].as_py()
            ),
        )

    def find(self, token_id: int) -> tuple[int, int]:
        """Return a token's shard-local symbol and occurrence count, or ``(0, 0)`` if it is absent."""
        for symbol in np.flatnonzero(self.alphabet == token_id).tolist():
            return symbol, int(self.matrix.rank(symbol, self.bounds[-1:])[0])
        return 0, 0


def _iter_shard_contents(
    slices: Iterator[pa.RecordBatch], encoder: DocumentEncoder, shard_tokens: int
) -> Iterator[tuple[list[int | None], Ragged]]:
    doc_ids, rows, n_tokens = [], [], 0
    for batch in slices:
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), encoder(batch["text"])
        ):
            doc_ids.append(doc_id)
            rows.append(token_ids)
            n_tokens += len(token_ids)
            if n_tokens >= shard_tokens or len(rows) >= MAX_SHARD_DOCUMENTS:
                yield doc_ids, Ragged.of_rows(rows)
                doc_ids, rows, n_tokens = [], [], 0
    if rows:
        yield doc_ids, Ragged.of_rows(rows)


def _remap_ids_by_frequency(token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Remap token ids to dense symbols in descending order of frequency, and return the alphabet and symbols.

    This needs fewer bit planes, and the upper planes compress well.
    """
    counts = np.bincount(token_ids)
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    id_to_symbol = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
    id_to_symbol[alphabet] = np.arange(len(alphabet))
    return alphabet.astype(ID_TYPE), id_to_symbol[token_ids]
