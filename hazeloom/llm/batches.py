"""Apply NumPy functions to DataFrames in size-bounded Arrow batches and materialize the results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from hazeloom.execution import materialize, ship_library
from hazeloom.llm.worker_memory import task_memory
from hazeloom.operators.sampling import draw
from hazeloom.session import setting

SLICE_BYTES = 1 << 21
# Fixed per-row overhead added to the text size, so batches of very short rows stay bounded too.
ROW_BYTES = 128
MAX_BROADCAST_KEYS = 2_000_000

Columns = Sequence[pa.Array | np.ndarray | list]


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
    keep: bool = False,
) -> DataFrame:
    """Pass each partition to ``func`` in batches of about ``SLICE_BYTES``. It must yield columns matching ``schema``.

    Unless ``keep`` is set, the worker first evicts anything previously cached by ``get_or_build_cached``.
    """
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with task_memory(keep):
            for columns in func(
                chunk for batch in batches for chunk in _split_batch(batch)
            ):
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(columns, arrow_schema, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def annotate(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Columns],
    schema: str,
    carry: Sequence[str],
) -> DataFrame:
    """For each row, return the ``carry`` columns followed by those that ``func`` computes from ``input_cols``.

    A computed column replaces a passthrough column of the same name. All other columns are ignored, whatever their name.
    """
    new_schema = StructType.fromDDL(schema)
    carry_cols = [name for name in carry if name.lower() not in new_schema.names]
    read_cols = list(dict.fromkeys([*carry_cols, *input_cols]))
    aliased_df = df.select(
        [column(name).alias(f"_{i}") for i, name in enumerate(read_cols)]
    )
    carry_fields = [
        StructField(field.name, field.dataType)
        for field in aliased_df.schema.fields[: len(carry_cols)]
    ]

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield [
                *batch.columns[: len(carry_cols)],
                *func(*[batch[read_cols.index(name)] for name in input_cols]),
            ]

    return map_slices(
        aliased_df, add_columns, StructType(carry_fields + new_schema.fields)
    ).toDF(*carry_cols, *new_schema.names)


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and immediately delete its shuffle files, which can be as large as the corpus."""
    with setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return materialize(df)


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``keys_df`` has at most ``MAX_BROADCAST_KEYS`` rows.

    Triggers a count, and expects a materialized table with one or two id columns. Spark's auto-broadcast
    threshold is far lower, but the alternative here is to shuffle the full text of the corpus.
    """
    return F.broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def bounded_sample(
    df: DataFrame, key: Column | str, size: int, population: int | None = None
) -> DataFrame:
    """Sample at most ``size`` distinct rows by hashing ``key``. ``population`` defaults to the row count of ``df``.

    Most rows are filtered out first, since a sort and limit alone would send ``size`` rows per task to one node.
    """
    population = df.count() if population is None else population
    random_value = draw(key, "sample")
    return (
        df.where(random_value * population < 2 * size + 100)
        .distinct()
        .orderBy(random_value)
        .limit(size)
    )


def align_slices_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by integer ``keys`` so that no group spans batches. Group sizes must be bounded."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_start = int(np.flatnonzero(group_start_mask(batch, keys))[-1])
        if last_start or (
            pending and any(pending[-1][key][-1] != batch[key][0] for key in keys)
        ):
            yield pa.concat_batches([*pending, batch.slice(0, last_start)])
            pending = []
        pending.append(batch.slice(last_start))
    if pending:
        yield pa.concat_batches(pending)


def group_start_mask(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a boolean mask marking the first row and each row whose keys differ from the previous row's."""
    is_start = np.zeros(len(batch), bool)
    is_start[:1] = True
    for key in keys:
        values = batch[key].to_numpy()
        is_start[1:] |= values[1:] != values[:-1]
    return is_start


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total size, excluding the last item, is less than ``limit``."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    row_sizes = np.full(len(batch), ROW_BYTES)
    for values in batch.columns:
        if values.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(values).fill_null(0).to_numpy()
    return (batch[row_slice] for row_slice in split_by_size(row_sizes, SLICE_BYTES))
