"""Ranking, sequential id assignment and top-k selection that avoid sorting a whole table in one task."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeloom.execution import materialize

SortOrder = Sequence[Column | str]

BLOCK_COL = "_block"
POSITION_COL = "_position"


def partition_sorted_blocks(
    df: DataFrame, order_by: SortOrder, num_blocks: int | None = None
) -> DataFrame:
    """Range-partition the rows into sorted blocks of roughly equal size, regardless of value distribution.

    ``_block`` is the partition id. ``_position`` increases monotonically across blocks and is consecutive
    within each one. The result is materialized so that a task retry cannot move a row to another block.
    """
    partitioned_df = (
        df.repartitionByRange(num_blocks, *order_by)
        if num_blocks
        else df.repartitionByRange(*order_by)
    )
    block_cols = {
        BLOCK_COL: F.spark_partition_id(),
        POSITION_COL: F.monotonically_increasing_id(),
    }
    return materialize(
        partitioned_df.sortWithinPartitions(*order_by).withColumns(block_cols)
    )


def assign_ids(
    df: DataFrame, order_by: SortOrder, id_col: str, after: int
) -> tuple[DataFrame, int]:
    """Assign sequential ids in sort order, starting at ``after + 1``. Return the DataFrame and the last id."""
    blocks_df = partition_sorted_blocks(df, order_by)
    block_stats = sorted(
        blocks_df.groupBy(BLOCK_COL).agg(F.count("*"), F.min(POSITION_COL)).collect()
    )
    start_ids = list(
        accumulate((row_count for _, row_count, _ in block_stats), initial=after + 1)
    )
    offset_by_block = {
        block: start_id - min_position
        for (block, _, min_position), start_id in zip(block_stats, start_ids)
    }
    offsets = [
        offset_by_block.get(block, 0)
        for block in range(max(offset_by_block, default=0) + 1)
    ]
    offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), F.col(BLOCK_COL)
    )
    return (
        blocks_df.withColumn(id_col, F.col(POSITION_COL) + offset).drop(
            BLOCK_COL, POSITION_COL
        ),
        start_ids[-1] - 1,
    )


def with_row_number(
    df: DataFrame, order_by: SortOrder, data_type: str = "int"
) -> DataFrame:
    """Add a unique, 1-based row number as ``place``. Scales to inputs of any size."""
    numbered_df, _ = assign_ids(df, order_by, "place", after=0)
    return numbered_df.withColumn("place", F.col("place").cast(data_type))


def with_row_number_single_partition(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add the row number ``place`` in one task. Use only on inputs bounded by a limit, the schema or the calendar."""
    return df.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def top(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows with their rank as ``place``. Each task emits only its local top ``k``."""
    return with_row_number_single_partition(df.orderBy(*order_by).limit(k), order_by)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows per key. Spark applies the limit before the shuffle, so hot keys are cheap."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= k)
