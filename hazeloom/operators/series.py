"""Ordered window operations that stay parallel under key skew.

A standard window sends all rows of a key to one task. ``Series`` does that only for keys with few enough
rows. Hot keys are split into consecutive blocks, and each block receives the state it needs from the
preceding blocks: the last non-null values, a running total or a few overlap rows. The result is identical
to that of a standard window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazeloom.execution import materialize
from hazeloom.operators.ranking import (
    BLOCK_COL,
    POSITION_COL,
    SortOrder,
    partition_sorted_blocks,
    top_per_key,
)

# Keys with at most MIN_BLOCK_ROWS rows are never split. This session setting overrides the threshold.
MIN_BLOCK_ROWS_SETTING = "spark.hazeloom.series.minBlockRows"
MIN_BLOCK_ROWS = 50_000
TARGET_BLOCK_ROWS = 2_000_000
# Bounds every broadcast in this module: there are fewer hot keys than blocks, and at most two summaries
# per block. Beyond this limit, block size grows instead of block count.
MAX_BLOCKS = 100_000
# Use more partitions if spark.sql.shuffle.partitions would give a task more than this many rows to sort.
ROWS_PER_SORT = 500_000

_SERIES_COL = "_series"
_OVERLAP_COL = "_borrowed"


@dataclass(frozen=True)
class Series:
    """Rows in a total order within each key. Build one with ``of``, chain steps and finish with ``rows``."""

    window: WindowSpec
    short: DataFrame
    long: DataFrame | None = None
    total: int = 0

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> Series:
        """Count rows per key and split hot keys into blocks. Without keys, all rows are treated as one hot key.

        ``df`` is scanned more than once, so pass a table or a plan that is cheap to recompute.
        """
        window = Window.partitionBy(*keys).orderBy(*order_by)
        if not keys:
            return cls(
                window,
                df.limit(0),
                partition_sorted_blocks(df.withColumn(_SERIES_COL, F.lit(0)), order_by),
            )

        key_counts_df = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
        total_rows, max_key_rows = key_counts_df.agg(
            F.sum("_rows"), F.max("_rows")
        ).first()
        spark = df.sparkSession
        target_blocks = max(
            4 * spark.sparkContext.defaultParallelism,
            (total_rows or 0) // TARGET_BLOCK_ROWS,
        )
        min_block_rows = int(
            spark.conf.get(MIN_BLOCK_ROWS_SETTING, str(MIN_BLOCK_ROWS))
        )
        block_rows = max(
            min_block_rows, (total_rows or 0) // min(target_blocks, MAX_BLOCKS) + 1
        )
        if (max_key_rows or 0) <= block_rows:
            return cls(window, _repartition_for_sort(df, keys, total_rows or 0))

        hot_keys_df = materialize(
            key_counts_df.where(F.col("_rows") > block_rows).select(
                F.monotonically_increasing_id().alias(_SERIES_COL),
                *[F.col(key).alias(f"_{key}") for key in keys],
            )
        )
        join_condition = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
        short_series_df = df.join(F.broadcast(hot_keys_df), join_condition, "left_anti")
        long_series_df = df.join(F.broadcast(hot_keys_df), join_condition).select(
            *df.columns, _SERIES_COL
        )
        blocks_df = partition_sorted_blocks(
            long_series_df, [_SERIES_COL, *order_by], total_rows // block_rows + 1
        )
        return cls(
            window,
            _repartition_for_sort(short_series_df, keys, total_rows),
            blocks_df,
            total_rows,
        )

    def rows(self) -> DataFrame:
        if self.long is None:
            return self.short
        return self.short.unionByName(
            self.long.drop(_SERIES_COL, BLOCK_COL, POSITION_COL)
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Series:
        """Apply a row-wise transformation. ``func`` must preserve any columns it does not use."""
        return self._next(func(self.short), func)

    def with_columns(self, columns: Mapping[str, Column]) -> Series:
        return self.transform(lambda df: df.withColumns(dict(columns)))

    def fill(self, columns: Sequence[str], then_backward: bool = False) -> Series:
        """Forward-fill nulls, then backward-fill any that remain if ``then_backward`` is set."""
        return self._carry(columns, Window.currentRow, then_backward)

    def previous_known(self, output_col: str, value: Column) -> Series:
        """Add the last non-null ``value`` strictly before the current row."""
        return self.with_columns({output_col: value})._carry(
            [output_col], -1, then_backward=False
        )

    def running_total(self, output_col: str, value: Column) -> Series:
        """Add the cumulative sum of ``value`` within each key, including the current row."""

        def cumulative_sum(window: WindowSpec) -> Column:
            return F.sum(value).over(_cumulative_window(window, Window.currentRow))

        def transform_blocks(df: DataFrame) -> DataFrame:
            block_totals_df = df.groupBy(_SERIES_COL, BLOCK_COL).agg(
                F.sum(value).alias("_total")
            )
            preceding_total = F.zeroifnull(
                F.sum("_total").over(_cumulative_window(_cross_block_window(), -1))
            )
            offsets_df = block_totals_df.select(
                _SERIES_COL, BLOCK_COL, preceding_total.alias("_before")
            )
            joined_df = df.join(
                F.broadcast(offsets_df), [_SERIES_COL, BLOCK_COL], "left"
            )
            return (
                self._by_block(joined_df)
                .withColumn(
                    output_col,
                    F.col("_before") + cumulative_sum(_within_block_window()),
                )
                .drop("_before")
            )

        return self._next(
            self.short.withColumn(output_col, cumulative_sum(self.window)),
            transform_blocks,
        )

    def look_back(
        self,
        lookback_rows: int,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
    ) -> Series:
        """Add window columns, such as lags or moving averages, that use at most ``lookback_rows`` preceding rows."""

        def transform_blocks(df: DataFrame) -> DataFrame:
            tails_df = top_per_key(
                df,
                [_SERIES_COL, BLOCK_COL],
                [F.desc(POSITION_COL)],
                lookback_rows,
                "_back",
            ).drop("_back")
            padded_df = df.unionByName(
                _build_overlap_rows(tails_df, lookback_rows), allowMissingColumns=True
            )
            return _drop_overlap_rows(
                self._by_block(padded_df).withColumns(
                    build_columns(_within_block_window())
                )
            )

        return self._next(
            self.short.withColumns(build_columns(self.window)), transform_blocks
        )

    def fill_and_look_back(
        self,
        fill_cols: Sequence[str],
        lookback_rows: int,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        then_backward: bool,
    ) -> Series:
        """Apply ``fill`` and then ``look_back`` over the filled columns, shuffling and sorting the blocks only once.

        Each block is summarized as its last ``lookback_rows`` rows, preceded by one row holding the last non-null
        values before them. Forward-filling these summaries produces the overlap rows for later blocks, which
        also carry all the fill state those blocks need.
        """

        def forward_fill(window: WindowSpec) -> dict[str, Column]:
            return {
                name: F.last(name, ignorenulls=True).over(
                    _cumulative_window(window, Window.currentRow)
                )
                for name in fill_cols
            }

        def first_non_null(name: str, window: WindowSpec) -> Column:
            return F.first(name, ignorenulls=True).over(
                _cumulative_window(window, Window.unboundedFollowing)
            )

        def transform_blocks(df: DataFrame) -> DataFrame:
            tail_boundaries_df = df.groupBy(_SERIES_COL, BLOCK_COL).agg(
                (F.max(POSITION_COL) - lookback_rows).alias("_body_end")
            )
            series_window = Window.partitionBy(_SERIES_COL).orderBy(POSITION_COL)
            first_values = F.struct(
                *[
                    first_non_null(f"_first_{name}", series_window).alias(name)
                    for name in fill_cols
                ]
            )
            summaries_df = materialize(
                df.join(F.broadcast(tail_boundaries_df), [_SERIES_COL, BLOCK_COL])
                .withColumn("_summary", F.greatest(POSITION_COL, "_body_end"))
                .groupBy(_SERIES_COL, BLOCK_COL, "_body_end", "_summary")
                .agg(*_first_last_aggregates(fill_cols))
                .withColumnsRenamed(
                    {"_summary": POSITION_COL}
                    | {f"_last_{name}": name for name in fill_cols}
                )
                .withColumns(forward_fill(series_window) | {"_firsts": first_values})
                .where(F.col(POSITION_COL) > F.col("_body_end"))
                .select(_SERIES_COL, BLOCK_COL, POSITION_COL, *fill_cols, "_firsts")
            )
            padded_df = df.unionByName(
                _build_overlap_rows(summaries_df, lookback_rows),
                allowMissingColumns=True,
            )
            fill_exprs = forward_fill(_within_block_window())
            if then_backward:
                # Sentinel rows carry the series' first non-null values. They sort last in each block, so no lag reads them.
                sentinel_position = F.lit(2**63 - 1).alias(POSITION_COL)
                overlap_flag = F.lit(True).alias(_OVERLAP_COL)
                padded_df = padded_df.unionByName(
                    summaries_df.select(
                        _SERIES_COL,
                        BLOCK_COL,
                        "_firsts",
                        sentinel_position,
                        overlap_flag,
                    ),
                    True,
                )
            padded_df = self._by_block(padded_df)
            if then_backward:
                padded_df = padded_df.withColumns(
                    fill_exprs
                    | {"_firsts": first_non_null("_firsts", _within_block_window())}
                )
                fill_exprs = {
                    name: F.coalesce(name, F.col("_firsts")[name]) for name in fill_cols
                }
            return _drop_overlap_rows(
                padded_df.withColumns(fill_exprs)
                .drop("_firsts")
                .withColumns(build_columns(_within_block_window()))
            )

        short_series_df = (
            replace(self, long=None)
            .fill(fill_cols, then_backward)
            .look_back(lookback_rows, build_columns)
            .short
        )
        return self._next(short_series_df, transform_blocks)

    def _carry(
        self, columns: Sequence[str], frame_end: int, then_backward: bool
    ) -> Series:
        def build_fill_expr(
            window: WindowSpec, end: int, forward_col: str, backward_col: str
        ) -> Column:
            last_value = F.last(forward_col, ignorenulls=True).over(
                _cumulative_window(window, end)
            )
            if not then_backward:
                return last_value
            # Only leading nulls remain, so backward-fill them with the first non-null value of the series.
            full_frame = _cumulative_window(window, Window.unboundedFollowing)
            return F.coalesce(
                last_value, F.first(backward_col, ignorenulls=True).over(full_frame)
            )

        def transform_blocks(df: DataFrame) -> DataFrame:
            summaries_df = df.groupBy(_SERIES_COL, BLOCK_COL).agg(
                *_first_last_aggregates(columns)
            )
            seed_values = F.struct(
                *[
                    build_fill_expr(
                        _cross_block_window(), -1, f"_last_{name}", f"_first_{name}"
                    ).alias(name)
                    for name in columns
                ]
            )
            seeds_df = summaries_df.select(
                _SERIES_COL, BLOCK_COL, seed_values.alias("_seed")
            )
            frame = _cumulative_window(_within_block_window(), frame_end)
            fill_exprs = {
                name: F.coalesce(
                    F.last(name, ignorenulls=True).over(frame), F.col("_seed")[name]
                )
                for name in columns
            }
            seeded_df = df.join(F.broadcast(seeds_df), [_SERIES_COL, BLOCK_COL], "left")
            return self._by_block(seeded_df).withColumns(fill_exprs).drop("_seed")

        fill_exprs = {
            name: build_fill_expr(self.window, frame_end, name, name)
            for name in columns
        }
        return self._next(self.short.withColumns(fill_exprs), transform_blocks)

    def _next(
        self,
        short_series_df: DataFrame,
        transform_blocks: Callable[[DataFrame], DataFrame],
    ) -> Series:
        return replace(
            self,
            short=short_series_df,
            long=None if self.long is None else transform_blocks(self.long),
        )

    def _by_block(self, df: DataFrame) -> DataFrame:
        return _repartition_for_sort(df, [_SERIES_COL, BLOCK_COL], self.total)


def _repartition_for_sort(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition if sorting ``row_count`` rows needs more partitions. A window on the same keys reuses the shuffle."""
    num_partitions = math.ceil(row_count / ROWS_PER_SORT)
    if num_partitions <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df
    return df.repartition(num_partitions, *keys)


def _first_last_aggregates(columns: Sequence[str]) -> list[Column]:
    """Build the ``_last_<name>`` and ``_first_<name>`` aggregates for each column, ignoring nulls."""
    return [
        agg_func(name, F.when(F.col(name).isNotNull(), F.col(POSITION_COL))).alias(
            f"_{prefix}_{name}"
        )
        for prefix, agg_func in (("last", F.max_by), ("first", F.min_by))
        for name in columns
    ]


def _build_overlap_rows(tails_df: DataFrame, lookback_rows: int) -> DataFrame:
    """Replicate each block's last rows to every later block that needs them. A lookback may span several blocks."""
    series_window = Window.partitionBy(_SERIES_COL)
    last_target_block = F.coalesce(
        F.lead(BLOCK_COL, lookback_rows).over(series_window.orderBy(POSITION_COL)),
        F.max(BLOCK_COL).over(series_window),
    )
    return (
        tails_df.withColumn("_reach", last_target_block)
        .where(F.col("_reach") > F.col(BLOCK_COL))
        .withColumn(BLOCK_COL, F.explode(F.sequence(F.col(BLOCK_COL) + 1, "_reach")))
        .withColumn(_OVERLAP_COL, F.lit(True))
        .drop("_reach")
    )


def _drop_overlap_rows(padded_df: DataFrame) -> DataFrame:
    return padded_df.where(F.col(_OVERLAP_COL).isNull()).drop(_OVERLAP_COL)


def _within_block_window() -> WindowSpec:
    return Window.partitionBy(_SERIES_COL, BLOCK_COL).orderBy(POSITION_COL)


def _cross_block_window() -> WindowSpec:
    return Window.partitionBy(_SERIES_COL).orderBy(BLOCK_COL)


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
