"""Deduplicate and filter rows by key."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the entire first row per key by ``order_cols``, preserving nulls, plus any ``extra_aggs``."""
    return _deduplicate_by_key(df, keys, F.min_by, order_cols, extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the entire last row per key by ``order_cols``, preserving nulls, plus any ``extra_aggs``."""
    return _deduplicate_by_key(df, keys, F.max_by, order_cols, extra_aggs)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    order_cols: Sequence[str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    # Use an aggregate instead of a window so each task reduces a hot key to one row before the shuffle.
    value_struct = F.struct(*[name for name in df.columns if name not in keys])
    deduplicated = df.groupBy(*keys).agg(
        agg_func(value_struct, F.struct(*order_cols)).alias("_row"), *extra_aggs
    )
    return deduplicated.select("*", "_row.*").drop("_row")


def filter_by_batch_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key occurs in the batch. Keys may be skewed in the batch, but not in ``stored``.

    Pre-filtering a large table this way before an outer or anti join avoids shuffling it: Spark
    broadcasts the keys of a small batch, and falls back to a shuffle join for a large one.
    """
    return stored.join(batch.select(*keys).distinct(), list(keys), "left_semi")


def filter_new_rows(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in ``stored``."""
    return batch.join(
        filter_by_batch_keys(stored.select(*keys), batch, keys), list(keys), "left_anti"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
