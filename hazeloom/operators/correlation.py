"""Pearson correlation matrices and lagged correlations between measures."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeloom.functions.aggregates import pearson
from hazeloom.functions.values import is_finite
from hazeloom.operators.ranking import top_per_key
from hazeloom.operators.windows import add_lags, lag_name, build_station_series
from hazeloom.sources.inline import create_small_df


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the row count (``pairs``) and Pearson ``r`` for every ordered column pair, where both are finite.

    Each row is exploded into column pairs and partially aggregated within its task. This keeps the aggregate
    narrow enough for code generation, and only one row per pair is shuffled from a task or broadcast.
    """
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    n_cols = len(columns)
    pair_no = F.col("pair_no")
    exploded = (
        df.select(
            F.array(*[F.col(name).cast("double") for name in columns]).alias("values")
        )
        .select(
            "values",
            F.explode(F.lit([a * n_cols + b for a, b in index_pairs])).alias("pair_no"),
        )
        .select(
            pair_no,
            F.get("values", (pair_no / n_cols).cast("int")).alias("x"),
            F.get("values", pair_no % n_cols).alias("y"),
        )
    )
    pair_stats = (
        exploded.where(is_finite("x") & is_finite("y"))
        .groupBy(pair_no)
        .agg(F.count("*").alias("pairs"), pearson("x", "y").alias("r"))
    )
    matrix_cells = create_small_df(
        df.sparkSession,
        [
            (min(a, b) * n_cols + max(a, b), columns[a], columns[b])
            for a in range(n_cols)
            for b in range(n_cols)
        ],
        "pair_no int, measure_a string, measure_b string",
    )
    on_diagonal = (F.col("measure_a") == F.col("measure_b")) & F.col("r").isNotNull()
    return matrix_cells.join(F.broadcast(pair_stats), "pair_no", "left").select(
        "measure_a",
        "measure_b",
        F.zeroifnull("pairs").alias("pairs"),
        F.when(on_diagonal, 1.0).otherwise(F.col("r")).alias("r"),
    )


def lagged_correlations(
    readings: DataFrame,
    target: str = "pm25",
    predictor: str = "wspm",
    max_lag: int = 24,
) -> DataFrame:
    """Correlate ``target`` with ``predictor`` lagged by 1 to ``max_lag`` rows, per station, rounded to 2 decimals."""
    lags = range(1, max_lag + 1)
    columns = list(dict.fromkeys([target, predictor]))
    lagged = add_lags(build_station_series(readings, columns), [predictor], lags).rows()
    lag_values = F.array(*[lag_name(predictor, lag) for lag in lags])
    exploded = lagged.select(
        "station", target, F.posexplode(lag_values).alias("lag_index", "earlier")
    )
    is_complete = F.col(target).isNotNull() & F.col("earlier").isNotNull()
    paired = exploded.select(
        "station",
        (F.col("lag_index") + 1).alias("lag_rows"),
        F.when(is_complete, F.col(target)).alias("x"),
        F.when(is_complete, F.col("earlier")).alias("y"),
    )
    return paired.groupBy("station", "lag_rows").agg(
        F.count("x").alias("pairs"), F.bround(pearson("x", "y"), 2).alias("r")
    )


def strongest_lags(correlations: DataFrame, k: int = 5) -> DataFrame:
    """Return each station's top ``k`` lags by absolute correlation, breaking ties by the shorter lag."""
    non_null = correlations.where(F.col("r").isNotNull())
    ranked = top_per_key(non_null, ["station"], [F.abs("r").desc(), "lag_rows"], k)
    return ranked.select("station", "place", "lag_rows", "r")
