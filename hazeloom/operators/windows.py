"""Gap filling, lags and moving averages per station. All windows are measured in rows, not hours."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from hazeloom.functions.values import finite, finite_measures
from hazeloom.operators.series import Series
from hazeloom.schema import FIELDS, MEASURES

SERIES_ORDER = ("ts", "reading_id")
AVERAGE_SIZES = (24, 72)


def filter_with_station_and_time(readings_df: DataFrame) -> DataFrame:
    """Keep readings with a non-null station and timestamp, both of which a series requires."""
    return readings_df.where(F.col("station").isNotNull() & F.col("ts").isNotNull())


def build_station_series(
    readings_df: DataFrame, fields: Sequence[str] = FIELDS
) -> Series:
    """Build a per-station series of ``fields`` ordered by timestamp, then arrival. NaN and infinities become null."""
    value_cols = [
        finite(name).alias(name) if name in MEASURES else F.col(name) for name in fields
    ]
    valid_df = filter_with_station_and_time(readings_df).select(
        "reading_id", "station", "ts", *value_cols
    )
    return Series.of(valid_df, ["station"], SERIES_ORDER)


def lag_name(name: str, lag: int) -> str:
    return f"{name}_lag_{lag}"


def add_lags(series: Series, names: Sequence[str], lags: Sequence[int]) -> Series:
    """Add ``<name>_lag_<k>``, the value ``k`` rows earlier; null where there is no such row."""
    return series.look_back(max(lags), partial(_build_lag_columns, names, lags))


def fill_and_lag(
    series: Series,
    fill_cols: Sequence[str],
    lag_cols: Sequence[str],
    lags: Sequence[int],
    then_backward: bool = False,
) -> Series:
    """Fill nulls in ``fill_cols``, then add lags for the subset ``lag_cols``, as in ``add_lags``."""
    return series.fill_and_look_back(
        fill_cols, max(lags), partial(_build_lag_columns, lag_cols, lags), then_backward
    )


def _build_lag_columns(
    names: Sequence[str], lags: Sequence[int], window: WindowSpec
) -> dict[str, Column]:
    return {
        lag_name(name, lag): F.lag(name, lag).over(window)
        for name in names
        for lag in lags
    }


def add_moving_averages(
    series: Series, measure: str, window_sizes: Sequence[int], min_periods: int = 1
) -> Series:
    """Add a trailing ``avg_<size>`` that includes the current row. Nulls count toward the size but are not averaged."""

    def moving_average(window: WindowSpec, size: int) -> Column:
        frame = window.rowsBetween(1 - size, 0)
        average = F.avg(measure).over(frame)
        return (
            average
            if min_periods <= 1
            else F.when(F.count(measure).over(frame) >= min_periods, average)
        )

    return series.look_back(
        max(window_sizes) - 1,
        lambda window: {
            f"avg_{size}": moving_average(window, size) for size in window_sizes
        },
    )


def moving_averages(
    readings_df: DataFrame,
    measure: str = "pm25",
    window_sizes: Sequence[int] = AVERAGE_SIZES,
) -> DataFrame:
    """Return the moving averages of ``measure`` for every reading with a station and timestamp."""
    return add_moving_averages(
        build_station_series(readings_df, [measure]), measure, window_sizes
    ).rows()


def fill_gaps(readings_df: DataFrame) -> DataFrame:
    """Forward-fill, then backward-fill each field per station. ``filled`` counts the values imputed in each row."""
    null_count = sum(F.col(name).isNull().cast("int") for name in FIELDS)
    filled_df = (
        build_station_series(readings_df)
        .with_columns({"filled": null_count})
        .fill(FIELDS, then_backward=True)
        .rows()
    )
    return filled_df.withColumn("filled", F.col("filled") - null_count)


def build_fill_report(readings_df: DataFrame) -> DataFrame:
    """Count missing values per field before and after ``fill_gaps``.

    One non-null value is enough to fill a whole series, so nulls remain only for stations that never report
    a field. The report can therefore be computed from counts alone, without sorting.
    """
    valid_df = filter_with_station_and_time(readings_df).withColumns(finite_measures())
    station_counts_df = valid_df.groupBy("station").agg(
        F.count("*").alias("readings"), *[F.count(name).alias(name) for name in FIELDS]
    )
    return (
        station_counts_df.unpivot("readings", list(FIELDS), "column_name", "known")
        .groupBy("column_name")
        .agg(
            F.sum(F.col("readings") - F.col("known")).alias("missing_before"),
            F.sum(F.when(F.col("known") == 0, F.col("readings")).otherwise(0)).alias(
                "missing_after"
            ),
        )
    )
