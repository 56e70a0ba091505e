"""Means of a measure by month, hour, weekday and station, and the latest reading per station."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeloom.functions.times import day_name
from hazeloom.functions.values import finite, finite_measures
from hazeloom.operators.keyed import last_per_key
from hazeloom.operators.ranking import with_row_number
from hazeloom.operators.windows import SERIES_ORDER, filter_with_station_and_time
from hazeloom.schema import FIELDS


def _compute_group_means(
    readings_df: DataFrame, measure: str, *group_cols: Column | str
) -> DataFrame:
    value = finite(measure)
    timestamped_df = readings_df.where(F.col("ts").isNotNull())
    return timestamped_df.groupBy(*group_cols).agg(
        F.count(value).alias("readings"), F.avg(value).alias(f"avg_{measure}")
    )


def monthly_means(
    readings_df: DataFrame, measure: str = "pm25", by: Sequence[str] = ()
) -> DataFrame:
    """Resample to monthly means, labeled by month end. Empty months within a series get a null mean."""
    month_no = F.col("month_no")
    means_df = _compute_group_means(
        readings_df,
        measure,
        *by,
        (F.year("ts") * 12 + F.month("ts") - 1).alias("month_no"),
    )
    range_end = F.lead(month_no).over(Window.partitionBy(*by).orderBy(month_no)) - 1
    month_ranges_df = means_df.withColumn("until", F.coalesce(range_end, month_no))
    calendar_df = month_ranges_df.withColumn(
        "shown", F.explode(F.sequence(month_no, "until"))
    )
    output_month = F.col("shown")
    return calendar_df.select(
        *by,
        F.last_day(
            F.make_date(
                (output_month / 12).cast("int"), output_month % 12 + 1, F.lit(1)
            )
        ).alias("month_end"),
        F.when(output_month == month_no, F.col("readings"))
        .otherwise(0)
        .alias("readings"),
        F.when(output_month == month_no, F.col(f"avg_{measure}")).alias(
            f"avg_{measure}"
        ),
    )


def hourly_profile(readings_df: DataFrame, measure: str = "pm25") -> DataFrame:
    """Return the mean of ``measure`` for each hour of the day."""
    return _compute_group_means(readings_df, measure, F.hour("ts").alias("hour_of_day"))


def weekday_profile(readings_df: DataFrame, measure: str = "pm25") -> DataFrame:
    """Return the mean of ``measure`` for each day of the week (Monday is 0)."""
    means_df = _compute_group_means(
        readings_df, measure, F.weekday("ts").alias("day_of_week")
    )
    return means_df.select(
        "day_of_week",
        day_name("day_of_week").alias("day_name"),
        "readings",
        f"avg_{measure}",
    )


def station_means(readings_df: DataFrame, measure: str = "pm25") -> DataFrame:
    """Rank all stations by mean ``measure``, highest first. Stations with no valid values rank last."""
    mean_col = f"avg_{measure}"
    valid_df = readings_df.where(F.col("station").isNotNull())
    means_df = valid_df.groupBy("station").agg(F.avg(finite(measure)).alias(mean_col))
    return with_row_number(means_df, [F.desc_nulls_last(mean_col), "station"]).select(
        "station", "place", mean_col
    )


def latest_per_station(readings_df: DataFrame) -> DataFrame:
    """Return the latest reading for each station.

    ``newest_overall`` flags the latest reading across all stations, breaking ties by greatest station name.
    """
    valid_df = filter_with_station_and_time(readings_df)
    latest_station_df = (
        valid_df.orderBy(F.desc("ts"), F.desc("station")).limit(1).select("station")
    )
    latest_df = last_per_key(valid_df, ["station"], SERIES_ORDER).withColumns(
        finite_measures()
    )
    is_latest_overall = F.col("station") == latest_station_df.scalar()
    return latest_df.select(
        "station",
        "reading_id",
        "ts",
        *FIELDS,
        is_latest_overall.alias("newest_overall"),
    )
