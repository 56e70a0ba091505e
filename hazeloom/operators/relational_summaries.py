"""Data quality checks and summaries for the relational store. Each joins only the tables it needs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeloom.functions.aggregates import exact_mean
from hazeloom.functions.times import month_label
from hazeloom.operators.keyed import union_all
from hazeloom.operators.ranking import top, with_row_number_single_partition
from hazeloom.operators.relational import RelationalTables
from hazeloom.schema import POLLUTANTS, WEATHER


def count_table_rows(tables: RelationalTables) -> DataFrame:
    return union_all(
        df.agg(F.lit(table_name).alias("table_name"), F.count("*").alias("row_count"))
        for table_name, df in tables._asdict().items()
    )


def count_nulls(tables: RelationalTables) -> DataFrame:
    """Count the nulls in each pollutant and weather column, directly from its table."""
    return union_all(
        df.agg(
            *[F.count_if(F.col(name).isNull()).alias(name) for name in columns]
        ).unpivot([], list(columns), "column_name", "missing")
        for df, columns in (
            (tables.pollutant_readings, POLLUTANTS),
            (tables.weather_readings, WEATHER),
        )
    )


def aggregate_pm25_totals(
    observations_df: DataFrame, pollutants_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the exact PM2.5 sum (``total``) and non-null count (``values``) by ``station_id``, ``month`` or both.

    This is the only large join in the summaries, so a report runs it once and reuses the result.
    """
    with_month_df = observations_df.withColumn(
        "month", F.trunc(F.col("observed_at").cast("date"), "month")
    )
    grouped = with_month_df.join(pollutants_df, "observation_id").groupBy(*group_cols)
    return grouped.agg(F.sum("pm25").alias("total"), F.count("pm25").alias("values"))


def top_stations(totals_df: DataFrame, stations_df: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` stations with the highest rounded mean PM2.5."""
    means_df = totals_df.groupBy("station_id").agg(
        exact_mean("total", "values").alias("avg_pm25")
    )
    station_means_df = means_df.join(stations_df, "station_id").select(
        "station_name", "avg_pm25"
    )
    return top(
        station_means_df, [F.desc_nulls_last("avg_pm25"), "station_name"], k
    ).select("place", *station_means_df.columns)


def monthly_trend(totals_df: DataFrame) -> DataFrame:
    """Return the mean PM2.5 for each calendar month with observations, numbered chronologically."""
    means_df = totals_df.groupBy("month").agg(
        exact_mean("total", "values").alias("avg_pm25")
    )
    numbered_df = with_row_number_single_partition(means_df, ["month"])
    return numbered_df.select(
        month_label("month").alias("month_bucket"), "place", "avg_pm25"
    )


def top_wind_directions(weather_df: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most frequent wind directions, normalized to upper case."""
    non_null_df = weather_df.where(F.col("wd").isNotNull())
    counts_df = non_null_df.groupBy(F.upper("wd").alias("wd")).agg(
        F.count("*").alias("frequency")
    )
    return top(counts_df, [F.desc("frequency"), "wd"], k).select(
        "place", "wd", "frequency"
    )
