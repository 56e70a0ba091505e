"""Exploratory data analysis: build profile tables from a directory tree of station files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeloom.execution import materialize, scratch_scope
from hazeloom.operators import correlation, distribution, quality, trends, windows
from hazeloom.schema import FIELDS, MEASURES
from hazeloom.sources import station_csv
from hazeloom.sources.inline import create_small_df
from hazeloom.sources.parquet import build_and_write_tables, write_tables

log = logging.getLogger(__name__)

HISTOGRAM_BINS = 60


def explore_files(
    spark: SparkSession, folder: str, output: str
) -> dict[str, DataFrame]:
    """Union all CSV files under the folder, write their profile tables and return the tables by name."""
    with scratch_scope(spark):
        files = station_csv.read_csv_recursive(spark, folder)
        readings = materialize(station_csv.to_readings(files))
        input_counts = (files.headers.count(), readings.count())
        log.info("read %d files with %d rows", *input_counts)
        tables = profile_readings(readings, output)
    derived = {
        "input_size": create_small_df(
            spark, [input_counts], "files bigint, rows bigint"
        ),
        "summary": _summary(
            tables["statistics"], tables["correlations"], rows=input_counts[1]
        ),
        "strongest_wind_lags": correlation.strongest_lags(tables["wind_lags"]),
    }
    return tables | write_tables(derived, output)


def profile_readings(readings: DataFrame, output: str) -> dict[str, DataFrame]:
    """Write distribution, correlation, seasonality and trend tables for the readings."""
    return build_and_write_tables(
        readings.sparkSession,
        {
            "statistics": lambda: distribution.describe(readings, MEASURES),
            "wind_lags": lambda: correlation.lagged_correlations(readings),
            "moving_averages": lambda: windows.moving_averages(readings),
            "correlations": lambda: correlation.correlation_matrix(readings, MEASURES),
            "histograms": lambda: distribution.histograms(
                readings, MEASURES, HISTOGRAM_BINS
            ),
            "station_means": lambda: trends.station_means(readings),
            "missing": lambda: quality.missing_report(
                readings, ["station", "ts", *FIELDS]
            ),
            "monthly_means": lambda: trends.monthly_means(readings),
            "station_monthly_means": lambda: trends.monthly_means(
                windows.filter_with_station_and_time(readings), by=["station"]
            ),
            "hourly_profile": lambda: trends.hourly_profile(readings),
            "weekday_profile": lambda: trends.weekday_profile(readings),
        },
        output,
    )


def _summary(statistics: DataFrame, correlations: DataFrame, rows: int) -> DataFrame:
    pm25_correlations = correlations.where(F.col("measure_a") == "pm25").select(
        F.col("measure_b").alias("measure"), F.col("r").alias("r_pm25")
    )
    stat_columns = [
        name for name in statistics.columns if name not in ("measure", "present")
    ]
    return statistics.join(pm25_correlations, "measure").select(
        "measure",
        "present",
        (rows - F.col("present")).alias("missing"),
        *stat_columns,
        "r_pm25",
    )
