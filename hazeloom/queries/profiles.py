"""Profiling queries for the readings table: data quality, distributions, seasonality and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazeloom.operators import correlation, distribution, quality, trends, windows
from hazeloom.plans.exploration import HISTOGRAM_BINS
from hazeloom.schema import FIELDS, MEASURES, READINGS
from hazeloom.sources.parquet import read_table


def missing_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing values per column, ranked from most to fewest."""
    return quality.missing_report(
        read_table(spark, sf_dir, READINGS), ["station", "ts", *FIELDS]
    )


def series_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each station's time range and hourly completeness, which row-based lags and averages rely on."""
    return quality.series_coverage(read_table(spark, sf_dir, READINGS))


def duplicate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find (station, ts) keys that occur more than once, as exact duplicates or as corrections."""
    return quality.repeated_readings(read_table(spark, sf_dir, READINGS))


def describe_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each measure."""
    return distribution.describe(read_table(spark, sf_dir, READINGS), MEASURES)


def station_quartiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quartiles of each measure per station."""
    readings_with_station = read_table(spark, sf_dir, READINGS).dropna(
        subset=["station"]
    )
    return distribution.approximate_quartiles(
        readings_with_station, MEASURES, by=["station"]
    )


def measure_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute an equal-width histogram for each measure."""
    return distribution.histograms(
        read_table(spark, sf_dir, READINGS), MEASURES, HISTOGRAM_BINS
    )


def measure_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate a smooth density curve for each measure to accompany its histogram."""
    return distribution.densities(read_table(spark, sf_dir, READINGS), MEASURES)


def correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each pair of measures over rows where both are present."""
    return correlation.correlation_matrix(read_table(spark, sf_dir, READINGS), MEASURES)


def lagged_wind_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correlate each station's PM2.5 with its wind speed at lags of 1 to 24 rows."""
    return correlation.lagged_correlations(read_table(spark, sf_dir, READINGS))


def strongest_wind_lags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each station's top five lags by absolute correlation between wind speed and PM2.5."""
    return correlation.strongest_lags(lagged_wind_correlation(spark, sf_dir))


def latest_per_station(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest reading per station and flag the latest overall."""
    return trends.latest_per_station(read_table(spark, sf_dir, READINGS))


def monthly_means_by_station(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute mean PM2.5 per station and calendar month, including months with no readings."""
    return trends.monthly_means(
        windows.filter_with_station_and_time(read_table(spark, sf_dir, READINGS)),
        by=["station"],
    )


def monthly_means_overall(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute mean PM2.5 per calendar month across all stations, to show the long-term trend."""
    return trends.monthly_means(read_table(spark, sf_dir, READINGS))


def hourly_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute mean PM2.5 by hour of day."""
    return trends.hourly_profile(read_table(spark, sf_dir, READINGS))


def weekday_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute mean PM2.5 by day of week."""
    return trends.weekday_profile(read_table(spark, sf_dir, READINGS))


def station_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all stations by mean PM2.5, including those with no PM2.5 values."""
    return trends.station_means(read_table(spark, sf_dir, READINGS))


def moving_averages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute trailing 24- and 72-row PM2.5 moving averages per station."""
    return windows.moving_averages(read_table(spark, sf_dir, READINGS))
