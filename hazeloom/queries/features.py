"""Queries for feature engineering and train/validation/test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazeloom.execution import materialize, scratch_path
from hazeloom.operators import features, sampling
from hazeloom.plans import datasets
from hazeloom.queries.lookups import fetch_requested_readings
from hazeloom.queries.tables import read_feature_names
from hazeloom.schema import FORECAST_REQUESTS, READINGS
from hazeloom.sources.parquet import read_table


def _build_training_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return features.training_features(read_table(spark, sf_dir, READINGS))


def fill_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forward-fill, then backward-fill, missing values in each station's readings."""
    return datasets.write_filled_readings(
        read_table(spark, sf_dir, READINGS), scratch_path(spark, "filled")
    )


def lag_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each reading's position in its time series and the lag-1 and lag-2 values of six measures."""
    return features.lag_features(read_table(spark, sf_dir, READINGS))


def encode_time_and_wind(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return calendar fields, cyclical time encodings and the wind vector for each reading."""
    cyclical_columns = ("hour_sin", "hour_cos", "month_sin", "month_cos")
    wind_columns = ("degrees", "lenient_degrees", "wind_u", "wind_v")
    encoded = features.encode_time_and_wind(read_table(spark, sf_dir, READINGS))
    return encoded.select(
        "reading_id",
        "hour_of_day",
        "day_of_week",
        "season",
        *cyclical_columns,
        *wind_columns,
    )


def build_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training table: fill gaps, encode time and wind, add lags and index stations."""
    return datasets.build_feature_table(
        read_table(spark, sf_dir, READINGS), scratch_path(spark, "features")
    )


def feature_tensors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training features as single-timestep float32 sequences in model input order."""
    return features.to_tensors(
        _build_training_features(spark, sf_dir), read_feature_names(spark, sf_dir)
    )


def split_random(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Randomly assign each row to a split: 80% train, 10% validation and 10% test."""
    splits = datasets.write_random_split(
        _build_training_features(spark, sf_dir), scratch_path(spark, "split")
    )
    return splits.select("reading_id", "station", "ts", "split")


def split_by_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each row to a chronological split, holding out the latest readings."""
    splits = datasets.write_time_split(
        _build_training_features(spark, sf_dir), scratch_path(spark, "split")
    )
    return splits.select("reading_id", "station", "ts", "split")


def bootstrap_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample about 150,000 rows with replacement from the training table for tuning."""
    training_rows = _build_training_features(spark, sf_dir).select(
        "reading_id", "station", features.LABEL
    )
    return sampling.bootstrap(materialize(training_rows))


def serving_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the ordered feature vector for each requested reading without using its history."""
    request_features = features.build_features_without_history(
        fetch_requested_readings(spark, sf_dir).where("found")
    )
    vector = features.build_feature_array(read_feature_names(spark, sf_dir))
    return request_features.select(
        "request_id", "station", "ts", vector.alias("features")
    )


def serving_features_with_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build numeric features for each requested reading, using its history for lags and forward fill."""
    requests = read_table(spark, sf_dir, FORECAST_REQUESTS)
    return features.build_request_features(
        requests, read_table(spark, sf_dir, READINGS)
    ).drop("station", "ts")
