"""Build and write the datasets used for model training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeloom.execution import materialize, scratch_path, scratch_scope
from hazeloom.operators import sampling, windows
from hazeloom.operators.features import (
    LABEL,
    build_station_index,
    build_feature_columns,
    training_features,
)
from hazeloom.operators.skew import salted_join
from hazeloom.session import setting
from hazeloom.sources.parquet import build_and_write_tables, write_table, write_vectors

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_filled_readings(readings: DataFrame, output: str) -> DataFrame:
    """Write gap-filled ``readings`` and a before/after ``missing`` value report. Return the filled readings."""
    builders = {
        "readings": lambda: windows.fill_gaps(readings),
        "missing": lambda: windows.build_fill_report(readings),
    }
    with scratch_scope(readings.sparkSession):
        return build_and_write_tables(readings.sparkSession, builders, output)[
            "readings"
        ]


def build_feature_table(readings: DataFrame, output: str) -> DataFrame:
    """Write ``features``, the ``stations`` index and a report of ``missing`` values before and after filling.

    The final set of stations is known only after the features are built. The station index is therefore
    stored in a lookup table and joined at read time, which avoids writing the large table twice.
    """
    spark = readings.sparkSession
    builders = {
        "features": lambda: training_features(readings),
        "missing": lambda: windows.build_fill_report(readings),
    }
    with scratch_scope(spark):
        features = build_and_write_tables(spark, builders, output)["features"]
        stations = write_table(build_station_index(features), f"{output}/stations")
    return _with_station_index(features, stations)


def read_feature_table(spark: SparkSession, location: str) -> DataFrame:
    return _with_station_index(
        spark.read.parquet(f"{location}/features"),
        spark.read.parquet(f"{location}/stations"),
    )


def _with_station_index(features: DataFrame, stations: DataFrame) -> DataFrame:
    return salted_join(features, stations, ["station"], ["reading_id"]).select(
        *features.columns, "station_index"
    )


def write_random_split(features: DataFrame, output: str) -> DataFrame:
    """Write a random train/validation/test split to ``sets`` and its row counts to ``sizes``."""
    return _write_splits(sampling.split_at_random(features), output)


def write_time_split(features: DataFrame, output: str) -> DataFrame:
    """Write three chronological splits to ``sets``, their cutoffs to ``cuts`` and row counts to ``sizes``."""
    with scratch_scope(features.sparkSession):
        features = materialize(features)
        cutoffs = write_table(sampling.compute_time_cutoffs(features), f"{output}/cuts")
        return _write_splits(sampling.split_by_time(features, cutoffs), output)


def _write_splits(df: DataFrame, output: str) -> DataFrame:
    splits = write_table(df, f"{output}/sets", partition_by=["split"])
    write_table(
        splits.groupBy("split").agg(F.count("*").alias("rows")), f"{output}/sizes"
    )
    return splits


def prepare_examples(readings: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Build and split features once, returning ``reading_id``, ``split``, ``actual`` (the label) and ``features``.

    Only this table stays on disk. Intermediate shuffle and sort files are cleaned up before training starts.
    """
    spark = readings.sparkSession
    path = scratch_path(spark, "examples")
    with scratch_scope(spark), setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        examples = sampling.split_at_random(training_features(readings)).withColumn(
            "actual", F.col(LABEL)
        )
        output_columns = ["reading_id", "split", "actual", "features"]
        return write_vectors(
            examples,
            path,
            "features",
            build_feature_columns(feature_names, "float"),
            output_columns,
        )
