"""Shared query inputs: the tables in a data directory and the files, stores and model derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazeloom.execution import scratch_path
from hazeloom.models.forest import COMPACT_FOREST, ForestSettings
from hazeloom.operators.features import get_feature_names
from hazeloom.operators.relational import RelationalTables, build_hourly_view
from hazeloom.plans.training import save_forest
from hazeloom.schema import (
    CSV_LINES,
    FEATURE_LIST,
    FIELDS,
    OBSERVATIONS,
    READINGS,
    Table,
)
from hazeloom.sources.line_archive import restore_files
from hazeloom.sources.parquet import read_table, table_path
from hazeloom.sources.station_csv import SOURCE_FILE_PATTERN
from hazeloom.sources.store import Store


def read_relational_tables(spark: SparkSession, sf_dir: str) -> RelationalTables:
    return RelationalTables.read(lambda table: read_table(spark, sf_dir, table))


def read_feature_names(spark: SparkSession, sf_dir: str) -> list[str]:
    return get_feature_names(read_table(spark, sf_dir, FEATURE_LIST))


def train_serving_model(
    spark: SparkSession, sf_dir: str, settings: ForestSettings = COMPACT_FOREST
) -> str:
    """Train a random forest for forecasting, save it to a scratch directory and return the path."""
    model_dir = scratch_path(spark, "model")
    save_forest(
        read_table(spark, sf_dir, READINGS),
        read_feature_names(spark, sf_dir),
        settings,
        model_dir,
    )
    return model_dir


def restore_source_files(spark: SparkSession, sf_dir: str) -> str:
    """Restore the station files archived in ``csv_lines`` to a scratch directory and return the path."""
    return restore_files(read_table(spark, sf_dir, CSV_LINES))


def list_delivery_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct ``source_file`` names that match ``SOURCE_FILE_PATTERN``, excluding subdirectories."""
    source_files = read_table(spark, sf_dir, CSV_LINES).select("source_file").distinct()
    prefix, suffix = SOURCE_FILE_PATTERN.split("*")
    file_name = source_files.source_file
    return source_files.where(
        file_name.startswith(prefix)
        & file_name.endswith(suffix)
        & ~file_name.contains("/")
    )


def create_scratch_store(spark: SparkSession, sf_dir: str, *tables: Table) -> str:
    """Create a scratch store seeded with ``tables`` and return its path. The source tables are not modified."""
    store = Store(spark, scratch_path(spark, "store"))
    return store.adopt({table: table_path(sf_dir, table) for table in tables}).location


def read_scratch_view(spark: SparkSession, sf_dir: str, store_path: str) -> DataFrame:
    """Read a scratch store's hourly view, with ``stored_id`` set only for pre-existing observations."""
    view = build_hourly_view(RelationalTables.read(Store(spark, store_path).read))
    original_ids = read_table(spark, sf_dir, OBSERVATIONS).selectExpr(
        "observation_id", "observation_id AS stored_id"
    )
    joined = view.join(original_ids, "observation_id", "left")
    return joined.select(
        "station_id",
        "station_name",
        "observed_at",
        "stored_id",
        "source_row_no",
        *FIELDS,
    )
