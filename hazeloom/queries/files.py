"""Queries that ingest and profile the raw station files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeloom.execution import scratch_path
from hazeloom.operators.documents import flatten
from hazeloom.operators.ranking import assign_ids
from hazeloom.plans import exploration, loading
from hazeloom.queries.tables import (
    restore_source_files,
    list_delivery_files,
    create_scratch_store,
)
from hazeloom.schema import READING_DOCS, STAGING_ROWS
from hazeloom.sources import station_csv
from hazeloom.sources.inline import create_small_df
from hazeloom.sources.store import Store


def stage_csv_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage all source files and return the typed rows with their source file and line number."""
    location = scratch_path(spark, "store")
    loading.stage_files(spark, restore_source_files(spark, sf_dir), location)
    return Store(spark, location).read(STAGING_ROWS).drop("staging_id", "loaded_at")


def quarantine_csv_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lines that cannot be staged, with rejection reasons so they can be corrected."""
    return loading.quarantine_lines(
        spark, restore_source_files(spark, sf_dir), scratch_path(spark, "quarantine")
    )


def stack_csv_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union all CSV files into one table, even if their headers differ."""
    files = station_csv.read_csv_recursive(spark, restore_source_files(spark, sf_dir))
    return station_csv.parse_lines(files).drop("load_no", "line_text")


def infer_csv_schemas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each file's column types to reveal schema drift."""
    return station_csv.infer_types(
        station_csv.read_csv_recursive(spark, restore_source_files(spark, sf_dir))
    )


def explore_station_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the exploratory analysis on all files and return summary statistics for each measure."""
    return exploration.explore_files(
        spark, restore_source_files(spark, sf_dir), scratch_path(spark, "study")
    )["summary"]


def load_relational_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the source files into a new relational store and return its hourly view."""
    result = loading.load_relational_store(
        spark, restore_source_files(spark, sf_dir), scratch_path(spark, "store")
    )
    return result.view.drop("observation_id", "station_id")


def load_document_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the source files and return the collection with new documents flagged as ``inserted``."""
    location = create_scratch_store(spark, sf_dir, READING_DOCS)
    result = loading.load_document_store(
        spark, restore_source_files(spark, sf_dir), location
    )
    new_keys = result.inserted.select("doc_key", F.lit(True).alias("inserted"))
    return (
        flatten(result.collection)
        .join(new_keys, "doc_key", "left")
        .fillna({"inserted": False})
    )


def resume_document_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return load counts for three runs: a partial load of half the files, a resumed load and a rerun."""
    folder = restore_source_files(spark, sf_dir)
    location = create_scratch_store(spark, sf_dir, READING_DOCS)
    numbered_files, file_count = assign_ids(
        list_delivery_files(spark, sf_dir), ["source_file"], "file_no", after=0
    )
    cutoff_file = (
        numbered_files.where(F.col("file_no") > file_count // 2)
        .agg(F.min("source_file"))
        .first()[0]
    )
    runs = [
        (
            run_no,
            *loading.load_document_store(spark, folder, location, before=before).counts,
        )
        for run_no, before in enumerate([cutoff_file, None, None], start=1)
    ]
    return create_small_df(
        spark,
        runs,
        "run_no int, "
        + ", ".join(f"{name} bigint" for name in loading.LoadCounts._fields),
    )
