"""Queries that replay a table through a streaming job in micro-batches and return the job's stored output."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hazeloom.execution import scratch_path
from hazeloom.operators.document_changes import change_history
from hazeloom.operators.documents import flatten
from hazeloom.operators.keyed import filter_by_batch_keys
from hazeloom.operators.relational import lookup_station_ids, with_observed_at
from hazeloom.queries.tables import (
    read_scratch_view,
    restore_source_files,
    list_delivery_files,
    train_serving_model,
    create_scratch_store,
)
from hazeloom.schema import (
    API_REQUESTS,
    DOCUMENT_OUTCOMES,
    FIELDS,
    READING_DOCS,
    READINGS,
    RELATIONAL_TABLES,
    STAGING_ROWS,
    STATIONS,
)
from hazeloom.sources.parquet import read_table
from hazeloom.sources.store import Store
from hazeloom.streaming import forecasts, ingest, monitors
from hazeloom.streaming.feeds import REPLAY_BATCHES, replay


def _replay_readings(
    spark: SparkSession,
    sf_dir: str,
    job: Callable[..., StreamingQuery],
    *arguments: str,
) -> None:
    replay(
        read_table(spark, sf_dir, READINGS),
        READINGS,
        "reading_id",
        lambda stream: job(stream, *arguments),
    )


def stream_csv_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage delivery files as they arrive and summarize the staged and rejected rows per file."""
    source_dir = restore_source_files(spark, sf_dir)
    store_path = scratch_path(spark, "store")
    files_per_batch = max(
        1, math.ceil(list_delivery_files(spark, sf_dir).count() / REPLAY_BATCHES)
    )
    ingest.start_staging_stream(
        spark, source_dir, store_path, files_per_batch
    ).awaitTermination()
    return ingest.summarize_staged_files(Store(spark, store_path))


def stream_upsert_staging(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert staging rows in micro-batches and return the stored readings that match their keys."""
    staging = read_table(spark, sf_dir, STAGING_ROWS)
    store_path = create_scratch_store(spark, sf_dir, *RELATIONAL_TABLES)
    replay(
        staging,
        STAGING_ROWS,
        "staging_id",
        lambda stream: ingest.merge_staged_rows(stream, store_path),
    )
    station_ids = lookup_station_ids(
        staging.select("station_name").distinct(),
        Store(spark, store_path).read(STATIONS),
    )
    staging_with_keys = with_observed_at(staging).join(station_ids, "station_name")
    return filter_by_batch_keys(
        read_scratch_view(spark, sf_dir, store_path),
        staging_with_keys,
        ["station_id", "observed_at"],
    ).select("station_name", "observed_at", "stored_id", "source_row_no", *FIELDS)


def stream_document_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply a stream of API requests and return each changed document's change count and final values."""
    requests = read_table(spark, sf_dir, API_REQUESTS)
    store_path = create_scratch_store(spark, sf_dir, READING_DOCS)
    replay(
        requests,
        API_REQUESTS,
        "request_id",
        lambda stream: ingest.apply_document_requests(stream, store_path),
    )
    store = Store(spark, store_path)
    return change_history(store.read(READING_DOCS), store.read(DOCUMENT_OUTCOMES))


def stream_insert_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert the first reading per station and timestamp as a document and return the flattened collection."""
    store_path = scratch_path(spark, "store")
    _replay_readings(spark, sf_dir, ingest.insert_readings, store_path)
    store = Store(spark, store_path)
    ingest.get_insertion_counts(store)
    documents = flatten(store.read(ingest.READING_DOCS_WITH_ID))
    return documents.select(
        "doc_key", "reading_id", "station", "time_text", "season", *FIELDS
    )


def stream_station_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream readings and return each station's latest reading, mean and peak PM2.5, and hazardous reading count."""
    store_path = scratch_path(spark, "store")
    _replay_readings(spark, sf_dir, monitors.track_station_status, store_path)
    return Store(spark, store_path).read(monitors.STATION_STATUS)


def stream_daily_guideline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream readings and return each station's daily mean PM2.5, classified against the WHO guideline."""
    store_path = scratch_path(spark, "store")
    _replay_readings(spark, sf_dir, monitors.track_daily_means, store_path)
    return Store(spark, store_path).read(monitors.DAILY_MEANS).drop("sum_pm25")


def stream_moving_averages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream readings and return each station's latest 24- and 72-row PM2.5 moving averages."""
    store_path = scratch_path(spark, "store")
    _replay_readings(spark, sf_dir, monitors.track_moving_averages, store_path)
    return Store(spark, store_path).read(monitors.CURRENT_MEANS).drop("recent")


def stream_forecasts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each reading with the saved model as it arrives and return the predictions."""
    output_path = scratch_path(spark, "forecasts")
    _replay_readings(
        spark,
        sf_dir,
        forecasts.forecast_arrivals,
        train_serving_model(spark, sf_dir),
        output_path,
    )
    return spark.read.parquet(f"{output_path}/predictions")
