"""Streaming ingestion into the stores, using the same logic as the batch jobs.

Existing records are looked up in the store rather than kept in streaming state. No watermark is needed, so
duplicates and corrections are handled correctly however late they arrive.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeloom.execution import materialize
from hazeloom.filesystem import Location
from hazeloom.functions.values import finite_measures
from hazeloom.operators.documents import build_new_documents
from hazeloom.operators.keyed import union_all
from hazeloom.operators.pruning import collect_day_ranges
from hazeloom.operators.windows import filter_with_station_and_time
from hazeloom.plans.changes import compute_document_changes
from hazeloom.plans.loading import compute_merge_changes, compute_staging_changes
from hazeloom.schema import (
    READING_DOCS,
    REJECTED_LINES,
    REJECTED_READINGS,
    STAGING_ROWS,
)
from hazeloom.sources.station_csv import SOURCE_FILE_PATTERN
from hazeloom.sources.store import ChangeSet, Store
from hazeloom.sources.text_lines import read_named_files
from hazeloom.streaming.sinks import write_stream_to_store

log = logging.getLogger(__name__)

# The document collection, extended with the ID of each document's source reading.
READING_DOCS_WITH_ID = replace(
    READING_DOCS, ddl=f"{READING_DOCS.ddl}, reading_id bigint"
)
_READINGS_RECEIVED = "readings_offered"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def start_staging_stream(
    spark: SparkSession,
    folder: str,
    location: str,
    files_per_batch: int = 1_000,
    pattern: str = SOURCE_FILE_PATTERN,
    every: str | None = None,
) -> StreamingQuery:
    """Stage each new file in the landing directory exactly once. Files must be complete when they appear.

    The stream carries only file names, at most ``files_per_batch`` per micro-batch. Files are read as in a batch load.
    """
    root = Location(spark, folder)
    if not root.exists():
        raise FileNotFoundError(f"no folder at {folder}")
    # The default maxFileAge would skip files that arrive with a modification time more than a week old.
    options = {
        "maxFileAge": "36500d",
        "maxFilesPerTrigger": files_per_batch,
        "recursiveFileLookup": True,
    }
    files_df = spark.readStream.load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA, pathGlobFilter=pattern, **options
    )
    relative_path = F.regexp_replace(
        "path", rf"^[^/]*+(?://[^/]*+)?(?:/[^/]++){{{root.depth()}}}/", ""
    )

    def compute_changes(store: Store, batch_df: DataFrame) -> ChangeSet:
        return compute_staging_changes(
            store,
            read_named_files(spark, folder, [row.name for row in batch_df.collect()]),
        )

    file_names_df = files_df.select(relative_path.alias("name")).where(
        ~F.col("name").contains("/")
    )
    return write_stream_to_store(
        file_names_df, location, "deliveries", compute_changes, every
    )


def summarize_staged_files(store: Store) -> DataFrame:
    """Return per-file counts of staged rows, rejected lines and missing PM2.5 values, with a PM2.5 control total."""
    staged_df = store.read(STAGING_ROWS).select("source_file", "staging_id", "pm25")
    rejected_df = store.read(REJECTED_LINES).select("source_file", "reason")
    return (
        union_all([staged_df, rejected_df])
        .groupBy("source_file")
        .agg(
            F.count("staging_id").alias("staged"),
            F.count("reason").alias("rejected"),
            (F.count("staging_id") - F.count("pm25")).alias("missing_pm25"),
            F.sum("pm25").alias("sum_pm25"),
        )
    )


def merge_staged_rows(
    staging: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Merge a stream of staged rows into the four relational tables. Redelivered rows never overwrite corrections."""

    def compute_changes(store: Store, batch_df: DataFrame) -> ChangeSet:
        return compute_merge_changes(store, materialize(batch_df), newest_wins=True)

    return write_stream_to_store(
        staging, location, "staged_rows", compute_changes, every
    )


def apply_document_requests(
    requests: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Apply a stream of create, update and delete requests to the document collection. They must arrive in order."""
    return write_stream_to_store(
        requests,
        location,
        "requests",
        lambda store, batch_df: compute_document_changes(store, materialize(batch_df)),
        every,
    )


def insert_readings(
    readings: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Insert the first reading per station and timestamp as a document, and quarantine readings missing either key."""

    def compute_changes(store: Store, batch_df: DataFrame) -> ChangeSet:
        batch_df = materialize(batch_df)
        valid_df = filter_with_station_and_time(batch_df).withColumns(finite_measures())
        documents_df = build_new_documents(
            store.read_days(READING_DOCS_WITH_ID, collect_day_ranges(valid_df, "ts")),
            valid_df,
            "reading_id",
        )
        reason = F.when(F.col("station").isNull(), "no_station").when(
            F.col("ts").isNull(), "no_time"
        )
        rejected_df = batch_df.withColumn("reason", reason).where(
            F.col("reason").isNotNull()
        )
        return ChangeSet(
            append={READING_DOCS_WITH_ID: documents_df, REJECTED_READINGS: rejected_df},
            marks={
                _READINGS_RECEIVED: store.marks.get(_READINGS_RECEIVED, 0)
                + valid_df.count()
            },
        )

    return write_stream_to_store(readings, location, "readings", compute_changes, every)


class InsertionCounts(NamedTuple):
    inserted: int
    skipped: int


def get_insertion_counts(store: Store) -> InsertionCounts:
    """Return how many valid readings ``insert_readings`` has inserted and skipped so far."""
    inserted_count = (
        store.read(READING_DOCS_WITH_ID).where(F.col("reading_id").isNotNull()).count()
    )
    counts = InsertionCounts(
        inserted_count, store.marks.get(_READINGS_RECEIVED, 0) - inserted_count
    )
    log.info("readings offered to %s: %s", store.location, counts)
    return counts
