"""Load station files into the relational store and the document collection."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hazeloom.execution import materialize, run_concurrently, scratch_scope
from hazeloom.functions.times import time_from_parts
from hazeloom.operators.documents import build_new_documents
from hazeloom.operators.pruning import collect_day_ranges
from hazeloom.operators.relational import (
    IdHighWaterMarks,
    RelationalTables,
    build_hourly_view,
    merge_staging,
    register_stations,
)
from hazeloom.schema import (
    OBSERVATIONS,
    READING_DOCS,
    REJECTED_LINES,
    STAGING_ROWS,
    STATIONS,
    TIME_PARTS,
    LATEST_STAGED_ROWS,
)
from hazeloom.sources import station_csv
from hazeloom.sources.parquet import write_table
from hazeloom.sources.station_csv import SOURCE_FILE_PATTERN
from hazeloom.sources.store import ChangeSet, Store
from hazeloom.sources.text_lines import TextFiles

log = logging.getLogger(__name__)

_LAST_STAGED_ID_KEY = "last_staging_id"
_LAST_MERGED_ID_KEY = "last_merged_staging_id"


def get_high_water_marks(store: Store) -> IdHighWaterMarks:
    """Return the highest IDs the store has assigned, scanning its tables only if no marks are recorded yet."""
    if all(name in store.marks for name in IdHighWaterMarks._fields):
        return IdHighWaterMarks(
            *[store.marks[name] for name in IdHighWaterMarks._fields]
        )
    return IdHighWaterMarks.scan(RelationalTables.read(store.read))


def compute_staging_changes(store: Store, files: TextFiles) -> ChangeSet:
    """Build a change set that appends valid lines to staging and quarantines the rest."""
    last_staged_id = store.marks.get(_LAST_STAGED_ID_KEY, 0)
    validated = materialize(station_csv.validate_lines(files))
    return ChangeSet(
        append={STAGING_ROWS: station_csv.staging_rows(validated, last_staged_id)},
        upsert={REJECTED_LINES: station_csv.rejected_lines(validated)},
        marks={_LAST_STAGED_ID_KEY: last_staged_id + files.line_count},
    )


def stage_files(
    spark: SparkSession, folder: str, location: str, pattern: str = SOURCE_FILE_PATTERN
) -> int:
    """Stage the source files and return the staged row count. Not idempotent: a rerun stages them again."""
    store = Store(spark, location)
    with scratch_scope(spark):
        store.commit(
            compute_staging_changes(
                store, station_csv.read_source_files(spark, folder, pattern)
            )
        )
    staged_count = store.rows_written[STAGING_ROWS]
    log.info("staged %d rows from %s", staged_count, folder)
    return staged_count


def quarantine_lines(
    spark: SparkSession, folder: str, output: str, pattern: str = SOURCE_FILE_PATTERN
) -> DataFrame:
    """Write the lines that staging would reject, without staging anything."""
    with scratch_scope(spark):
        validated = station_csv.validate_lines(
            station_csv.read_source_files(spark, folder, pattern)
        )
        return write_table(station_csv.rejected_lines(validated), output)


def import_readings(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Import all station files under the folder into one readings table for analysis and training."""
    with scratch_scope(spark):
        return write_table(
            station_csv.to_readings(station_csv.read_csv_recursive(spark, folder)),
            output,
        )


def add_stations(staging: DataFrame, location: str) -> DataFrame:
    """Assign IDs to staged station names that are not yet in the store and return the added stations."""
    store = Store(staging.sparkSession, location)
    high_water_marks = get_high_water_marks(store)
    with scratch_scope(store.spark):
        registered = register_stations(
            store.read(STATIONS),
            staging,
            "staging_id",
            high_water_marks.last_station_id,
        )
        updated_marks = high_water_marks._replace(
            last_station_id=registered.last_id
        )._asdict()
        return store.commit(
            ChangeSet(append={STATIONS: registered.added}, marks=updated_marks)
        ).append[STATIONS]


def compute_merge_changes(
    store: Store, staging: DataFrame, newest_wins: bool = False
) -> ChangeSet:
    """Build the change set for a staged batch, reading stored observations only for the days it covers.

    With ``newest_wins``, the highest ``staging_id`` across such batches wins, even if one is late or redelivered.
    """
    observed_at = time_from_parts(*TIME_PARTS)
    day_ranges, high_water_marks = run_concurrently(
        store.spark,
        lambda: collect_day_ranges(staging, observed_at),
        lambda: get_high_water_marks(store),
    )
    latest_staged = (
        store.read_days(LATEST_STAGED_ROWS, day_ranges) if newest_wins else None
    )
    return merge_staging(
        store.read(STATIONS),
        store.read_days(OBSERVATIONS, day_ranges),
        staging,
        high_water_marks,
        latest_staged,
    )


def upsert_staging_batch(staging: DataFrame, location: str) -> None:
    """Idempotently upsert a staged batch into the four relational tables."""
    store = Store(staging.sparkSession, location)
    with scratch_scope(store.spark):
        store.commit(compute_merge_changes(store, staging))


def merge_staged(spark: SparkSession, location: str) -> Store:
    """Merge pending rows from the store's staging table and return the updated store."""
    store = Store.existing(spark, location)
    pending = store.read(STAGING_ROWS).where(
        F.col("staging_id") > store.marks.get(_LAST_MERGED_ID_KEY, 0)
    )
    with scratch_scope(spark):
        store.commit(
            compute_merge_changes(store, pending)
            | ChangeSet(
                marks={_LAST_MERGED_ID_KEY: store.marks.get(_LAST_STAGED_ID_KEY, 0)}
            )
        )
    return store


class RelationalLoadResult(NamedTuple):
    staged: int
    view: DataFrame


def load_relational_store(
    spark: SparkSession, folder: str, location: str, pattern: str = SOURCE_FILE_PATTERN
) -> RelationalLoadResult:
    """Stage and merge the folder's source files, along with any unmerged rows from earlier runs."""
    staged_count = stage_files(spark, folder, location, pattern)
    store = merge_staged(spark, location)
    return RelationalLoadResult(
        staged_count, build_hourly_view(RelationalTables.read(store.read))
    )


class LoadCounts(NamedTuple):
    """Document load metrics: ``total`` valid lines (``inserted`` + ``skipped``) and ``set_aside`` rejected lines."""

    total: int
    inserted: int
    skipped: int
    set_aside: int
    collection_size: int


class DocumentLoadResult(NamedTuple):
    counts: LoadCounts
    inserted: DataFrame
    collection: DataFrame


def load_document_store(
    spark: SparkSession,
    folder: str,
    location: str,
    pattern: str = SOURCE_FILE_PATTERN,
    before: str | None = None,
) -> DocumentLoadResult:
    """Insert a document for each valid line whose key is not yet in the collection. Reruns are idempotent.

    If ``before`` is set, only files whose names sort before it are loaded, so a backfill can run in batches.
    """
    store = Store(spark, location)
    with scratch_scope(spark):
        files = station_csv.require_files(
            station_csv.read_source_files(spark, folder, pattern), folder
        )
        if before is not None:
            files = files.where(F.col("source_file") < before)
        reason = F.when(F.col("station").isNull(), "no_station").when(
            F.col("ts").isNull(), "impossible_time"
        )
        parsed = station_csv.parse_lines(files).withColumn(
            "ts", time_from_parts(*TIME_PARTS)
        )
        parsed, valid_row_metrics = (
            station_csv.with_rejection_reason(parsed, reason).drop("remark"),
            Observation(),
        )
        parsed = materialize(
            parsed.observe(
                valid_row_metrics, F.count_if(F.col("reason").isNull()).alias("rows")
            )
        )
        valid_rows = parsed.where(F.col("reason").isNull())
        documents = build_new_documents(
            store.read_days(READING_DOCS, collect_day_ranges(valid_rows, "ts")),
            valid_rows,
            "load_no",
        )
        committed = store.commit(
            ChangeSet(
                append={READING_DOCS: documents},
                upsert={REJECTED_LINES: station_csv.rejected_lines(parsed)},
            )
        )
    total = valid_row_metrics.get["rows"]
    inserted = store.rows_written[READING_DOCS]
    collection = store.read(READING_DOCS)
    counts = LoadCounts(
        total,
        inserted,
        total - inserted,
        store.rows_written[REJECTED_LINES],
        collection.count(),
    )
    log.info("loaded %s: %s", folder, counts)
    return DocumentLoadResult(counts, committed.append[READING_DOCS], collection)
