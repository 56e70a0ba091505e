"""Queries that validate and apply the log of single-record API requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeloom.execution import materialize, run_concurrently, scratch_path
from hazeloom.functions.values import double_measures
from hazeloom.operators.document_changes import compute_request_outcomes
from hazeloom.operators.documents import flatten
from hazeloom.operators.keyed import filter_by_batch_keys, union_all
from hazeloom.plans import changes
from hazeloom.queries.tables import read_scratch_view, create_scratch_store
from hazeloom.schema import (
    API_REQUESTS,
    DOCUMENT_BACKEND,
    DOCUMENT_OUTCOMES,
    FACT_TABLES,
    FIELDS,
    POLLUTANT_READINGS,
    READING_DOCS,
    RELATIONAL_BACKEND,
    RELATIONAL_OUTCOMES,
    RELATIONAL_TABLES,
    WEATHER_READINGS,
    Table,
)
from hazeloom.sources.parquet import read_table
from hazeloom.sources.payloads import (
    CHANGE_VERBS,
    CREATE,
    DELETE,
    READ,
    UPDATE,
    filter_requests,
    validate_requests,
)
from hazeloom.sources.store import Store


def validate_api_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each create and update request with its parsed record or rejection reason."""
    validated = changes.validate_records(
        read_table(spark, sf_dir, API_REQUESTS), scratch_path(spark, "validated")
    )
    return union_all(validated.values()).select(
        "request_id", "reason", "station", "ts", *FIELDS
    )


def replay_relational_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the logged relational changes in order and return the hourly view."""
    location = create_scratch_store(spark, sf_dir, *RELATIONAL_TABLES)
    changes.replay_relational(read_table(spark, sf_dir, API_REQUESTS), location)
    return read_scratch_view(spark, sf_dir, location).drop(
        "station_id", "source_row_no"
    )


def replay_document_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the logged document changes in order and return the flattened collection."""
    location = create_scratch_store(spark, sf_dir, READING_DOCS)
    return flatten(
        changes.replay_documents(
            read_table(spark, sf_dir, API_REQUESTS), location
        ).read(READING_DOCS)
    )


def document_request_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the outcome of each document request, including reads, when the full log is replayed."""
    requests = filter_requests(
        read_table(spark, sf_dir, API_REQUESTS), DOCUMENT_BACKEND, (*CHANGE_VERBS, READ)
    )
    return compute_request_outcomes(
        read_table(spark, sf_dir, READING_DOCS),
        materialize(validate_requests(requests)),
    )


def bulk_create_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply only the create requests and return each outcome and whether it adds a new station."""
    outcomes = _read_outcomes(
        *_apply_to_both_stores(spark, sf_dir, CREATE, RELATIONAL_TABLES)
    )
    return (
        union_all(outcomes)
        .fillna({"new_station": False})
        .select("request_id", "backend", "outcome", "new_station")
    )


def bulk_update_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply only the update requests and return each outcome with the record's final values."""
    sql_store, doc_store = _apply_to_both_stores(spark, sf_dir, UPDATE, FACT_TABLES)

    def join_final_values(
        outcomes: DataFrame, key: str, *value_dfs: DataFrame
    ) -> DataFrame:
        joined_df = updated_df = outcomes.withColumn(
            key, F.when(F.col("outcome") == "updated", F.col(key))
        )
        for value_df in value_dfs:
            joined_df = joined_df.join(
                filter_by_batch_keys(value_df, updated_df, [key]), key, "left"
            )
        return joined_df.withColumns(double_measures()).select(
            "request_id", "backend", "outcome", *FIELDS
        )

    sql_outcomes, doc_outcomes = _read_outcomes(sql_store, doc_store)
    return join_final_values(
        sql_outcomes,
        "observation_id",
        sql_store.read(POLLUTANT_READINGS),
        sql_store.read(WEATHER_READINGS),
    ).unionByName(
        join_final_values(
            doc_outcomes, "doc_key", flatten(doc_store.read(READING_DOCS))
        )
    )


def bulk_delete_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply only the delete requests and return each outcome with the number of rows removed."""
    sql_outcomes, doc_outcomes = _read_outcomes(
        *_apply_to_both_stores(spark, sf_dir, DELETE, FACT_TABLES)
    )
    doc_outcomes = doc_outcomes.withColumn(
        "rows_removed", (F.col("outcome") == "deleted").cast("int")
    )
    return union_all([sql_outcomes, doc_outcomes]).select(
        "request_id", "backend", "outcome", "rows_removed"
    )


def _apply_to_both_stores(
    spark: SparkSession, sf_dir: str, verb: str, tables: tuple[Table, ...]
) -> list[Store]:
    requests = read_table(spark, sf_dir, API_REQUESTS)
    return run_concurrently(
        spark,
        lambda: changes.replay_relational(
            requests, create_scratch_store(spark, sf_dir, *tables), [verb]
        ),
        lambda: changes.replay_documents(
            requests, create_scratch_store(spark, sf_dir, READING_DOCS), [verb]
        ),
    )


def _read_outcomes(tables: Store, collection: Store) -> tuple[DataFrame, DataFrame]:
    return (
        tables.read(RELATIONAL_OUTCOMES).withColumn(
            "backend", F.lit(RELATIONAL_BACKEND)
        ),
        collection.read(DOCUMENT_OUTCOMES).withColumn(
            "backend", F.lit(DOCUMENT_BACKEND)
        ),
    )
