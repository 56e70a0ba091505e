"""Batched point lookups of readings in either layout."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeloom.execution import materialize, run_concurrently
from hazeloom.functions.times import time_text
from hazeloom.operators.keyed import first_per_key, filter_by_batch_keys, union_all
from hazeloom.operators.layouts import to_readings
from hazeloom.operators.relational import (
    RelationalTables,
    lookup_station_ids,
    build_hourly_view,
)
from hazeloom.operators.skew import salted_join
from hazeloom.schema import DOCUMENT_BACKEND, FIELDS, RELATIONAL_BACKEND
from hazeloom.sources.payloads import READ, filter_requests

_READING_COLUMNS = ("station", "ts", *FIELDS)
# Columns that identify a lookup. Station and timestamp are null when looking up the latest reading.
_LOOKUP_KEYS = ("layout", "asked_station", "asked_ts")


def build_view_for_ids(tables: RelationalTables, ids_df: DataFrame) -> DataFrame:
    """Build the hourly view for each ``observation_id`` in ``ids_df``, filtering the fact tables before the joins."""
    stations, *facts = tables
    return build_hourly_view(
        RelationalTables(
            stations,
            *[filter_by_batch_keys(df, ids_df, ["observation_id"]) for df in facts],
        )
    )


def lookup_by_id(
    requests: DataFrame, tables: RelationalTables, collection: DataFrame
) -> DataFrame:
    """Return one row per read request by ``observation_id`` or ``doc_key``, with the record if it is ``found``."""
    sql_reads = filter_requests(requests, RELATIONAL_BACKEND, [READ])
    doc_reads = filter_requests(requests, DOCUMENT_BACKEND, [READ])

    def lookup_records(reads: DataFrame, key: str, stored: DataFrame) -> DataFrame:
        distinct_reads = reads.select(
            "request_id", "backend", F.col(key).alias("record_id")
        ).distinct()
        return distinct_reads.join(to_readings(stored), "record_id", "left").select(
            "request_id",
            "backend",
            F.col("layout").isNotNull().alias("found"),
            "station",
            "time_text",
            *FIELDS,
        )

    return lookup_records(
        sql_reads, "observation_id", build_view_for_ids(tables, sql_reads)
    ).unionByName(
        lookup_records(
            doc_reads,
            "doc_key",
            filter_by_batch_keys(collection, doc_reads, ["doc_key"]),
        )
    )


def get_latest_reading(stored: DataFrame) -> DataFrame:
    """Return the latest reading of a view or collection, flattened. Ties are broken by station name, descending."""
    timestamped = to_readings(stored).where(F.col("ts").isNotNull())
    return timestamped.orderBy(F.desc("ts"), F.desc("station"), "record_id").limit(1)


def get_latest_document(collection: DataFrame) -> DataFrame:
    """Return the latest document with a valid timestamp. Its key is resolved first, without scanning any measures."""
    latest_key = get_latest_reading(collection).select("record_id").scalar()
    return to_readings(collection.where(F.col("doc_key") == latest_key))


def get_latest_observation(tables: RelationalTables) -> DataFrame:
    """Return the latest hourly view row, joining the full view only if the latest timestamp has no complete row."""
    latest_ts = tables.observations.agg(F.max("observed_at")).scalar()
    candidates = materialize(
        tables.observations.where(F.col("observed_at") == latest_ts)
    )
    latest = materialize(
        get_latest_reading(
            build_view_for_ids(tables._replace(observations=candidates), candidates)
        )
    )
    return get_latest_reading(build_hourly_view(tables)) if latest.isEmpty() else latest


def has_station() -> Column:
    """Check whether a request's station is non-null and non-empty."""
    return F.coalesce(F.col("station") != "", F.lit(False))


class StationGroups(NamedTuple):
    """Mappings to ``group_id`` from each ``stored`` station (ID and name) and each matched ``requested`` name.

    Relational name matching is case- and accent-insensitive, so one request can match several stations. They
    form a group, identified by their smallest station ID.
    """

    stored: DataFrame
    requested: DataFrame

    @classmethod
    def find(cls, stations: DataFrame, requests: DataFrame) -> StationGroups:
        stored_names = stations.select(
            "station_name", F.col("station_id").alias("own_id")
        )
        requested_names = requests.select(
            F.col("station").alias("station_name")
        ).distinct()
        matched = lookup_station_ids(
            union_all([stored_names, requested_names]), stations
        ).dropna(subset="station_id")
        renamed = matched.selectExpr(
            "station_name AS station", "own_id AS station_id", "station_id AS group_id"
        )
        grouped = materialize(renamed)
        is_stored = F.col("station_id").isNotNull()
        return cls(
            grouped.where(is_stored), grouped.where(~is_stored).drop("station_id")
        )


def lookup_by_station_and_time(
    requests: DataFrame, tables: RelationalTables, collection: DataFrame
) -> DataFrame:
    """Return one row per request: the reading at its station and timestamp, or the latest if either is omitted.

    Each distinct key is looked up once, regardless of how many requests share it.
    """
    is_exact = has_station() & F.col("ts").isNotNull()
    is_relational = F.col("backend") == RELATIONAL_BACKEND
    exact_requests = requests.where(is_exact)
    lookup_funcs = (
        lambda: _lookup_observations(exact_requests.where(is_relational), tables),
        lambda: _lookup_documents(exact_requests.where(~is_relational), collection),
        lambda: get_latest_observation(tables),
        lambda: get_latest_document(collection),
    )
    result_dfs = run_concurrently(requests.sparkSession, *lookup_funcs)
    results = materialize(
        union_all(df.drop("record_id") for df in result_dfs).select(
            *_LOOKUP_KEYS, *_READING_COLUMNS
        )
    )
    lookups = requests.select(
        "request_id",
        F.when(is_exact, "exact").otherwise("latest").alias("lookup"),
        F.when(is_relational, RELATIONAL_BACKEND)
        .otherwise(DOCUMENT_BACKEND)
        .alias("layout"),
        F.when(is_exact, F.col("station")).alias("asked_station"),
        F.when(is_exact, F.col("ts")).alias("asked_ts"),
    )
    # A struct key makes the join null-safe. It is skewed: all latest-reading requests for a layout share one key.
    lookups, results = (
        df.withColumn("question", F.struct(*_LOOKUP_KEYS)).drop(*_LOOKUP_KEYS)
        for df in (lookups, results)
    )
    joined = salted_join(lookups, results, ["question"], ["request_id"], "left")
    return joined.select(
        "request_id",
        "lookup",
        F.col("ts").isNotNull().alias("found"),
        *_READING_COLUMNS,
    )


def _lookup_observations(requests: DataFrame, tables: RelationalTables) -> DataFrame:
    groups = StationGroups.find(tables.stations, requests)
    station_times = requests.select(
        "station", F.col("ts").alias("observed_at")
    ).distinct()
    lookups = materialize(station_times.join(groups.requested, "station"))
    stored = salted_join(
        tables.observations,
        groups.stored.drop("station"),
        ["station_id"],
        ["observation_id"],
    )
    matches = materialize(
        stored.join(lookups, ["group_id", "observed_at"]).select(
            "observation_id",
            F.col("station").alias("asked_station"),
            F.col("observed_at").alias("asked_ts"),
        )
    )
    readings = to_readings(build_view_for_ids(tables, matches)).join(
        matches, F.col("record_id") == F.col("observation_id")
    )
    return first_per_key(readings, _LOOKUP_KEYS, ["record_id"])


def _lookup_documents(requests: DataFrame, collection: DataFrame) -> DataFrame:
    lookups = requests.select("station", time_text("ts").alias("time_text"))
    readings = to_readings(
        filter_by_batch_keys(collection, lookups, ["station", "time_text"])
    ).where(F.col("ts").isNotNull())
    keyed = readings.withColumns(
        {"asked_station": F.col("station"), "asked_ts": F.col("ts")}
    )
    return first_per_key(keyed, _LOOKUP_KEYS, ["record_id"])
