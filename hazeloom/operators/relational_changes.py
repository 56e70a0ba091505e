"""Apply create, update and delete requests to the relational model as if they ran sequentially.

Updates and deletes target only observations stored before the batch, and deleted ids are never reused.
Their ordering effects therefore reduce to two request ids: the first delete of each observation, and the
first create for each station and timestamp once that key is available. Both are aggregates, so the
requests for a record never need to be collected.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeloom.execution import materialize, run_concurrently
from hazeloom.operators.keyed import (
    first_per_key,
    last_per_key,
    filter_by_batch_keys,
    union_all,
)
from hazeloom.operators.ranking import assign_ids
from hazeloom.operators.relational import (
    OBSERVATION_KEY,
    IdHighWaterMarks,
    RelationalTables,
    split_into_fact_tables,
    register_stations,
)
from hazeloom.operators.skew import salted_join
from hazeloom.schema import (
    FACT_TABLES,
    POLLUTANT_READINGS,
    REJECTED_REQUESTS,
    RELATIONAL_OUTCOMES,
    STATIONS,
    WEATHER_READINGS,
)
from hazeloom.sources.payloads import CREATE, DELETE, UPDATE, rejected_requests
from hazeloom.sources.store import ChangeSet

_ID_COL = "observation_id"


class _RequestResult(NamedTuple):
    """The change set and outcomes for a subset of the requests."""

    changes: ChangeSet
    outcomes: DataFrame


def apply_requests(
    tables: RelationalTables, requests_df: DataFrame, high_water_marks: IdHighWaterMarks
) -> ChangeSet:
    """Build the change set for validated create, update and delete requests, with one outcome per request."""
    valid_df = requests_df.where(F.col("reason").isNull())
    creates_df = valid_df.where(F.col("verb") == CREATE)
    updates_and_deletes_df = valid_df.where(F.col("verb") != CREATE)
    targets_df, creates_empty = run_concurrently(
        requests_df.sparkSession,
        lambda: materialize(_find_target_observations(tables, updates_and_deletes_df)),
        creates_df.isEmpty,
    )
    results = [
        _reject_requests(requests_df),
        _apply_updates_and_deletes(updates_and_deletes_df, targets_df),
    ]
    if not creates_empty:
        create_result, high_water_marks = _apply_creates(
            tables, creates_df, targets_df, high_water_marks
        )
        results.append(create_result)
    outcomes_df = union_all(result.outcomes for result in results).fillna(
        {"new_station": False, "rows_removed": 0}
    )
    changes = ChangeSet(
        append={RELATIONAL_OUTCOMES: outcomes_df}, marks=high_water_marks._asdict()
    )
    for result in results:
        changes |= result.changes
    return changes


def _reject_requests(requests_df: DataFrame) -> _RequestResult:
    invalid_df = requests_df.where(F.col("reason").isNotNull()).select(
        "request_id", "verb", _ID_COL
    )
    outcomes_df = invalid_df.withColumns(
        {"outcome": F.lit("invalid"), "new_station": F.lit(False)}
    )
    return _RequestResult(
        ChangeSet(append={REJECTED_REQUESTS: rejected_requests(requests_df)}),
        outcomes_df,
    )


def _find_target_observations(
    tables: RelationalTables, requests_df: DataFrame
) -> DataFrame:
    """Return the existing observations the requests target, with child row flags and the first delete's request id."""
    dfs_by_flag = {
        "is_stored": tables.observations,
        "has_pollutants": tables.pollutant_readings,
        "has_weather": tables.weather_readings,
    }
    matched_dfs = [
        filter_by_batch_keys(df, requests_df, [_ID_COL]).select(
            _ID_COL, F.lit(True).alias(flag)
        )
        for flag, df in dfs_by_flag.items()
    ]
    deletes_df = requests_df.where(F.col("verb") == DELETE).select(
        _ID_COL, "request_id"
    )
    return (
        union_all([deletes_df, *matched_dfs])
        .groupBy(_ID_COL)
        .agg(
            F.min("request_id").alias("deleted_by"),
            *[(F.count(flag) > 0).alias(flag) for flag in dfs_by_flag],
        )
        .where("is_stored")
    )


def _apply_updates_and_deletes(
    requests_df: DataFrame, targets_df: DataFrame
) -> _RequestResult:
    """Cascade deletes, and overwrite each remaining observation's existing child rows with its latest update."""
    is_deleted = F.col("deleted_by").isNotNull()
    updates_df = requests_df.where(F.col("verb") == UPDATE).select(
        _ID_COL, "request_id", "rounded.*"
    )
    latest_updates_df = last_per_key(updates_df, [_ID_COL], ["request_id"]).join(
        targets_df.where(~is_deleted), _ID_COL
    )
    changes = ChangeSet(
        delete=dict.fromkeys(FACT_TABLES, targets_df.where(is_deleted)),
        upsert={
            POLLUTANT_READINGS: latest_updates_df.where("has_pollutants"),
            WEATHER_READINGS: latest_updates_df.where("has_weather"),
        },
    )

    is_first_delete = F.col("request_id") == F.col("deleted_by")
    is_not_found = F.col("is_stored").isNull() | (
        F.col("request_id") > F.col("deleted_by")
    )
    fact_row_count = (
        1 + F.col("has_pollutants").cast("int") + F.col("has_weather").cast("int")
    )
    outcomes_df = salted_join(
        requests_df, targets_df, [_ID_COL], ["request_id"], "left"
    ).select(
        "request_id",
        "verb",
        _ID_COL,
        F.when(is_not_found, "not_found")
        .when(is_first_delete, "deleted")
        .otherwise("updated")
        .alias("outcome"),
        F.when(is_first_delete, fact_row_count).alias("rows_removed"),
    )
    return _RequestResult(changes, outcomes_df)


def _apply_creates(
    tables: RelationalTables,
    creates_df: DataFrame,
    targets_df: DataFrame,
    high_water_marks: IdHighWaterMarks,
) -> tuple[_RequestResult, IdHighWaterMarks]:
    """Apply the first create per station and timestamp after all existing observations with that key are deleted."""
    records_df = creates_df.select(
        "request_id",
        F.col("station").alias("station_name"),
        F.col("ts").alias("observed_at"),
        "rounded.*",
    )
    registration = register_stations(
        tables.stations, records_df, "request_id", high_water_marks.last_station_id
    )
    candidates_df = materialize(
        records_df.join(registration.ids, "station_name").drop("station_name")
    )

    existing_keys_df = (
        filter_by_batch_keys(tables.observations, candidates_df, OBSERVATION_KEY)
        .join(targets_df, _ID_COL, "left")
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.bool_or(F.col("deleted_by").isNull()).alias("for_good"),
            F.max("deleted_by").alias("until"),
        )
    )
    is_key_available = F.col("for_good").isNull() | (
        ~F.col("for_good") & (F.col("request_id") > F.col("until"))
    )
    accepted_df = first_per_key(
        candidates_df.join(
            materialize(existing_keys_df), OBSERVATION_KEY, "left"
        ).where(is_key_available),
        OBSERVATION_KEY,
        ["request_id"],
    )
    inserts_df, last_id = assign_ids(
        accepted_df, ["request_id"], _ID_COL, high_water_marks.last_observation_id
    )
    fact_inserts = split_into_fact_tables(
        inserts_df.withColumn("source_row_no", F.lit(None).cast("int"))
    )
    changes = ChangeSet(append={STATIONS: registration.added, **fact_inserts})

    new_station_requests_df = registration.added.select(
        F.col("first_seen").alias("request_id"), F.lit(True).alias("new_station")
    )
    outcomes_df = (
        creates_df.select("request_id", "verb")
        .join(inserts_df.select("request_id", _ID_COL), "request_id", "left")
        .join(new_station_requests_df, "request_id", "left")
        .withColumn(
            "outcome", F.when(F.col(_ID_COL).isNull(), "conflict").otherwise("created")
        )
    )
    return _RequestResult(changes, outcomes_df), IdHighWaterMarks(
        registration.last_id, last_id
    )
