"""Operators for the relational model: stations, observations, and a pollutant and weather row per observation."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeloom.execution import materialize
from hazeloom.functions.times import time_from_parts, utc_now
from hazeloom.functions.values import normalize_name
from hazeloom.operators.keyed import union_all
from hazeloom.operators.ranking import assign_ids
from hazeloom.operators.skew import salted_join
from hazeloom.schema import (
    DEFAULT_CITY,
    FIELDS,
    OBSERVATIONS,
    POLLUTANT_READINGS,
    POLLUTANTS,
    REJECTED_STAGING_ROWS,
    RELATIONAL_TABLES,
    STATIONS,
    TIME_PARTS,
    WEATHER,
    WEATHER_READINGS,
    LATEST_STAGED_ROWS,
    Table,
)
from hazeloom.sources.store import ChangeSet

# The natural key of an observation.
OBSERVATION_KEY = ["station_id", "observed_at"]


class RelationalTables(NamedTuple):
    stations: DataFrame
    observations: DataFrame
    pollutant_readings: DataFrame
    weather_readings: DataFrame

    @classmethod
    def read(cls, read_table: Callable[[Table], DataFrame]) -> RelationalTables:
        return cls(*map(read_table, RELATIONAL_TABLES))


class IdHighWaterMarks(NamedTuple):
    """The highest ids ever assigned. New ids start above them, so ids of deleted rows are never reused."""

    last_station_id: int
    last_observation_id: int

    @classmethod
    def scan(cls, tables: RelationalTables) -> IdHighWaterMarks:
        """Find the maximum ids across all tables, so that ids held only by orphaned rows are not reused."""
        max_ids = [
            F.zeroifnull(F.max(id_col)) for id_col in ("station_id", "observation_id")
        ]
        return cls(*union_all(tables).agg(*max_ids).first())


def build_hourly_view(tables: RelationalTables) -> DataFrame:
    """Build the denormalized view of observations that have a station, a pollutant row and a weather row.

    The stations table grows with the network, so it is broadcast only while small. Otherwise the skewed
    join is salted. It runs first, while rows are narrow, and the other two joins share one shuffle.
    """
    station_names_df = tables.stations.select("station_id", "station_name")
    return (
        salted_join(
            tables.observations, station_names_df, ["station_id"], ["observation_id"]
        )
        .join(
            tables.pollutant_readings.select("observation_id", *POLLUTANTS),
            "observation_id",
        )
        .join(
            tables.weather_readings.select("observation_id", *WEATHER), "observation_id"
        )
        .select(
            "observation_id",
            "station_id",
            "station_name",
            "observed_at",
            "source_row_no",
            *FIELDS,
        )
    )


def lookup_station_ids(names_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Add the lowest matching ``station_id`` to each distinct name, ignoring case and accents; null if unmatched."""
    lookup_df = stations_df.groupBy(normalize_name("station_name").alias("_name")).agg(
        F.min("station_id").alias("station_id")
    )
    return names_df.join(
        lookup_df, normalize_name("station_name") == F.col("_name"), "left"
    ).drop("_name")


class StationRegistration(NamedTuple):
    """``ids`` maps each incoming spelling to its station id; ``added`` holds the new dimension rows."""

    ids: DataFrame
    added: DataFrame
    last_id: int


def register_stations(
    stations_df: DataFrame,
    incoming_df: DataFrame,
    order_col: str,
    last_id: int,
    city: str = DEFAULT_CITY,
) -> StationRegistration:
    """Assign an id to each new ``station_name`` in ``incoming_df``, keeping its first spelling by ``order_col``.

    Name normalization is expensive, so it runs per distinct spelling rather than per row. Every spelling gets
    a candidate id. Variants of the same new name share their lowest id, and the other ids are never used.
    """
    names_df = incoming_df.groupBy("station_name").agg(
        F.min(order_col).alias("first_seen")
    )
    is_existing = F.col("station_id").isNotNull()
    numbered_df, last_id = assign_ids(
        lookup_station_ids(names_df, stations_df),
        [is_existing, "first_seen"],
        "own_id",
        last_id,
    )
    resolved_df = numbered_df.withColumn(
        "shared_id",
        F.min("own_id").over(Window.partitionBy(normalize_name("station_name"))),
    )
    station_ids_df = resolved_df.select(
        "station_name", F.coalesce("station_id", "shared_id").alias("station_id")
    )
    new_stations_df = resolved_df.where(
        ~is_existing & (F.col("own_id") == F.col("shared_id"))
    ).withColumns(
        {
            "station_id": F.col("own_id"),
            "city": F.lit(city),
            "is_active": F.lit(True),
            "created_at": utc_now(),
        }
    )
    return StationRegistration(station_ids_df, new_stations_df, last_id)


def with_observed_at(staging_df: DataFrame) -> DataFrame:
    """Add ``observed_at`` from the date and time parts; null if they do not form a valid timestamp."""
    return staging_df.withColumn("observed_at", time_from_parts(*TIME_PARTS))


def split_into_fact_tables(df: DataFrame) -> dict[Table, DataFrame]:
    """Split denormalized rows with newly assigned ids into inserts for the three fact tables."""
    return {
        OBSERVATIONS: df.withColumn("created_at", utc_now()),
        POLLUTANT_READINGS: df,
        WEATHER_READINGS: df,
    }


def merge_staging(
    stations_df: DataFrame,
    observations_df: DataFrame,
    staging_df: DataFrame,
    high_water_marks: IdHighWaterMarks,
    latest_staged_df: DataFrame | None = None,
) -> ChangeSet:
    """Build the change set that merges a staged batch into the relational tables.

    For each station and timestamp, the first row creates the observation and the last row sets all fields,
    including nulls. Rows with an invalid timestamp are quarantined but still register their station.
    Given ``latest_staged_df`` from earlier batches, a row is applied only if its ``staging_id`` is greater
    than any recorded for its key.
    """
    registration = register_stations(
        stations_df, staging_df, "staging_id", high_water_marks.last_station_id
    )
    timestamped_df = with_observed_at(staging_df)
    rejected_df = timestamped_df.where(F.col("observed_at").isNull()).withColumn(
        "reason", F.lit("impossible_time")
    )
    deduped_df = _deduplicate_staged_rows(
        salted_join(
            timestamped_df.dropna(subset="observed_at"),
            registration.ids,
            ["station_name"],
            ["staging_id"],
        )
    )
    if latest_staged_df is not None:
        previous_df = latest_staged_df.withColumnRenamed("staging_id", "winner_id")
        is_newer = F.coalesce(F.col("staging_id") > F.col("winner_id"), F.lit(True))
        deduped_df = (
            deduped_df.join(previous_df, OBSERVATION_KEY, "left")
            .where(is_newer)
            .drop("winner_id")
        )
    deduped_df = materialize(deduped_df)

    existing_df = observations_df.join(deduped_df, OBSERVATION_KEY, "left_semi")
    joined_df = deduped_df.join(
        existing_df.select(
            *OBSERVATION_KEY, F.col("observation_id").alias("stored_id")
        ),
        OBSERVATION_KEY,
        "left",
    )
    is_existing = F.col("stored_id").isNotNull()
    # Assign ids in time order so that each file covers a narrow time range and later batches can skip it.
    order_by = [is_existing, "observed_at", "station_id"]
    merged_df, last_id = assign_ids(
        joined_df, order_by, "observation_id", high_water_marks.last_observation_id
    )
    updates_df = merged_df.where(is_existing).withColumn(
        "observation_id", F.col("stored_id")
    )
    upserts = {
        POLLUTANT_READINGS: updates_df,
        WEATHER_READINGS: updates_df,
        REJECTED_STAGING_ROWS: rejected_df,
    }
    return ChangeSet(
        append={
            STATIONS: registration.added,
            **split_into_fact_tables(merged_df.where(~is_existing)),
        },
        upsert=(
            upserts
            if latest_staged_df is None
            else upserts | {LATEST_STAGED_ROWS: deduped_df}
        ),
        marks=IdHighWaterMarks(registration.last_id, last_id)._asdict(),
    )


def _deduplicate_staged_rows(staging_df: DataFrame) -> DataFrame:
    first_row_no = F.min_by("source_row_no", "staging_id").alias("source_row_no")
    last_fields = F.max_by(F.struct(*FIELDS), "staging_id").alias("fields")
    deduped_df = staging_df.groupBy(*OBSERVATION_KEY).agg(
        first_row_no, last_fields, F.max("staging_id").alias("staging_id")
    )
    return deduped_df.select(
        *OBSERVATION_KEY, "source_row_no", "staging_id", "fields.*"
    )
