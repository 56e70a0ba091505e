"""Queries that resolve batches of read requests against the relational and document stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazeloom.operators import lookups, ranges
from hazeloom.operators.relational import RelationalTables
from hazeloom.queries.tables import read_relational_tables
from hazeloom.schema import (
    API_REQUESTS,
    FIELDS,
    FORECAST_REQUESTS,
    RANGE_REQUESTS,
    READING_DOCS,
    READINGS,
)
from hazeloom.sources.parquet import read_table


def _read_stores(
    spark: SparkSession, sf_dir: str
) -> tuple[RelationalTables, DataFrame]:
    return read_relational_tables(spark, sf_dir), read_table(
        spark, sf_dir, READING_DOCS
    )


def lookup_records_by_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up the record for each GET request by ID and flag whether it was found."""
    return lookups.lookup_by_id(
        read_table(spark, sf_dir, API_REQUESTS), *_read_stores(spark, sf_dir)
    )


def answer_range_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the readings in each requested time range, for one or all stations, in timestamp order."""
    return ranges.answer_range_requests(
        read_table(spark, sf_dir, RANGE_REQUESTS), *_read_stores(spark, sf_dir)
    )


def fetch_requested_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up each forecast request's reading by station and timestamp, or use the latest if either is omitted."""
    return lookups.lookup_by_station_and_time(
        read_table(spark, sf_dir, FORECAST_REQUESTS), *_read_stores(spark, sf_dir)
    )


def newest_stored_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest reading in each store, to show whether one lags behind the other."""
    tables, documents = _read_stores(spark, sf_dir)
    output_columns = ("layout", "station", "ts", *FIELDS)
    observation = lookups.get_latest_observation(tables)
    document = lookups.get_latest_document(documents)
    return observation.select(*output_columns).unionByName(
        document.select(*output_columns)
    )


def period_moving_averages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute 24- and 72-row PM2.5 moving averages per requested station and period, using only rows in that period."""
    return ranges.period_moving_averages(
        read_table(spark, sf_dir, RANGE_REQUESTS), read_table(spark, sf_dir, READINGS)
    )
