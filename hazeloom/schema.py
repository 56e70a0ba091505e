"""Column names, table schemas and keys for the monitoring network's data."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

POLLUTANTS = ("pm25", "pm10", "so2", "no2", "co", "o3")
WEATHER = ("temperature", "pres", "dewp", "rain", "wd", "wspm")
# Fields reported by a station: eleven numeric measures and the wind direction label wd.
FIELDS = POLLUTANTS + WEATHER
MEASURES = tuple(name for name in FIELDS if name != "wd")
TIME_PARTS = ("obs_year", "obs_month", "obs_day", "obs_hour")

# Decimal precision of each measure in the relational schema; the scale is always 2.
PRECISION = {
    "pm25": 8,
    "pm10": 8,
    "so2": 8,
    "no2": 8,
    "co": 10,
    "o3": 8,
    "temperature": 6,
    "pres": 8,
    "dewp": 6,
    "rain": 6,
    "wspm": 6,
}
# String length limits in the relational schema, and the default city for stations created from a name only.
MAX_STATION_LENGTH = 50
MAX_WD_LENGTH = 8
DEFAULT_CITY = "Varnmere"

# Backend identifiers used in requests.
RELATIONAL_BACKEND = "sql"
DOCUMENT_BACKEND = "doc"


def decimal_type(measure: str) -> str:
    return f"decimal({PRECISION[measure]},2)"


def _decimal_ddl(names: Iterable[str]) -> str:
    return ", ".join(
        f"{name} {decimal_type(name) if name in MEASURES else 'string'}"
        for name in names
    )


def _double_ddl(names: Iterable[str]) -> str:
    return ", ".join(
        f"{name} {'double' if name in MEASURES else 'string'}" for name in names
    )


@dataclass(frozen=True)
class Table:
    """A table definition: name, DDL schema and unique key.

    In a store, ``partition_by`` lists the partition columns, and ``dated_by`` is the Spark SQL timestamp
    or date expression used for date-range reads.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    dated_by: str | None = None


_TIME_PARTS_DDL = ", ".join(f"{name} int" for name in TIME_PARTS)

READINGS = Table(
    "readings",
    f"reading_id bigint, station string, ts timestamp_ntz, {_double_ddl(FIELDS)}",
    ("reading_id",),
)
CSV_LINES = Table(
    "csv_lines",
    "source_file string, line_no bigint, line_text string",
    ("source_file", "line_no"),
)
STAGING_ROWS = Table(
    "staging_rows",
    f"staging_id bigint, source_file string, source_row_no int, row_no int, {_TIME_PARTS_DDL}, "
    f"{_decimal_ddl(FIELDS)}, station_name string, loaded_at timestamp_ntz",
    ("staging_id",),
)
STATIONS = Table(
    "stations",
    "station_id bigint, station_name string, city string, is_active boolean, created_at timestamp_ntz",
    ("station_id",),
)
OBSERVATIONS = Table(
    "observations",
    "observation_id bigint, station_id bigint, observed_at timestamp_ntz, source_row_no int, "
    "created_at timestamp_ntz",
    ("observation_id",),
    dated_by="observed_at",
)
POLLUTANT_READINGS = Table(
    "pollutant_readings",
    f"observation_id bigint, {_decimal_ddl(POLLUTANTS)}",
    ("observation_id",),
)
WEATHER_READINGS = Table(
    "weather_readings",
    f"observation_id bigint, {_decimal_ddl(WEATHER)}",
    ("observation_id",),
)
FACT_TABLES = (OBSERVATIONS, POLLUTANT_READINGS, WEATHER_READINGS)
RELATIONAL_TABLES = (STATIONS, *FACT_TABLES)
# For streaming loads: tracks which staging row supplied each observation's current values.
LATEST_STAGED_ROWS = Table(
    "winning_staged_rows",
    "station_id bigint, observed_at timestamp_ntz, staging_id bigint",
    ("station_id", "observed_at"),
    dated_by="observed_at",
)

READING_DOCS = Table(
    "reading_docs",
    f"doc_key string, station string, time_text string, {_TIME_PARTS_DDL}, season string, "
    f"pollutants struct<{_double_ddl(POLLUTANTS)}>, weather struct<{_double_ddl(WEATHER)}>",
    ("doc_key",),
    dated_by="try_cast(substring(doc_key, -19, 10) AS date)",
)

API_REQUESTS = Table(
    "api_requests",
    "request_id bigint, sent_at timestamp_ntz, backend string, verb string, observation_id bigint, "
    "doc_key string, payload string",
)
RANGE_REQUESTS = Table(
    "range_requests",
    "request_id bigint, backend string, station string, start_date string, end_date string",
    ("request_id",),
)
FORECAST_REQUESTS = Table(
    "forecast_requests",
    "request_id bigint, backend string, station string, ts timestamp_ntz",
    ("request_id",),
)
FEATURE_LIST = Table(
    "feature_list", "feature_name string, feature_no bigint", ("feature_name",)
)

# Quarantine tables store rejected input with the rejection reason, so it can be fixed and resubmitted.
REJECTED_LINES = Table(
    "rejected_lines",
    "source_file string, line_no bigint, reason string, line_text string",
    ("source_file", "line_no"),
)
REJECTED_STAGING_ROWS = Table(
    "rejected_staging_rows", f"{STAGING_ROWS.ddl}, reason string", ("staging_id",)
)
REJECTED_READINGS = Table(
    "rejected_readings", f"{READINGS.ddl}, reason string", ("reading_id",)
)
REJECTED_REQUESTS = Table(
    "rejected_requests",
    "request_id bigint, backend string, verb string, reason string, payload string",
    ("request_id",),
)

# One row per applied request, for idempotency: a request listed here is never reapplied.
RELATIONAL_OUTCOMES = Table(
    "relational_outcomes",
    "request_id bigint, verb string, observation_id bigint, outcome string, new_station boolean, "
    "rows_removed int",
    ("request_id",),
)
DOCUMENT_OUTCOMES = Table(
    "document_outcomes",
    "request_id bigint, verb string, doc_key string, outcome string",
    ("request_id",),
)
