"""DuckDB SQL for the store maintenance and reconciliation queries."""

from hazeloom.queries.tables_sql import (
    ALL_FIELDS,
    COMBINED_READINGS,
    FINITE_FIELDS,
    TIMESTAMP_FROM_PARTS,
    VIEW,
    render_per_column,
    normalize_name,
    season,
)
from hazeloom.schema import FIELDS, MEASURES, POLLUTANTS, TIME_PARTS, WEATHER

HOURLY_VIEW = VIEW

EXPORT_STAGING_TO_DATABASE = "SELECT * FROM staging_rows"

STAGED_READINGS = f"""
WITH known AS (
    SELECT {normalize_name("station_name")} AS name, min(station_id) AS station_id,
           arg_min(station_name, station_id) AS spelling
    FROM stations GROUP BY ALL),
staged AS (
    SELECT s.* EXCLUDE (station_name), station_id, {TIMESTAMP_FROM_PARTS} AS observed_at,
           coalesce(spelling, first(station_name) OVER (PARTITION BY {normalize_name("station_name")} ORDER BY staging_id))
               AS station_name
    FROM staging_rows s LEFT JOIN known ON name = {normalize_name("station_name")}),
final AS (
    SELECT *, first(source_row_no) OVER slot AS first_row_no FROM staged WHERE observed_at IS NOT NULL
    WINDOW slot AS (PARTITION BY station_name, observed_at ORDER BY staging_id)
    QUALIFY lead(staging_id) OVER slot IS NULL)
SELECT station_name, observed_at, observation_id AS stored_id,
       if(observation_id IS NULL, first_row_no, o.source_row_no) AS source_row_no, {ALL_FIELDS}
FROM final LEFT JOIN observations o USING (station_id, observed_at)
"""

NORMALIZE_STAGING = f"""
WITH named AS ({STAGED_READINGS})
SELECT * FROM named
UNION ALL
SELECT station_name, observed_at, observation_id, source_row_no, {ALL_FIELDS}
FROM ({VIEW}) ANTI JOIN named ON stored_id = observation_id
"""

_MONTHLY_IDS = render_per_column(
    "SELECT '{c}', month_bucket, observation_id FROM {c} LEFT JOIN months USING (observation_id)",
    ("observations", "pollutant_readings", "weather_readings"),
    " UNION ALL ",
)

PUBLISH_RELATIONAL_TABLES = f"""
WITH months AS (SELECT observation_id, strftime(observed_at, '%Y-%m') AS month_bucket FROM observations),
ids(table_name, bucket, id) AS (SELECT 'stations', NULL, station_id FROM stations UNION ALL {_MONTHLY_IDS})
SELECT table_name, coalesce(bucket, 'none') AS month_bucket, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM ids GROUP BY ALL
"""

MIGRATE_VIEW_TO_DOCUMENTS = f"""
SELECT station || '_' || time_text AS doc_key, station, time_text, {render_per_column("{c}", TIME_PARTS)},
       {season("obs_month")} AS season, struct_pack({render_per_column("{c}", POLLUTANTS)}) AS pollutants,
       struct_pack({render_per_column("{c}", WEATHER)}) AS weather
FROM ({COMBINED_READINGS}) WHERE layout = 'sql'
"""

FLATTEN_BOTH_LAYOUTS = f"""
SELECT layout, coalesce(doc_key, observation_id::VARCHAR) AS record_id, station, ts, {render_per_column("{c}", TIME_PARTS)},
       {FINITE_FIELDS}
FROM ({COMBINED_READINGS})
"""

_MISMATCHED_FIELDS = ", ".join(
    f"if(s.{name} IS NOT DISTINCT FROM d.{name}"
    + (f" OR abs(s.{name} - d.{name}) <= 0.0051" if name in MEASURES else "")
    + f", NULL, '{name}')"
    for name in FIELDS
)

RECONCILE_LAYOUTS = f"""
WITH keyed AS (
    SELECT layout, coalesce(doc_key, station || '_' || time_text) AS record_key, {FINITE_FIELDS} FROM ({COMBINED_READINGS})),
compared AS (
    SELECT record_key,
           CASE WHEN d.layout IS NULL THEN 'only_sql' WHEN s.layout IS NULL THEN 'only_doc' ELSE 'differs' END
               AS finding,
           if(finding = 'differs', concat_ws(',', {_MISMATCHED_FIELDS}), NULL) AS differing_columns
    FROM (FROM keyed WHERE layout = 'sql') s FULL JOIN (FROM keyed WHERE layout = 'doc') d USING (record_key))
SELECT * FROM compared WHERE differing_columns IS DISTINCT FROM ''
"""

_DECIMAL_OVERFLOW = """
(isfinite({c}) AND (abs({c}) > 1e12 OR abs(round(try_cast({c}::VARCHAR AS DECIMAL(38, 20)), 2)) >= 10 ** ({p} - 2)))
"""
_RULES = (
    ("readings", "station_required", "station IS NULL"),
    ("readings", "time_required", "ts IS NULL"),
    ("readings", "station_length", "length(station) > 50"),
    ("readings", "wd_length", "length(wd) > 8"),
    (
        "readings",
        "measure_finite",
        render_per_column("NOT isfinite({c})", MEASURES, " OR "),
    ),
    (
        "readings",
        "measure_range",
        render_per_column(_DECIMAL_OVERFLOW, MEASURES, " OR "),
    ),
    (
        "readings",
        "unique_key",
        "EXISTS (FROM readings e WHERE e.station = t.station AND e.ts = t.ts AND e.reading_id < t.reading_id)",
    ),
    (
        "readings",
        "known_station",
        f"station IS NOT NULL AND {normalize_name('station')} NOT IN (SELECT {normalize_name('station_name')} FROM stations)",
    ),
    (
        "observations",
        "station_exists",
        "station_id NOT IN (SELECT station_id FROM stations)",
    ),
    (
        "observations",
        "has_pollutants",
        "observation_id NOT IN (SELECT observation_id FROM pollutant_readings)",
    ),
    (
        "observations",
        "has_weather",
        "observation_id NOT IN (SELECT observation_id FROM weather_readings)",
    ),
    (
        "pollutant_readings",
        "observation_exists",
        "observation_id NOT IN (SELECT observation_id FROM observations)",
    ),
    (
        "weather_readings",
        "observation_exists",
        "observation_id NOT IN (SELECT observation_id FROM observations)",
    ),
)

CHECK_CONSTRAINTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS checked, count(*) FILTER (broken) AS violations "
    f"FROM (SELECT {violation_condition} AS broken FROM {table} t)"
    for table, rule, violation_condition in _RULES
)
