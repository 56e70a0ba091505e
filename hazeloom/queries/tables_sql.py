"""Shared DuckDB SQL fragments and template helpers."""

from collections.abc import Iterable

from hazeloom.schema import FIELDS, MEASURES, POLLUTANTS, PRECISION


def render_per_column(
    template: str, columns: Iterable[str] = FIELDS, separator: str = ", "
) -> str:
    """Render ``template`` per column and join the results. ``{c}`` is the column name, ``{p}`` its decimal precision."""
    return separator.join(
        template.format(c=name, p=PRECISION.get(name)) for name in columns
    )


def fields(
    measure_template: str, wd_expr: str = "wd", naming: str = "{value} AS {name}"
) -> str:
    """Build aliased SQL for all twelve fields: ``measure_template`` for measures, ``wd_expr`` for wind direction."""
    expressions = {
        name: (
            render_per_column(measure_template, [name]) if name in MEASURES else wd_expr
        )
        for name in FIELDS
    }
    return ", ".join(
        naming.format(name=name, value=expr) for name, expr in expressions.items()
    )


def normalize_name(name: str) -> str:
    return f"lower(strip_accents({name}))"


def format_iso_timestamp(ts: str) -> str:
    return f"strftime({ts}, '%Y-%m-%dT%H:%M:%S')"


def parse_strict_timestamp(expr: str) -> str:
    """Build SQL that parses an ISO timestamp, yielding NULL unless it round-trips to the same string."""
    parsed = f"try_strptime({expr}, '%Y-%m-%dT%H:%M:%S')"
    return f"CASE WHEN {format_iso_timestamp(parsed)} = {expr} AND year({parsed}) >= 1 THEN {parsed} END"


def season(month: str) -> str:
    return f"['Winter', 'Spring', 'Summer', 'Autumn'][{month} % 12 // 3 + 1]"


ALL_FIELDS = render_per_column("{c}")
FINITE_FIELDS = fields("CASE WHEN isfinite({c}) THEN {c} END")
DOUBLE_FIELDS = fields("{c}::DOUBLE")
TIMESTAMP_FROM_PARTS = parse_strict_timestamp(
    "printf('%04d-%02d-%02dT%02d:00:00', obs_year, obs_month, obs_day, obs_hour)"
)
SERIES_WINDOW = "PARTITION BY station ORDER BY ts, reading_id"

VIEW = f"""
SELECT observation_id, station_id, station_name, observed_at, source_row_no, {ALL_FIELDS}
FROM observations
JOIN stations USING (station_id)
JOIN pollutant_readings USING (observation_id)
JOIN weather_readings USING (observation_id)
"""

FLAT_DOCUMENTS = f"""
SELECT doc_key, station, time_text, obs_year, obs_month, obs_day, obs_hour, season,
       {", ".join(f"{'pollutants' if name in POLLUTANTS else 'weather'}.{name} AS {name}" for name in FIELDS)}
FROM reading_docs
"""

COMBINED_READINGS = f"""
SELECT 'sql' AS layout, observation_id, NULL AS doc_key, station_name AS station, observed_at AS ts,
       {format_iso_timestamp("observed_at")} AS time_text, year(ts) AS obs_year, month(ts) AS obs_month, day(ts) AS obs_day,
       hour(ts) AS obs_hour, {DOUBLE_FIELDS}
FROM ({VIEW})
UNION ALL
SELECT 'doc', NULL, doc_key, station, {parse_strict_timestamp("time_text")}, time_text, obs_year, obs_month, obs_day, obs_hour,
       {ALL_FIELDS}
FROM ({FLAT_DOCUMENTS})
"""

CLEAN_READINGS = f"SELECT reading_id, station, ts, {FINITE_FIELDS} FROM readings"
READINGS_WITH_STATION_AND_TIME = (
    f"{CLEAN_READINGS} WHERE station IS NOT NULL AND ts IS NOT NULL"
)
