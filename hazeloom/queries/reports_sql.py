"""DuckDB SQL for the summary reports on the relational and document stores."""

from hazeloom.queries.tables_sql import (
    FLAT_DOCUMENTS,
    render_per_column,
    parse_strict_timestamp,
)
from hazeloom.schema import POLLUTANTS, RELATIONAL_TABLES, WEATHER

# Compute the mean in integer hundredths, rounding half away from zero.
_SCALED_PM25_SUM = "sum((pm25 * 100)::BIGINT)"
_EXACT_MEAN = f"(sign({_SCALED_PM25_SUM}) * ((2 * abs({_SCALED_PM25_SUM}) + count(pm25)) // (2 * count(pm25))) * 0.01)::DECIMAL(10, 2)"

TOP_STATIONS = f"""
SELECT row_number() OVER (ORDER BY avg_pm25 DESC NULLS LAST, station_name) AS place, station_name, avg_pm25
FROM (SELECT station_name, {_EXACT_MEAN} AS avg_pm25
      FROM observations JOIN stations USING (station_id) JOIN pollutant_readings USING (observation_id)
      GROUP BY station_id, station_name)
QUALIFY place <= 5
"""

MONTHLY_TREND = f"""
SELECT month_bucket, row_number() OVER (ORDER BY month_bucket) AS place, avg_pm25
FROM (SELECT strftime(observed_at, '%Y-%m') AS month_bucket, {_EXACT_MEAN} AS avg_pm25
      FROM observations JOIN pollutant_readings USING (observation_id) GROUP BY month_bucket)
"""

TOP_WIND_DIRECTIONS = """
SELECT row_number() OVER (ORDER BY frequency DESC, wd) AS place, wd, frequency
FROM (SELECT upper(wd) AS wd, count(*) AS frequency FROM weather_readings WHERE wd IS NOT NULL GROUP BY 1)
QUALIFY place <= 5
"""

_UNION = " UNION ALL "
_ROW_COUNTS = render_per_column(
    "SELECT 'counts', '{c}', NULL, count(*) FROM {c}",
    [table.name for table in RELATIONAL_TABLES],
    _UNION,
)
_NULL_COUNT_TEMPLATE = "SELECT 'missing', '{c}', NULL, count(*) - count({c}) FROM "

RELATIONAL_REPORT = f"""
WITH lines(section, label, place, figure) AS (
    {_ROW_COUNTS}
    UNION ALL SELECT 'duplicates', 'observations', NULL, count(*)
              FROM (SELECT 1 FROM observations GROUP BY station_id, observed_at HAVING count(*) > 1)
    UNION ALL {render_per_column(_NULL_COUNT_TEMPLATE + "pollutant_readings", POLLUTANTS, _UNION)}
    UNION ALL {render_per_column(_NULL_COUNT_TEMPLATE + "weather_readings", WEATHER, _UNION)}
    UNION ALL SELECT 'top_stations', station_name, place, avg_pm25 FROM ({TOP_STATIONS})
    UNION ALL SELECT 'monthly_trend', month_bucket, place, avg_pm25 FROM ({MONTHLY_TREND}) WHERE place <= 5
    UNION ALL SELECT 'top_wind_directions', wd, place, frequency FROM ({TOP_WIND_DIRECTIONS}))
SELECT section, label, place, figure::DECIMAL(20, 2) AS figure FROM lines
"""

_DOCUMENTS_WITH_PM25 = f"(FROM ({FLAT_DOCUMENTS}) WHERE isfinite(pm25))"

STATION_RANKING = f"""
SELECT station, row_number() OVER (ORDER BY avg(pm25) DESC, station) AS place, round_even(avg(pm25), 2) AS avg_pm25,
       round_even(max(pm25), 2) AS max_pm25, count(*) AS readings
FROM {_DOCUMENTS_WITH_PM25} GROUP BY station
"""

HAZARDOUS_HOURS = f"""
SELECT station, row_number() OVER (ORDER BY count(*) DESC, station) AS place, count(*) AS hazardous_hours,
       round_even(max(pm25), 1) AS peak_pm25
FROM {_DOCUMENTS_WITH_PM25} WHERE pm25 > 300 GROUP BY station
"""

WORST_READINGS = f"""
SELECT row_number() OVER (ORDER BY pm25 DESC, station, time_text, doc_key) AS place, doc_key, station, time_text,
       pm25, temperature
FROM {_DOCUMENTS_WITH_PM25} WHERE pm25 > 300 QUALIFY place <= 10
"""

SEASONAL_SUMMARY = f"""
WITH seasons AS (
    SELECT season, row_number() OVER (ORDER BY avg(pm25) DESC, season) AS place, round_even(avg(pm25), 2) AS avg_pm25,
           round_even(max(pm25), 2) AS max_pm25, round_even(min(pm25), 2) AS min_pm25, count(*) AS readings
    FROM {_DOCUMENTS_WITH_PM25} GROUP BY season),
ratio AS (
    SELECT max(avg_pm25) FILTER (season = 'Winter') / nullif(max(avg_pm25) FILTER (season = 'Summer'), 0) AS unrounded
    FROM seasons)
SELECT *, (SELECT round_even(unrounded, 2) FROM ratio) AS winter_summer_ratio FROM seasons
"""

DOCUMENT_REPORT = f"""
WITH timed AS (SELECT *, {parse_strict_timestamp("time_text")} AS ts FROM ({FLAT_DOCUMENTS}))
SELECT 'total' AS section, 1::BIGINT AS place, 'documents' AS label, count(*)::DOUBLE AS figure FROM reading_docs
UNION ALL (SELECT 'latest', 1, doc_key, pm25 FROM timed WHERE ts IS NOT NULL
           ORDER BY ts DESC, station DESC, doc_key LIMIT 1)
UNION ALL SELECT 'range', row_number() OVER (ORDER BY ts, doc_key), doc_key, pm25 FROM timed
          WHERE station = 'Orvanthe Central' AND ts BETWEEN '2015-01-01 00:00:00' AND '2015-01-03 23:00:00'
UNION ALL SELECT 'station_ranking', place, station, avg_pm25 FROM ({STATION_RANKING})
UNION ALL SELECT 'hazardous_hours', place, station, hazardous_hours FROM ({HAZARDOUS_HOURS})
UNION ALL SELECT 'worst_readings', place, doc_key, pm25 FROM ({WORST_READINGS})
UNION ALL SELECT 'seasonal_summary', place, season, avg_pm25 FROM ({SEASONAL_SUMMARY})
UNION ALL SELECT 'ratio', 1, 'Winter/Summer', max(winter_summer_ratio) FROM ({SEASONAL_SUMMARY})
"""
