"""DuckDB SQL for the profiling queries on the readings table."""

from hazeloom.queries.tables_sql import (
    ALL_FIELDS,
    SERIES_WINDOW,
    CLEAN_READINGS,
    READINGS_WITH_STATION_AND_TIME,
    render_per_column,
)
from hazeloom.schema import FIELDS, MEASURES

PEARSON = "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END"
STATISTICS = """
avg(value) AS mean, stddev_samp(value) AS deviation, min(value) AS minimum, quantile_cont(value, 0.25) AS q25,
quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75, max(value) AS maximum
"""

_UNPIVOTED_MEASURES = render_per_column(
    f"SELECT reading_id, '{{c}}' AS measure, {{c}} AS value FROM ({CLEAN_READINGS})",
    MEASURES,
    " UNION ALL ",
)
_MEASURE_NAMES = f"SELECT unnest({list(MEASURES)}) AS measure"
_NULL_COUNTS = render_per_column(
    "SELECT '{c}' AS column_name, count(*) - count({c}) AS missing, count(*) AS total FROM clean",
    ("station", "ts", *FIELDS),
    " UNION ALL ",
)

MISSING_REPORT = f"""
WITH clean AS ({CLEAN_READINGS})
SELECT column_name, row_number() OVER (ORDER BY missing DESC, column_name) AS place, missing,
       100.0::DOUBLE * missing / nullif(total, 0) AS missing_pct
FROM ({_NULL_COUNTS})
"""

SERIES_COVERAGE = f"""
WITH steps AS (
    SELECT *, date_diff('hour', lag(date_trunc('hour', ts)) OVER ({SERIES_WINDOW}), date_trunc('hour', ts)) AS step
    FROM ({READINGS_WITH_STATION_AND_TIME}))
SELECT station, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT date_trunc('hour', ts)) AS covered_hours,
       date_diff('hour', date_trunc('hour', first_ts), date_trunc('hour', last_ts)) + 1 - covered_hours
           AS missing_hours,
       greatest(max(step) - 1, 0) AS longest_gap_hours
FROM steps GROUP BY station
"""

DUPLICATE_KEYS = f"""
SELECT station, ts, count(*) AS row_count, count(DISTINCT row({ALL_FIELDS})) AS versions,
       min(reading_id) AS first_id, max(reading_id) AS last_id
FROM ({READINGS_WITH_STATION_AND_TIME}) GROUP BY station, ts HAVING count(*) > 1
"""

DESCRIBE_MEASURES = f"""
SELECT measure, count(value) AS present, {STATISTICS}
FROM ({_MEASURE_NAMES}) LEFT JOIN ({_UNPIVOTED_MEASURES}) USING (measure) GROUP BY measure
"""

MEASURE_HISTOGRAMS = f"""
WITH known AS (SELECT * FROM ({_UNPIVOTED_MEASURES}) WHERE value IS NOT NULL),
spans AS (SELECT measure, min(value) AS lo, max(value) AS hi FROM known GROUP BY measure),
counted AS (
    SELECT measure, if(hi > lo, least(59, floor(60 * (value - lo) / (hi - lo))), 0) AS bin_no, count(*) AS n
    FROM known JOIN spans USING (measure) GROUP BY ALL),
bins AS (SELECT *, unnest(range(if(hi > lo, 60, 1))) AS bin_no FROM spans)
SELECT measure, bins.bin_no, lo + bins.bin_no * (hi - lo) / 60 AS bin_start,
       lo + (bins.bin_no + 1) * (hi - lo) / 60 AS bin_end, coalesce(n, 0) AS frequency
FROM bins LEFT JOIN counted USING (measure, bin_no)
"""

CORRELATION_MATRIX = f"""
WITH long AS ({_UNPIVOTED_MEASURES}),
paired AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b, a.value AS x, b.value AS y
    FROM long a JOIN long b USING (reading_id) WHERE a.value IS NOT NULL AND b.value IS NOT NULL),
cells AS (SELECT measure AS measure_a, unnest({list(MEASURES)}) AS measure_b FROM ({_MEASURE_NAMES}))
SELECT measure_a, measure_b, count(x) AS pairs, {PEARSON} AS r
FROM cells LEFT JOIN paired USING (measure_a, measure_b) GROUP BY ALL
"""

LAGGED_WIND_CORRELATION = f"""
WITH numbered AS (SELECT *, row_number() OVER ({SERIES_WINDOW}) AS n FROM ({READINGS_WITH_STATION_AND_TIME})),
lags AS (SELECT station, n, pm25, unnest(range(1, 25)) AS lag_rows FROM numbered),
paired AS (
    SELECT lags.station, lag_rows, if(earlier.wspm IS NULL, NULL, lags.pm25) AS x,
           if(lags.pm25 IS NULL, NULL, earlier.wspm) AS y
    FROM lags LEFT JOIN numbered earlier ON earlier.station = lags.station AND earlier.n = lags.n - lag_rows)
SELECT station, lag_rows, count(x) AS pairs, round_even({PEARSON}, 2) AS r FROM paired GROUP BY ALL
"""

STRONGEST_WIND_LAGS = f"""
SELECT station, row_number() OVER (PARTITION BY station ORDER BY abs(r) DESC, lag_rows) AS place, lag_rows, r
FROM ({LAGGED_WIND_CORRELATION}) WHERE r IS NOT NULL QUALIFY place <= 5
"""

LATEST_PER_STATION = f"""
SELECT station, reading_id, ts, {ALL_FIELDS}, row_number() OVER (ORDER BY ts DESC, station DESC) = 1 AS newest_overall
FROM ({READINGS_WITH_STATION_AND_TIME} QUALIFY row_number() OVER (PARTITION BY station ORDER BY ts DESC, reading_id DESC) = 1)
"""

_MONTH_ENDS = "last_day(unnest(generate_series(date_trunc('month', min(ts)), max(ts), INTERVAL 1 MONTH))) AS month_end"
_PM25_AGGREGATES = "count(pm25) AS readings, avg(pm25) AS avg_pm25"

MONTHLY_MEANS_BY_STATION = f"""
WITH dated AS (SELECT *, last_day(ts) AS month_end FROM ({READINGS_WITH_STATION_AND_TIME}))
SELECT station, month_end, {_PM25_AGGREGATES}
FROM (SELECT station, {_MONTH_ENDS} FROM dated GROUP BY station) LEFT JOIN dated USING (station, month_end) GROUP BY ALL
"""

MONTHLY_MEANS_OVERALL = f"""
WITH dated AS (SELECT *, last_day(ts) AS month_end FROM ({CLEAN_READINGS}))
SELECT month_end, {_PM25_AGGREGATES} FROM (SELECT {_MONTH_ENDS} FROM dated) LEFT JOIN dated USING (month_end) GROUP BY ALL
"""

HOURLY_PROFILE = f"SELECT hour(ts) AS hour_of_day, {_PM25_AGGREGATES} FROM ({CLEAN_READINGS}) WHERE ts IS NOT NULL GROUP BY ALL"

WEEKDAY_PROFILE = f"""
SELECT isodow(ts) - 1 AS day_of_week, dayname(ts) AS day_name, {_PM25_AGGREGATES}
FROM ({CLEAN_READINGS}) WHERE ts IS NOT NULL GROUP BY ALL
"""

STATION_MEANS = f"""
SELECT station, row_number() OVER (ORDER BY avg(pm25) DESC NULLS LAST, station) AS place, avg(pm25) AS avg_pm25
FROM ({CLEAN_READINGS}) WHERE station IS NOT NULL GROUP BY station
"""

MOVING_AVERAGES = f"""
SELECT reading_id, station, ts, pm25,
       avg(pm25) OVER ({SERIES_WINDOW} ROWS 23 PRECEDING) AS avg_24,
       avg(pm25) OVER ({SERIES_WINDOW} ROWS 71 PRECEDING) AS avg_72
FROM ({READINGS_WITH_STATION_AND_TIME})
"""
