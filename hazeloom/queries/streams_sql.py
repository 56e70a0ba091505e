"""DuckDB SQL for the stored output of the streaming jobs once all input has been processed."""

from hazeloom.queries.changes_sql import CHANGED_DOCUMENTS
from hazeloom.queries.files_sql import QUARANTINE_CSV_LINES, STAGE_CSV_FILES
from hazeloom.queries.profiles_sql import MOVING_AVERAGES
from hazeloom.queries.stores_sql import STAGED_READINGS
from hazeloom.queries.tables_sql import (
    ALL_FIELDS,
    READINGS_WITH_STATION_AND_TIME,
    format_iso_timestamp,
    season,
)

STREAM_CSV_ARRIVALS = f"""
SELECT source_file, count(source_row_no) AS staged, count(reason) AS rejected,
       count(source_row_no) FILTER (pm25 IS NULL) AS missing_pm25, sum(pm25)::DECIMAL(18, 2) AS sum_pm25
FROM (FROM ({STAGE_CSV_FILES}) UNION ALL BY NAME FROM ({QUARANTINE_CSV_LINES})) GROUP BY source_file
"""

STREAM_UPSERT_STAGING = STAGED_READINGS

STREAM_DOCUMENT_CHANGES = CHANGED_DOCUMENTS

STREAM_INSERT_DOCUMENTS = f"""
SELECT station || '_' || {format_iso_timestamp("ts")} AS doc_key, reading_id, station, {format_iso_timestamp("ts")} AS time_text,
       {season("month(ts)")} AS season, {ALL_FIELDS}
FROM ({READINGS_WITH_STATION_AND_TIME}) QUALIFY reading_id = min(reading_id) OVER (PARTITION BY doc_key)
"""

STREAM_STATION_STATUS = f"""
SELECT station, count(*) AS readings, max(ts) AS latest_ts, last(pm25 ORDER BY ts, reading_id) AS latest_pm25,
       avg(pm25) AS avg_pm25, max(pm25) AS max_pm25, count(*) FILTER (pm25 > 300) AS hazardous
FROM ({READINGS_WITH_STATION_AND_TIME}) GROUP BY station
"""

STREAM_DAILY_GUIDELINE = f"""
SELECT station, ts::DATE AS reading_date, count(*) AS readings, max(pm25) AS max_pm25, avg(pm25) AS avg_pm25,
       if(avg(pm25) <= 15 + 1e-9, 'Below WHO guideline', 'Above WHO guideline') AS status
FROM ({READINGS_WITH_STATION_AND_TIME}) WHERE pm25 IS NOT NULL GROUP BY ALL
"""

STREAM_MOVING_AVERAGES = f"""
SELECT station, reading_id, ts, avg_24, avg_72 FROM ({MOVING_AVERAGES})
QUALIFY row_number() OVER (PARTITION BY station ORDER BY ts DESC, reading_id DESC) = 1
"""
