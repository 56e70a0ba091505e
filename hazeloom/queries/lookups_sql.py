"""DuckDB SQL for the lookup and range queries."""

from hazeloom.queries.tables_sql import (
    ALL_FIELDS,
    COMBINED_READINGS,
    READINGS_WITH_STATION_AND_TIME,
    normalize_name,
    parse_strict_timestamp,
)

_SAME_STATION = f"if(s.layout = 'sql', {normalize_name('s.station')} = {normalize_name('r.station')}, s.station = r.station)"


def _parse_bound(expr: str) -> str:
    return parse_strict_timestamp(
        f"if(length({expr}) = 10, {expr} || 'T00:00:00', replace({expr}, ' ', 'T'))"
    )


LOOKUP_RECORDS_BY_ID = f"""
SELECT request_id, backend, layout IS NOT NULL AS found, station, time_text, {ALL_FIELDS}
FROM (SELECT DISTINCT * FROM api_requests WHERE verb = 'GET' AND backend IN ('sql', 'doc')) r
LEFT JOIN ({COMBINED_READINGS}) s
  ON layout = backend
 AND coalesce(s.doc_key, s.observation_id::VARCHAR) = if(backend = 'sql', r.observation_id::VARCHAR, r.doc_key)
"""

ANSWER_RANGE_REQUESTS = f"""
SELECT request_id, row_number() OVER (PARTITION BY request_id
                                      ORDER BY ts, s.station, doc_key, observation_id::VARCHAR) AS place,
       s.station, ts, {ALL_FIELDS}
FROM (SELECT *, {_parse_bound("start_date")} AS first_ts, {_parse_bound("end_date")} AS last_ts FROM range_requests) r
JOIN ({COMBINED_READINGS}) s ON layout = backend AND ts BETWEEN first_ts AND last_ts
WHERE coalesce(r.station, '') = '' OR {_SAME_STATION}
"""

PERIOD_MOVING_AVERAGES = f"""
SELECT request_id, reading_id, s.station, ts, row_number() OVER along AS place, pm25,
       avg(pm25) OVER (along ROWS 23 PRECEDING) AS avg_24, avg(pm25) OVER (along ROWS 71 PRECEDING) AS avg_72
FROM (SELECT *, {_parse_bound("start_date")} AS first_ts, {_parse_bound("end_date")} AS last_ts FROM range_requests) r
JOIN ({READINGS_WITH_STATION_AND_TIME}) s ON ts BETWEEN first_ts AND last_ts
WHERE coalesce(r.station, '') = '' OR s.station = r.station
WINDOW along AS (PARTITION BY request_id, s.station ORDER BY ts, reading_id)
"""

NEWEST_STORED_READINGS = f"""
SELECT layout, station, ts, {ALL_FIELDS} FROM ({COMBINED_READINGS}) WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY layout ORDER BY ts DESC, station DESC, observation_id, doc_key) = 1
"""

FETCH_REQUESTED_READINGS = f"""
WITH asked AS (
    SELECT *, if(backend = 'sql', 'sql', 'doc') AS layout,
           if(station <> '' AND ts IS NOT NULL, 'exact', 'latest') AS lookup
    FROM forecast_requests)
SELECT request_id, lookup, s.ts IS NOT NULL AS found, s.station, s.ts, {ALL_FIELDS}
FROM asked r LEFT JOIN ({COMBINED_READINGS}) s ON s.layout = r.layout AND s.ts = r.ts AND {_SAME_STATION}
WHERE lookup = 'exact' QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY observation_id, doc_key) = 1
UNION ALL
SELECT request_id, lookup, s.ts IS NOT NULL, s.station, s.ts, {ALL_FIELDS}
FROM asked r LEFT JOIN ({NEWEST_STORED_READINGS}) s USING (layout) WHERE lookup = 'latest'
"""
