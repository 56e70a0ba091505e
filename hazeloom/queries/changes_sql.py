"""DuckDB SQL equivalents of the request log queries. A recursive CTE replays the log one request at a time."""

from hazeloom.queries.files_sql import AS_DECIMAL, AS_DOUBLE, OVERFLOWS
from hazeloom.queries.tables_sql import (
    ALL_FIELDS,
    FLAT_DOCUMENTS,
    VIEW,
    render_per_column,
    fields,
    format_iso_timestamp,
    normalize_name,
    parse_strict_timestamp,
    season,
)
from hazeloom.schema import FIELDS, MEASURES, POLLUTANTS, TIME_PARTS
from hazeloom.sources.payloads import PAYLOAD_KEYS

_TYPE_CHECKED_KEYS = ("station", "timestamp", "pollutants", "weather")
_TIME_PARTS_MISMATCH = " OR ".join(
    f"{name}::DOUBLE <> {name.removeprefix('obs_')}(ts)" for name in TIME_PARTS
)

_VALIDATED_REQUESTS = f"""
WITH texts AS (
    SELECT * EXCLUDE (j), json_type(j) AS record_type, json_type(j, '$.weather.wd') AS wd_type,
           {render_per_column("nullif(json_type(j, '$.{c}'), 'NULL') AS {c}_type", _TYPE_CHECKED_KEYS)},
           {", ".join(f"(j ->> '$.{key}') AS {name}" for name, key in PAYLOAD_KEYS.items())},
           {parse_strict_timestamp("replace(j ->> '$.timestamp', ' ', 'T')")} AS ts
    FROM (SELECT DISTINCT *, if(json_valid(payload), payload, NULL) AS j FROM api_requests))
SELECT request_id, backend, verb, observation_id, station, ts,
       if(verb = 'POST', station || '_' || {format_iso_timestamp("ts")}, doc_key) AS doc_key,
       struct_pack({fields(AS_DOUBLE, naming="{name} := {value}")}) AS exact,
       struct_pack({fields(AS_DECIMAL, naming="{name} := {value}")}) AS rounded,
       CASE WHEN verb NOT IN ('POST', 'PUT') THEN NULL
            WHEN record_type IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN {render_per_column("{c}_type IS NULL", _TYPE_CHECKED_KEYS, " OR ")} OR {render_per_column("{c} IS NULL", TIME_PARTS, " OR ")}
                THEN 'missing_field'
            WHEN station_type <> 'VARCHAR' OR timestamp_type <> 'VARCHAR' OR wd_type NOT IN ('VARCHAR', 'NULL')
                OR pollutants_type <> 'OBJECT' OR weather_type <> 'OBJECT'
                OR {render_per_column(f"({AS_DOUBLE}) % 1 IS DISTINCT FROM 0", TIME_PARTS, " OR ")}
                OR {render_per_column(f"({{c}} IS NOT NULL AND {AS_DOUBLE} IS NULL)", MEASURES, " OR ")} THEN 'bad_type'
            WHEN ts IS NULL OR {_TIME_PARTS_MISMATCH} THEN 'bad_time'
            WHEN backend = 'sql' AND (length(station) > 50 OR length(wd) > 8 OR {OVERFLOWS}) THEN 'too_large'
       END AS reason
FROM texts
"""

VALIDATE_API_RECORDS = f"""
SELECT request_id, reason, {render_per_column("if(reason IS NULL, {c}, NULL) AS {c}", ("station", "ts"))},
       {render_per_column("if(reason IS NULL, exact.{c}, NULL) AS {c}")}
FROM ({_VALIDATED_REQUESTS}) WHERE verb IN ('POST', 'PUT')
"""

_REPLAY_CTES = f"""
RECURSIVE calls AS (FROM ({_VALIDATED_REQUESTS}) WHERE backend = 'doc' AND verb IN ('POST', 'PUT', 'DELETE', 'GET')),
steps AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY doc_key ORDER BY request_id) AS step FROM calls WHERE reason IS NULL),
played AS (
    SELECT doc_key, 0::BIGINT AS step, NULL::BIGINT AS request_id, NULL::VARCHAR AS verb, NULL::VARCHAR AS outcome,
           d.station IS NOT NULL AS present, NULL::VARCHAR AS station, NULL::TIMESTAMP AS ts,
           struct_pack({ALL_FIELDS}) AS held
    FROM (SELECT DISTINCT doc_key FROM steps) LEFT JOIN ({FLAT_DOCUMENTS}) d USING (doc_key)
    UNION ALL
    SELECT s.doc_key, s.step, s.request_id, s.verb,
           CASE WHEN NOT p.present THEN if(s.verb = 'POST', 'created', 'not_found')
                ELSE MAP {{'POST': 'conflict', 'PUT': 'updated', 'DELETE': 'deleted', 'GET': 'found'}}[s.verb]
           END AS answer,
           answer NOT IN ('deleted', 'not_found'),
           if(answer = 'created', s.station, p.station), if(answer = 'created', s.ts, p.ts),
           CASE WHEN answer IN ('created', 'updated') THEN s.exact WHEN answer <> 'deleted' THEN p.held END
    FROM played p JOIN steps s ON s.doc_key IS NOT DISTINCT FROM p.doc_key AND s.step = p.step + 1),
final AS (FROM played QUALIFY step = max(step) OVER (PARTITION BY doc_key))
"""

DOCUMENT_REQUEST_OUTCOMES = f"""
WITH {_REPLAY_CTES}
SELECT request_id, verb, doc_key, outcome, held.pm25 AS pm25 FROM played WHERE step > 0
UNION ALL
SELECT request_id, verb, NULL, 'invalid', NULL FROM calls WHERE reason IS NOT NULL
"""

REPLAY_DOCUMENT_CHANGES = f"""
WITH {_REPLAY_CTES}
SELECT * FROM ({FLAT_DOCUMENTS}) ANTI JOIN final USING (doc_key)
UNION ALL
SELECT doc_key, d.station, time_text, {render_per_column("{c}", TIME_PARTS)}, season, held.*
FROM final JOIN reading_docs d USING (doc_key) WHERE present AND ts IS NULL
UNION ALL
SELECT doc_key, station, {format_iso_timestamp("ts")}, year(ts), month(ts), day(ts), hour(ts), {season("month(ts)")}, held.*
FROM final WHERE present AND ts IS NOT NULL
"""

CHANGED_DOCUMENTS = f"""
WITH {_REPLAY_CTES}
SELECT doc_key, present, changes, last_request_id, held.*
FROM (SELECT doc_key, count(*) AS changes, max(request_id) AS last_request_id
      FROM played WHERE outcome IN ('created', 'updated', 'deleted') GROUP BY doc_key)
JOIN final USING (doc_key)
"""

_KNOWN_STATIONS = f"""
SELECT {normalize_name("station_name")} AS name, min(station_id) AS station_id, arg_min(station_name, station_id) AS spelling
FROM stations GROUP BY ALL
"""

REPLAY_RELATIONAL_CHANGES = f"""
WITH calls AS (FROM ({_VALIDATED_REQUESTS}) WHERE backend = 'sql' AND reason IS NULL),
deletes AS (FROM calls WHERE verb = 'DELETE'),
updates AS (SELECT observation_id, arg_max(rounded, request_id) AS new FROM calls WHERE verb = 'PUT' GROUP BY ALL),
creates AS (
    SELECT request_id, station_id, ts, rounded,
           coalesce(spelling, first(station) OVER (PARTITION BY {normalize_name("station")} ORDER BY request_id)) AS spelled
    FROM calls LEFT JOIN ({_KNOWN_STATIONS}) ON name = {normalize_name("station")} WHERE verb = 'POST')
SELECT station_name, observed_at, observation_id AS stored_id, {render_per_column("if(new IS NULL, {c}, new.{c}) AS {c}")}
FROM ({VIEW}) ANTI JOIN deletes USING (observation_id) LEFT JOIN updates USING (observation_id)
UNION ALL
SELECT spelled, ts, NULL, rounded.* FROM creates c
WHERE NOT EXISTS (
    FROM observations o WHERE o.station_id = c.station_id AND o.observed_at = c.ts
    AND NOT EXISTS (FROM deletes d WHERE d.observation_id = o.observation_id AND d.request_id < c.request_id))
QUALIFY row_number() OVER (PARTITION BY spelled, ts ORDER BY request_id) = 1
"""

BULK_CREATE_RECORDS = f"""
WITH creates AS (
    SELECT c.*, k.station_id, if(backend = 'sql', {normalize_name("station")}, station) AS matched_name
    FROM ({_VALIDATED_REQUESTS}) c LEFT JOIN ({_KNOWN_STATIONS}) k ON name = {normalize_name("station")}
    WHERE verb = 'POST' AND backend IN ('sql', 'doc'))
SELECT request_id, backend,
       CASE WHEN reason IS NOT NULL THEN 'invalid'
            WHEN request_id > min(request_id) OVER (PARTITION BY backend, reason, matched_name, ts) THEN 'conflict'
            WHEN backend = 'doc' AND doc_key IN (SELECT doc_key FROM reading_docs) THEN 'conflict'
            WHEN backend = 'sql' AND EXISTS (FROM observations o WHERE o.station_id = c.station_id AND observed_at = ts)
                THEN 'conflict'
            ELSE 'created' END AS outcome,
       backend = 'sql' AND reason IS NULL AND station_id IS NULL
           AND request_id = min(request_id) OVER (PARTITION BY backend, reason, matched_name) AS new_station
FROM creates c
"""

_REQUEST_TARGETS = f"""
SELECT *, if(backend = 'sql', observation_id::VARCHAR, doc_key) AS target,
       if(backend = 'sql', observation_id IN (SELECT observation_id FROM observations),
          doc_key IN (SELECT doc_key FROM reading_docs)) AS is_stored,
       observation_id IN (SELECT observation_id FROM pollutant_readings) AS has_pollutants,
       observation_id IN (SELECT observation_id FROM weather_readings) AS has_weather
FROM ({_VALIDATED_REQUESTS}) WHERE backend IN ('sql', 'doc')
"""

_UPDATED_FIELDS = ", ".join(
    f"CASE WHEN outcome <> 'updated' THEN NULL WHEN backend = 'doc' THEN last_exact.{name} "
    f"WHEN {'has_pollutants' if name in POLLUTANTS else 'has_weather'} THEN last_rounded.{name} END AS {name}"
    for name in FIELDS
)

BULK_UPDATE_RECORDS = f"""
SELECT request_id, backend, outcome, {_UPDATED_FIELDS}
FROM (SELECT *,
             CASE WHEN reason IS NOT NULL THEN 'invalid' WHEN is_stored THEN 'updated' ELSE 'not_found' END AS outcome,
             arg_max(exact, request_id) OVER record AS last_exact,
             arg_max(rounded, request_id) OVER record AS last_rounded
      FROM ({_REQUEST_TARGETS}) WHERE verb = 'PUT' WINDOW record AS (PARTITION BY backend, target, reason))
"""

BULK_DELETE_RECORDS = f"""
SELECT request_id, backend, if(deletes, 'deleted', 'not_found') AS outcome,
       if(deletes, if(backend = 'doc', 1, 1 + has_pollutants::INTEGER + has_weather::INTEGER), 0) AS rows_removed
FROM (SELECT *, is_stored AND request_id = min(request_id) OVER (PARTITION BY backend, target) AS deletes
      FROM ({_REQUEST_TARGETS}) WHERE verb = 'DELETE')
"""
