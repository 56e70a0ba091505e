"""DuckDB SQL for the station file queries, run against the archived CSV lines."""

from hazeloom.queries.profiles_sql import PEARSON, STATISTICS
from hazeloom.queries.tables_sql import (
    ALL_FIELDS,
    FLAT_DOCUMENTS,
    TIMESTAMP_FROM_PARTS,
    render_per_column,
    fields,
    format_iso_timestamp,
    normalize_name,
    season,
)
from hazeloom.schema import MEASURES, TIME_PARTS
from hazeloom.sources.station_csv import HEADERS, INTEGER_COLUMNS

IS_NUMBER = (
    r"regexp_full_match({c}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
)
AS_DOUBLE = f"CASE WHEN {IS_NUMBER} AND isfinite(try_cast({{c}} AS DOUBLE)) THEN try_cast({{c}} AS DOUBLE) END"
_AS_WIDE_DECIMAL = "try_cast({c} AS DECIMAL(38, 20))"
AS_DECIMAL = f"CASE WHEN {IS_NUMBER} THEN try_cast(round({_AS_WIDE_DECIMAL}, 2) AS DECIMAL({{p}}, 2)) END"
OVERFLOWS = render_per_column(
    f"({IS_NUMBER} AND {AS_DECIMAL} IS NULL)", MEASURES, " OR "
)

_IS_INTEGER = "regexp_full_match({c}, ' *[+-]?[0-9]+ *')"
_AS_INTEGER = f"CASE WHEN {_IS_INTEGER} THEN try_cast({{c}} AS INTEGER) END"
_TYPED_INTEGERS = render_per_column(_AS_INTEGER + " AS {c}", INTEGER_COLUMNS)
_IS_DELIVERY = r"regexp_full_match(source_file, 'site_data_[^/]*\.csv')"

_SPLIT_LINES_CTES = """
split AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY source_file) AS is_header,
           [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS cells
    FROM csv_lines WHERE source_file LIKE '%.csv'),
headers AS (SELECT source_file, cells AS names FROM split WHERE is_header),
data AS (
    SELECT source_file, line_no, line_text, [if(f IN ('', 'NA', 'NaN'), NULL, f) FOR f IN cells] AS cells
    FROM split WHERE NOT is_header AND line_text <> '')
"""

_RAW_ROWS = f"""
WITH {_SPLIT_LINES_CTES}
SELECT source_file, line_no, line_text,
       {", ".join(f"cells[list_position(names, '{header}')] AS {name}" for name, header in HEADERS.items())}
FROM data JOIN headers USING (source_file)
"""

_VALIDATED_ROWS = f"""
SELECT *, CASE
    WHEN {render_per_column(f"({{c}} IS NOT NULL AND {_AS_INTEGER} IS NULL)", INTEGER_COLUMNS, " OR ")} THEN 'bad_integer'
    WHEN {render_per_column("{c} IS NULL", (*TIME_PARTS, "station"), " OR ")} THEN 'missing_required'
    WHEN {OVERFLOWS} OR length(station) > 50 OR length(wd) > 8 THEN 'too_large' END AS reason
FROM ({_RAW_ROWS}) WHERE {_IS_DELIVERY}
"""

STAGE_CSV_FILES = f"""
SELECT source_file, line_no AS source_row_no, {_TYPED_INTEGERS}, {fields(AS_DECIMAL)}, station AS station_name
FROM ({_VALIDATED_ROWS}) WHERE reason IS NULL
"""

QUARANTINE_CSV_LINES = f"SELECT source_file, line_no, reason, line_text FROM ({_VALIDATED_ROWS}) WHERE reason IS NOT NULL"

STACK_CSV_FILES = f"SELECT source_file, line_no, {_TYPED_INTEGERS}, {fields(AS_DOUBLE)}, station, remark FROM ({_RAW_ROWS})"

INFER_CSV_SCHEMAS = f"""
WITH {_SPLIT_LINES_CTES},
named AS (SELECT source_file, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name FROM headers),
seen AS (SELECT named.*, line_no, cells[column_no] AS value FROM named LEFT JOIN data USING (source_file))
SELECT source_file, column_no, column_name,
       CASE WHEN count(value) = 0 THEN 'empty'
            WHEN count(value) = count(try_cast(value AS BIGINT)) FILTER ({render_per_column(_IS_INTEGER, ["value"])}) THEN 'integer'
            WHEN bool_and({render_per_column(IS_NUMBER, ["value"])}) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(line_no) AS data_lines, count(line_no) - count(value) AS missing
FROM seen GROUP BY ALL
"""

EXPLORE_STATION_FILES = f"""
WITH stacked AS ({STACK_CSV_FILES}),
long AS ({render_per_column("SELECT '{c}' AS measure, {c} AS value, pm25 FROM stacked", MEASURES, " UNION ALL ")}),
paired AS (SELECT *, if(pm25 IS NULL, NULL, value) AS x, if(value IS NULL, NULL, pm25) AS y FROM long)
SELECT measure, count(value) AS present, count(*) - count(value) AS missing, {STATISTICS}, {PEARSON} AS r_pm25
FROM paired GROUP BY measure
"""

LOAD_RELATIONAL_STORE = f"""
WITH staged AS (
    SELECT * REPLACE (first(station_name) OVER (PARTITION BY {normalize_name("station_name")}
                                                ORDER BY source_file, source_row_no) AS station_name),
           {TIMESTAMP_FROM_PARTS} AS observed_at
    FROM ({STAGE_CSV_FILES}))
SELECT station_name, observed_at, first(source_row_no) OVER slot AS source_row_no, {ALL_FIELDS}
FROM staged WHERE observed_at IS NOT NULL
WINDOW slot AS (PARTITION BY station_name, observed_at ORDER BY source_file, staged.source_row_no)
QUALIFY lead(source_file) OVER slot IS NULL
"""

_CANDIDATE_DOCUMENTS = f"""
SELECT *, station || '_' || {format_iso_timestamp("ts")} AS doc_key
FROM (SELECT *, {TIMESTAMP_FROM_PARTS} AS ts FROM ({STACK_CSV_FILES}) WHERE {_IS_DELIVERY})
"""

LOAD_DOCUMENT_STORE = f"""
SELECT *, false AS inserted FROM ({FLAT_DOCUMENTS})
UNION ALL
SELECT doc_key, station, {format_iso_timestamp("ts")}, {render_per_column("{c}", TIME_PARTS)}, {season("obs_month")}, {ALL_FIELDS}, true
FROM ({_CANDIDATE_DOCUMENTS}) ANTI JOIN reading_docs USING (doc_key) WHERE doc_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY doc_key ORDER BY source_file, line_no) = 1
"""

RESUME_DOCUMENT_LOAD = f"""
WITH files AS (
    SELECT source_file, if(row_number() OVER (ORDER BY source_file) <= count(*) OVER () // 2, 1, 2) AS first_run
    FROM csv_lines WHERE {_IS_DELIVERY} GROUP BY source_file),
lines AS (
    SELECT first_run, doc_key,
           if(doc_key NOT IN (SELECT doc_key FROM reading_docs), min(first_run) OVER (PARTITION BY doc_key), NULL)
               AS inserted_by
    FROM ({_CANDIDATE_DOCUMENTS}) JOIN files USING (source_file))
SELECT run_no, count(doc_key) AS total, count(DISTINCT doc_key) FILTER (inserted_by = run_no) AS inserted,
       total - inserted AS skipped, count(first_run) - total AS set_aside,
       count(DISTINCT doc_key) FILTER (inserted_by <= run_no) + (SELECT count(*) FROM reading_docs) AS collection_size
FROM range(1, 4) runs(run_no) LEFT JOIN lines ON first_run <= run_no GROUP BY run_no
"""
