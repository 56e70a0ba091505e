"""DuckDB SQL equivalents of the feature engineering queries."""

from hazeloom.functions.wind import COMPASS_POINTS
from hazeloom.operators.features import (
    LAG_INPUTS,
    LAGGED,
    MEASURED_INPUTS,
    NUMERIC_INPUTS,
)
from hazeloom.queries.lookups_sql import FETCH_REQUESTED_READINGS
from hazeloom.queries.tables_sql import (
    ALL_FIELDS,
    SERIES_WINDOW,
    CLEAN_READINGS,
    READINGS_WITH_STATION_AND_TIME,
    render_per_column,
    fields,
    season,
)
from hazeloom.schema import MEASURES

_DEGREES = f"(list_position({list(COMPASS_POINTS)}, wd) - 1) * 22.5::DOUBLE"
_NORMALIZED_WD = r"upper(regexp_replace(wd, '^\s+|\s+$', '', 'g'))"
_LENIENT_DEGREES = f"coalesce((list_position({list(COMPASS_POINTS)}, {_NORMALIZED_WD}) - 1) * 22.5::DOUBLE, 0)"
_CALENDAR_FEATURES = "hour(ts) AS hour_of_day, isodow(ts) - 1 AS day_of_week"
_CYCLICAL_FEATURES = """
sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos,
sin(2 * pi() * month(ts) / 12) AS month_sin, cos(2 * pi() * month(ts) / 12) AS month_cos
"""
_LAGS = render_per_column(
    "lag({c}, 1) OVER series AS {c}_lag_1, lag({c}, 2) OVER series AS {c}_lag_2", LAGGED
)
_FORWARD_FILL = f"last_value({{c}} IGNORE NULLS) OVER ({SERIES_WINDOW})"
_BACKWARD_FILL = f"first_value({{c}} IGNORE NULLS) OVER ({SERIES_WINDOW} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
_NULL_COUNT = render_per_column("({c} IS NULL)::INTEGER", separator=" + ")
_FEATURE_VALUE = f"""
CASE feature_name {render_per_column("WHEN '{c}' THEN {c}", NUMERIC_INPUTS, " ")} WHEN 'st_' || station THEN 1 ELSE 0 END
"""


def _wind_vector_sql(degrees: str) -> str:
    return f"wspm * cos(radians({degrees})) AS wind_u, wspm * sin(radians({degrees})) AS wind_v"


FILL_GAPS = f"""
SELECT reading_id, station, ts, {ALL_FIELDS}, gaps - ({_NULL_COUNT}) AS filled
FROM (SELECT reading_id, station, ts, {render_per_column(f"coalesce({_FORWARD_FILL}, {_BACKWARD_FILL}) AS {{c}}")}, {_NULL_COUNT} AS gaps
      FROM ({READINGS_WITH_STATION_AND_TIME}))
"""

LAG_FEATURES = f"""
SELECT reading_id, station, ts, row_number() OVER series AS place, {_LAGS}
FROM ({READINGS_WITH_STATION_AND_TIME}) WINDOW series AS ({SERIES_WINDOW})
"""

ENCODE_TIME_AND_WIND = f"""
SELECT reading_id, {_CALENDAR_FEATURES}, {season("month(ts)")} AS season, {_CYCLICAL_FEATURES}, {_DEGREES} AS degrees,
       {_LENIENT_DEGREES} AS lenient_degrees, {_wind_vector_sql(_DEGREES)}
FROM ({CLEAN_READINGS})
"""

BUILD_FEATURES = f"""
SELECT reading_id, station, ts, pm25, {render_per_column("{c}", NUMERIC_INPUTS)},
       dense_rank() OVER (ORDER BY station) - 1 AS station_index
FROM (SELECT *, {_CALENDAR_FEATURES}, {_CYCLICAL_FEATURES}, {_wind_vector_sql(_DEGREES)}, {_LAGS} FROM ({FILL_GAPS}) WINDOW series AS ({SERIES_WINDOW}))
WHERE {render_per_column("{c} IS NOT NULL", (*MEASURES, *LAG_INPUTS, "wind_u"), " AND ")}
"""

FEATURE_TENSORS = f"""
SELECT reading_id, pm25::FLOAT AS label, [list(({_FEATURE_VALUE})::FLOAT ORDER BY feature_no)] AS tensor
FROM ({BUILD_FEATURES}), feature_list GROUP BY ALL
"""

SPLIT_BY_TIME = f"""
WITH numbered AS (SELECT *, row_number() OVER (ORDER BY ts) AS place, count(*) OVER () AS n FROM ({BUILD_FEATURES}))
SELECT reading_id, station, ts,
       CASE WHEN ts <= (SELECT ts FROM numbered WHERE place = (8 * n + 9) // 10) THEN 'train'
            WHEN ts <= (SELECT ts FROM numbered WHERE place = (9 * n + 9) // 10) THEN 'validation'
            ELSE 'test' END AS split
FROM numbered
"""

SERVING_FEATURES = f"""
WITH known AS (
    SELECT request_id, station, ts, {fields("if(isfinite({c}), {c}, 0)")}
    FROM ({FETCH_REQUESTED_READINGS}) WHERE found),
inputs AS (
    SELECT *, {_CALENDAR_FEATURES}, {_CYCLICAL_FEATURES}, {_wind_vector_sql(_LENIENT_DEGREES)}, {render_per_column("{c} AS {c}_lag_1, {c} AS {c}_lag_2", LAGGED)}
    FROM known)
SELECT request_id, station, ts, list({_FEATURE_VALUE} ORDER BY feature_no) AS features
FROM inputs, feature_list GROUP BY ALL
"""

_LAGS_WITH_FALLBACK = "lag({c}, 1, {c}) OVER series AS {c}_lag_1, lag({c}, 2, {c}) OVER series AS {c}_lag_2"

SERVING_FEATURES_WITH_HISTORY = f"""
WITH carried AS (
    SELECT reading_id, station, ts, {fields(f"coalesce({_FORWARD_FILL}, 0)", render_per_column(_FORWARD_FILL, ["wd"]))}
    FROM ({READINGS_WITH_STATION_AND_TIME})),
inputs AS (
    SELECT station, ts, reading_id, {render_per_column("{c}", MEASURED_INPUTS)}, {_CALENDAR_FEATURES}, {_CYCLICAL_FEATURES},
           {_wind_vector_sql(_LENIENT_DEGREES)}, {render_per_column(_LAGS_WITH_FALLBACK, LAGGED)}
    FROM carried WINDOW series AS ({SERIES_WINDOW}))
SELECT request_id, inputs.* EXCLUDE (station, ts) FROM forecast_requests JOIN inputs USING (station, ts)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY reading_id DESC) = 1
"""
