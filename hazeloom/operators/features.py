"""Feature engineering for training and scoring, with a shared encoding of time and wind."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeloom.execution import materialize
from hazeloom.functions.times import calendar_features, season
from hazeloom.functions.values import finite
from hazeloom.functions.wind import compass_degrees, lenient_degrees, wind_vector
from hazeloom.operators.keyed import filter_by_batch_keys
from hazeloom.operators.ranking import assign_ids, top
from hazeloom.operators.windows import (
    add_lags,
    fill_and_lag,
    lag_name,
    filter_with_station_and_time,
    build_station_series,
)
from hazeloom.schema import MEASURES

LABEL = "pm25"
LAGGED = ("pm25", "so2", "no2", "co", "temperature", "wspm")
LAGS = (1, 2)
STATION_PREFIX = "st_"
# Fallback timestamp for scoring a reading that has none.
DEFAULT_TIME = "2013-01-01T00:00:00"

# Numeric features, in order. PM10 is excluded because it includes PM2.5 and would leak the label.
MEASURED_INPUTS = tuple(name for name in MEASURES if name not in (LABEL, "pm10"))
TIME_INPUTS = (
    "hour_of_day",
    "day_of_week",
    "hour_sin",
    "hour_cos",
    "month_sin",
    "month_cos",
)
LAG_INPUTS = tuple(lag_name(name, lag) for name in LAGGED for lag in LAGS)
NUMERIC_INPUTS = (*MEASURED_INPUTS, *TIME_INPUTS, "wind_u", "wind_v", *LAG_INPUTS)
# The current PM2.5 value: both a feature and the naive baseline for next-hour forecasts.
PERSISTENCE = "persistence"

_MAX_BROADCAST_STATIONS = 200_000


def encode_time_and_wind(readings: DataFrame) -> DataFrame:
    """Add calendar fields, cyclical time encodings, strict and lenient wind angles, and the wind vector."""
    angles = {
        "degrees": compass_degrees("wd"),
        "lenient_degrees": lenient_degrees("wd"),
    }
    encoded = readings.withColumns(
        {**calendar_features("ts"), "season": season(F.month("ts")), **angles}
    )
    return encoded.withColumns(wind_vector(finite("wspm"), F.col("degrees")))


def lag_features(readings: DataFrame) -> DataFrame:
    """Return the per-station row number (``place``) and unimputed lags of each reading with a station and time."""
    series = add_lags(
        build_station_series(readings, LAGGED), LAGGED, LAGS
    ).running_total("place", F.lit(1))
    return series.rows().select("reading_id", "station", "ts", "place", *LAG_INPUTS)


def training_features(readings: DataFrame) -> DataFrame:
    """Return the label and numeric features of every reading that is complete after forward and backward fill."""
    # Wind directions are cheaper to shuffle as degrees. An unrecognized one becomes NaN so it is not filled as missing.
    degrees = F.when(
        F.col("wd").isNotNull(), F.coalesce(compass_degrees("wd"), F.lit(float("nan")))
    )
    series = build_station_series(
        readings.withColumn("degrees", degrees), [*MEASURES, "degrees"]
    )
    filled = fill_and_lag(
        series, [*MEASURES, "degrees"], LAGGED, LAGS, then_backward=True
    ).rows()
    complete = filled.dropna(subset=[*MEASURES, *LAG_INPUTS, "degrees"])
    encoded = complete.withColumns(
        calendar_features("ts") | wind_vector(F.col("wspm"), F.col("degrees"))
    )
    return encoded.select("reading_id", "station", "ts", LABEL, *NUMERIC_INPUTS)


def build_station_index(df: DataFrame) -> DataFrame:
    """Assign each distinct station a ``station_index``, its position in the one-hot vector."""
    indexed, _ = assign_ids(
        df.select("station").distinct(), ["station"], "station_index", after=-1
    )
    return indexed.withColumn("station_index", F.col("station_index").cast("int"))


def get_feature_names(feature_list: DataFrame) -> list[str]:
    """Collect a model's feature names in order. The list is fixed by the model and does not grow with the data."""
    return [
        row.feature_name
        for row in sorted(feature_list.collect(), key=lambda row: row.feature_no)
    ]


def get_default_feature_names(
    readings: DataFrame, indicators: int | None = None
) -> list[str]:
    """Return all numeric feature names, followed by a one-hot indicator per station in code-point order.

    Each indicator widens every row. For a large network, ``indicators`` limits them to the top stations by row count.
    """
    station_counts = filter_with_station_and_time(readings).groupBy("station").count()
    if indicators is not None:
        station_counts = top(station_counts, [F.desc("count"), "station"], indicators)
    return [
        *NUMERIC_INPUTS,
        *sorted(STATION_PREFIX + row.station for row in station_counts.collect()),
    ]


def build_feature_columns(
    feature_names: Sequence[str], element_type: str
) -> list[Column]:
    """Build one column per feature. ``st_<station>`` is 1 for that station; unknown features default to 0."""

    def resolve_feature(name: str) -> Column:
        if name in (*NUMERIC_INPUTS, PERSISTENCE):
            return F.col(name)
        if name.startswith(STATION_PREFIX):
            return F.col("station").eqNullSafe(name.removeprefix(STATION_PREFIX))
        return F.lit(0)

    return [resolve_feature(name).cast(element_type) for name in feature_names]


def build_feature_array(
    feature_names: Sequence[str], element_type: str = "double"
) -> Column:
    """Combine the output of ``build_feature_columns`` into an array column."""
    return F.array(*build_feature_columns(feature_names, element_type))


def to_tensors(features: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Convert each row to a single-precision label and a feature sequence with one time step."""
    sequence = F.array(build_feature_array(feature_names, "float"))
    return features.select(
        "reading_id",
        F.col(LABEL).cast("float").alias("label"),
        sequence.alias("tensor"),
    )


def _serving_encodings() -> dict[str, Column]:
    ts = F.coalesce("ts", F.lit(DEFAULT_TIME).cast("timestamp_ntz"))
    return calendar_features(ts) | wind_vector(F.col("wspm"), lenient_degrees("wd"))


def build_features_without_history(readings: DataFrame) -> DataFrame:
    """Add numeric features without history: missing measures default to 0 and lags copy the current value."""
    imputed = readings.withColumns(
        {name: F.coalesce(finite(name), F.lit(0.0)) for name in MEASURES}
    )
    lags = {lag_name(name, lag): F.col(name) for name in LAGGED for lag in LAGS}
    return imputed.withColumns(_serving_encodings() | lags)


def build_features_with_history(readings: DataFrame) -> DataFrame:
    """Build numeric features and ``persistence`` for every reading with a station and timestamp.

    Uses actual lags and forward fill only, so later readings cannot leak in. Values that are still missing
    default to 0, and a lag that reaches before the start of the series copies the current value.
    """
    measures = (LABEL, *MEASURED_INPUTS)
    series = build_station_series(readings, [*measures, "wd"])
    filled = fill_and_lag(series, [*measures, "wd", "ts"], [*LAGGED, "ts"], LAGS).rows()

    def get_lag_or_current(name: str, lag: int) -> Column:
        return F.when(F.col(lag_name("ts", lag)).isNull(), F.col(name)).otherwise(
            F.col(lag_name(name, lag))
        )

    columns = {name: F.col(name) for name in measures} | {PERSISTENCE: F.col(LABEL)}
    columns |= {
        lag_name(name, lag): get_lag_or_current(name, lag)
        for name in LAGGED
        for lag in LAGS
    }
    imputed = filled.withColumns(
        {name: F.coalesce(expr, F.lit(0.0)) for name, expr in columns.items()}
    )
    return imputed.withColumns(_serving_encodings()).select(
        "reading_id", "station", "ts", *NUMERIC_INPUTS, PERSISTENCE
    )


def build_request_features(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Return ``build_features_with_history`` features for the last reading of each requested station and time."""
    join_keys = ["station", "ts"]
    latest_ids = (
        filter_with_station_and_time(readings)
        .groupBy(*join_keys)
        .agg(F.max("reading_id").alias("reading_id"))
    )
    targets = materialize(filter_by_batch_keys(latest_ids, requests, join_keys))
    # Filtering out the other stations is only an optimization, so it is not worth a shuffle by station.
    stations = targets.select("station").distinct()
    if stations.count() <= _MAX_BROADCAST_STATIONS:
        readings = readings.join(F.broadcast(stations), "station", "left_semi")
    features = build_features_with_history(readings).join(
        targets, "reading_id", "left_semi"
    )
    return (
        requests.select("request_id", *join_keys)
        .join(features, join_keys)
        .select("request_id", "reading_id", *join_keys, *NUMERIC_INPUTS)
    )


def build_next_hour_examples(readings: DataFrame) -> DataFrame:
    """Build history features for the last reading per station and time, with the next hour's PM2.5 as ``actual``."""
    deduplicated = (
        filter_with_station_and_time(readings)
        .groupBy("station", "ts")
        .agg(
            F.max("reading_id").alias("reading_id"),
            F.max_by(finite(LABEL), "reading_id").alias("actual"),
        )
    )
    next_hour = deduplicated.select(
        "station", (F.col("ts") - F.expr("INTERVAL 1 HOUR")).alias("ts"), "actual"
    )
    labels = (
        deduplicated.drop("actual")
        .join(next_hour, ["station", "ts"], "left")
        .select("reading_id", "actual")
    )
    return build_features_with_history(readings).join(labels, "reading_id")
