"""Validate the JSON payloads of create and update requests."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeloom.functions.times import PAYLOAD_TIME_PATTERN, parse_time, time_parts
from hazeloom.functions.values import (
    any_of,
    any_overflow,
    any_parse_failure,
    decimal_measures,
    parse_doubles,
    parse_rounded,
    array_to_columns,
)
from hazeloom.schema import (
    FIELDS,
    MAX_STATION_LENGTH,
    MAX_WD_LENGTH,
    MEASURES,
    RELATIONAL_BACKEND,
    TIME_PARTS,
)

CREATE = "POST"
READ = "GET"
UPDATE = "PUT"
DELETE = "DELETE"
CHANGE_VERBS = (CREATE, UPDATE, DELETE)
PAYLOAD_VERBS = (CREATE, UPDATE)

# Maps each column name to its JSON path in the payload.
PAYLOAD_KEYS = {
    "station": "station",
    "timestamp": "timestamp",
    "obs_year": "year",
    "obs_month": "month",
    "obs_day": "day",
    "obs_hour": "hour",
    "pm25": "pollutants.PM2_5",
    "pm10": "pollutants.PM10",
    "so2": "pollutants.SO2",
    "no2": "pollutants.NO2",
    "co": "pollutants.CO",
    "o3": "pollutants.O3",
    "temperature": "weather.TEMP",
    "pres": "weather.PRES",
    "dewp": "weather.DEWP",
    "rain": "weather.RAIN",
    "wd": "weather.wd",
    "wspm": "weather.WSPM",
}
_STRING_FIELDS = ("station", "timestamp", "wd")
_OBJECT_FIELDS = ("pollutants", "weather")
_REQUEST_COLUMNS = ("request_id", "backend", "verb", "observation_id", "doc_key")


def filter_requests(
    requests_df: DataFrame, backend: str, verbs: Collection[str]
) -> DataFrame:
    return requests_df.where((F.col("backend") == backend) & F.col("verb").isin(*verbs))


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Return one row per distinct request, with either its parsed record or its first rejection ``reason``.

    The record has ``station``, ``ts`` and the unrounded fields, plus a ``rounded`` struct in the relational types
    for that backend. Only rejected requests retain ``payload``. Requests that need no payload are always valid.

    For duplicate JSON keys, the last value is used. This requires a session-wide setting, which is enabled here.
    """
    requests_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The JSON parser ignores trailing content after the first value. To detect it, wrap the payload in an
    # array with its hash as a sentinel: the payload is well-formed only if the sentinel is the second element.
    sentinel = F.xxhash64("payload").cast("string")
    wrapped_json = F.try_parse_json(
        F.concat(F.lit("["), "payload", F.lit(","), sentinel, F.lit("]"))
    )
    requires_payload = F.col("verb").isin(*PAYLOAD_VERBS)
    deduplicated_df = requests_df.select(*_REQUEST_COLUMNS, "payload").distinct()
    parsed_df = deduplicated_df.withColumn(
        "json",
        F.when(requires_payload & F.col("payload").rlike(r"^\s*+\{"), wrapped_json),
    )

    raw_fields_df = parsed_df.select(
        *_REQUEST_COLUMNS,
        "payload",
        F.try_variant_get("json", "$[1]", "string")
        .eqNullSafe(sentinel)
        .alias("is_object"),
        *[_get_payload_string(name).alias(name) for name in _STRING_FIELDS],
        F.array(*map(_get_payload_string, TIME_PARTS)).alias("part_texts"),
        F.array(*map(_get_payload_string, MEASURES)).alias("measure_texts"),
        _json_types([PAYLOAD_KEYS[name] for name in _STRING_FIELDS]).alias(
            "text_types"
        ),
        _json_types(_OBJECT_FIELDS).alias("object_types"),
    )
    typed_df = raw_fields_df.withColumns(
        {
            "ts": parse_time("timestamp", PAYLOAD_TIME_PATTERN),
            "parts": parse_doubles(F.col("part_texts")),
            "measures": parse_doubles(F.col("measure_texts")),
            "rounded": F.when(
                F.col("backend") == RELATIONAL_BACKEND,
                parse_rounded(F.col("measure_texts")),
            ),
        }
    )
    is_valid = F.col("reason").isNull()
    masked_cols = {
        name: F.when(is_valid, F.col(name))
        for name in ("station", "ts", "wd", "measures", "rounded")
    }
    masked_cols["payload"] = F.when(~is_valid, F.col("payload"))
    relational_struct = F.struct(
        *[
            value.alias(name)
            for name, value in decimal_measures(F.col("rounded")).items()
        ],
        "wd",
    )
    return (
        typed_df.withColumn("reason", F.when(requires_payload, _rejection_reason()))
        .withColumns(masked_cols)
        .withColumns(array_to_columns(F.col("measures"), MEASURES))
        .select(
            *_REQUEST_COLUMNS,
            "reason",
            "station",
            "ts",
            *FIELDS,
            relational_struct.alias("rounded"),
            "payload",
        )
    )


def rejected_requests(validated_df: DataFrame) -> DataFrame:
    rejected_df = validated_df.where(F.col("reason").isNotNull())
    return rejected_df.select("request_id", "backend", "verb", "reason", "payload")


def _get_payload_string(name: str) -> Column:
    return F.try_variant_get("json", f"$[0].{PAYLOAD_KEYS[name]}", "string")


def _json_types(keys: Sequence[str]) -> Column:
    """Return the type names of the values at ``keys``, skipping missing and null values."""
    values = F.array(
        *[F.try_variant_get("json", f"$[0].{key}", "variant") for key in keys]
    )
    return F.filter(
        F.transform(values, lambda value: F.schema_of_variant(value)),
        lambda name: name != "VOID",
    )


def _rejection_reason() -> Column:
    missing_field_checks = [
        F.col("station").isNull(),
        F.col("timestamp").isNull(),
        F.exists("part_texts", lambda text: text.isNull()),
        F.size("object_types") < len(_OBJECT_FIELDS),
    ]
    type_mismatch_checks = [
        F.exists("text_types", lambda name: name != "STRING"),
        F.exists("object_types", lambda name: ~name.startswith("OBJECT")),
        F.exists("parts", lambda part: part.isNull() | (part % 1 != 0)),
        any_parse_failure(F.col("measure_texts"), F.col("measures")),
    ]
    has_invalid_time = F.col("ts").isNull() | (
        F.col("parts") != F.array(*time_parts("ts").values()).cast("array<double>")
    )
    overflow_checks = [
        F.length("station") > MAX_STATION_LENGTH,
        F.length("wd") > MAX_WD_LENGTH,
        any_overflow(F.col("rounded")),
    ]
    return (
        F.when(~F.col("is_object"), "bad_json")
        .when(any_of(missing_field_checks), "missing_field")
        .when(any_of(type_mismatch_checks), "bad_type")
        .when(has_invalid_time, "bad_time")
        .when(
            (F.col("backend") == RELATIONAL_BACKEND) & any_of(overflow_checks),
            "too_large",
        )
    )
