"""Read station CSV files, with strict validation for staging or permissive parsing for analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeloom.functions.times import time_from_parts, utc_now
from hazeloom.functions.values import (
    any_of,
    any_overflow,
    any_parse_failure,
    decimal_measures,
    is_number,
    null_if_missing,
    parse_doubles,
    parse_integer,
    parse_rounded,
    array_to_columns,
)
from hazeloom.schema import (
    FIELDS,
    MAX_STATION_LENGTH,
    MAX_WD_LENGTH,
    MEASURES,
    TIME_PARTS,
)
from hazeloom.sources.text_lines import TextFiles, read_files

SOURCE_FILE_PATTERN = "site_data_*.csv"

# Maps each column name to its header in the station CSV files.
HEADERS = {
    "row_no": "No",
    "obs_year": "year",
    "obs_month": "month",
    "obs_day": "day",
    "obs_hour": "hour",
    "pm25": "PM2.5",
    "pm10": "PM10",
    "so2": "SO2",
    "no2": "NO2",
    "co": "CO",
    "o3": "O3",
    "temperature": "TEMP",
    "pres": "PRES",
    "dewp": "DEWP",
    "rain": "RAIN",
    "wd": "wd",
    "wspm": "WSPM",
    "station": "station",
    "remark": "remark",
}
INTEGER_COLUMNS = ("row_no", *TIME_PARTS)
_LINE_COLUMNS = ("source_file", "line_no", "load_no", "line_text")
_STRING_COLUMNS = ("wd", "station", "remark")
# Quotes are escaped by doubling. The parser drops charToEscapeQuoteEscaping, so use a character no line contains.
_CSV_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": "\r"}


def read_source_files(
    spark: SparkSession, directory: str, pattern: str = SOURCE_FILE_PATTERN
) -> TextFiles:
    """Read matching source files non-recursively. Fails if the directory does not exist."""
    return read_files(spark, directory, pattern, recursive=False)


def read_csv_recursive(spark: SparkSession, directory: str) -> TextFiles:
    """Read all CSV files under the directory recursively. Fails if none are found."""
    return require_files(
        read_files(spark, directory, "*.csv", recursive=True), directory
    )


def require_files(files: TextFiles, directory: str) -> TextFiles:
    if not files.line_count:
        raise FileNotFoundError(f"no station files in {directory}")
    return files


def _fields(files: TextFiles) -> Column:
    """Split each line into fields. Parsers are bucketed by column count, so wide files do not slow narrow ones."""

    def parse_csv(width: int) -> Column:
        columns = [f"field_{i}" for i in range(width)]
        record = F.from_csv(
            "line_text",
            ", ".join(f"{name} string" for name in columns),
            _CSV_QUOTE_OPTIONS,
        )
        return F.transform(
            F.array(record), lambda fields: F.array(*[fields[name] for name in columns])
        )

    bucket_max_widths = {
        width.bit_length(): width for width in sorted(files.widths or [1])
    }.values()
    # Exploding a one-element array keeps the optimiser from repeating the parse in later filters.
    return F.explode_outer(
        F.coalesce(
            *[
                F.when(F.col("width") <= width, parse_csv(width))
                for width in bucket_max_widths
            ]
        )
    )


def _extract_raw_fields(files: TextFiles) -> DataFrame:
    """Extract each line's fields as strings by header name; missing values are null.

    The fields are returned in the array columns ``integer_texts``, ``measure_texts`` and ``label_texts``.
    """
    column_groups = {
        "integer_texts": INTEGER_COLUMNS,
        "measure_texts": MEASURES,
        "label_texts": _STRING_COLUMNS,
    }
    selected_cols = [name for columns in column_groups.values() for name in columns]

    def extract_group(columns: Sequence[str]) -> Column:
        indices = F.slice("places", selected_cols.index(columns[0]) + 1, len(columns))
        return F.transform(
            indices, lambda index: null_if_missing(F.get("fields", index))
        )

    lines_df = files.lines([HEADERS[name] for name in selected_cols]).withColumn(
        "fields", _fields(files)
    )
    return lines_df.withColumns(
        {group: extract_group(columns) for group, columns in column_groups.items()}
    )


def _parse_integer_fields() -> Column:
    return F.transform("integer_texts", lambda text: parse_integer(text))


def parse_lines(files: TextFiles) -> DataFrame:
    """Parse each data line into named columns. No lines are rejected; unparseable values become null."""
    parsed_df = _extract_raw_fields(files).withColumns(
        {
            "integers": _parse_integer_fields(),
            "measures": parse_doubles(F.col("measure_texts")),
        }
    )
    columns = (
        array_to_columns(F.col("integers"), INTEGER_COLUMNS)
        | array_to_columns(F.col("measures"), MEASURES)
        | array_to_columns(F.col("label_texts"), _STRING_COLUMNS)
    )
    return parsed_df.withColumns(columns).select(*_LINE_COLUMNS, *HEADERS)


def to_readings(files: TextFiles) -> DataFrame:
    """Convert data lines to readings, with ids in load order. Invalid timestamps become null."""
    ts = time_from_parts(*TIME_PARTS).alias("ts")
    return parse_lines(files).select(
        F.col("load_no").alias("reading_id"), "station", ts, *FIELDS
    )


def validate_lines(files: TextFiles) -> DataFrame:
    """Parse each data line into the staging types and add its first rejection ``reason``, if any."""
    integers = F.col("integers")
    rounded = F.col("rounded")
    parsed_df = _extract_raw_fields(files).withColumns(
        {
            "integers": _parse_integer_fields(),
            "rounded": parse_rounded(F.col("measure_texts")),
        }
    )
    columns = (
        array_to_columns(integers, INTEGER_COLUMNS)
        | decimal_measures(rounded)
        | array_to_columns(F.col("label_texts"), _STRING_COLUMNS)
    )
    is_too_long = (F.length("station") > MAX_STATION_LENGTH) | (
        F.length("wd") > MAX_WD_LENGTH
    )
    reason = (
        F.when(any_parse_failure(F.col("integer_texts"), integers), "bad_integer")
        .when(
            any_of(F.col(name).isNull() for name in (*TIME_PARTS, "station")),
            "missing_required",
        )
        .when(any_overflow(rounded) | is_too_long, "too_large")
    )
    validated_df = with_rejection_reason(parsed_df.withColumns(columns), reason)
    return validated_df.select(
        *_LINE_COLUMNS, *INTEGER_COLUMNS, *FIELDS, "station", "reason"
    )


def with_rejection_reason(df: DataFrame, reason: Column) -> DataFrame:
    """Add the rejection ``reason`` column and retain ``line_text`` only for rejected lines."""
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("line_text"))
    return df.withColumn("reason", reason).withColumn("line_text", rejected_text)


def staging_rows(validated_df: DataFrame, id_offset: int = 0) -> DataFrame:
    """Convert valid lines to staging rows, with ids above ``id_offset`` in load order."""
    return validated_df.where(F.col("reason").isNull()).select(
        (F.col("load_no") + id_offset).alias("staging_id"),
        "source_file",
        F.col("line_no").cast("int").alias("source_row_no"),
        *INTEGER_COLUMNS,
        *FIELDS,
        F.col("station").alias("station_name"),
        utc_now().alias("loaded_at"),
    )


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    return validated_df.where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "reason", "line_text"
    )


def infer_types(files: TextFiles) -> DataFrame:
    """Infer the narrowest type and count missing values for each column of each file."""
    types = ("empty", "integer", "double", "string")
    value = null_if_missing(F.col("field"))
    type_rank = (
        F.when(value.isNull(), types.index("empty"))
        .when(parse_integer(value, "bigint").isNotNull(), types.index("integer"))
        .when(is_number(value), types.index("double"))
        .otherwise(types.index("string"))
    )
    stats_df = (
        files.lines([])
        .select("source_file", _fields(files).alias("fields"))
        .select("source_file", F.posexplode("fields").alias("index", "field"))
        .groupBy("source_file", "index")
        .agg(
            F.max(type_rank).alias("type_no"),
            F.count("*").alias("lines"),
            F.count(value).alias("values"),
        )
    )
    columns_df = files.headers.select(
        "source_file", F.posexplode("names").alias("index", "column_name")
    )
    return columns_df.join(stats_df, ["source_file", "index"], "left").select(
        "source_file",
        (F.col("index") + 1).alias("column_no"),
        "column_name",
        F.get(F.lit(list(types)), F.zeroifnull("type_no")).alias("inferred_type"),
        F.zeroifnull("lines").alias("data_lines"),
        F.zeroifnull(F.col("lines") - F.col("values")).alias("missing"),
    )
