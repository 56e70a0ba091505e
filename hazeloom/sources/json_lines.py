"""Read and write JSON Lines files, preserving null fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeloom.functions.times import time_text


def to_json_records(df: DataFrame) -> DataFrame:
    """Serialise each row to a JSON object in ``record``, formatting timestamps as ``yyyy-MM-ddTHH:mm:ss``."""
    columns = [
        time_text(name).alias(name) if dtype == "timestamp_ntz" else name
        for name, dtype in df.dtypes
    ]
    return df.select(
        F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("record")
    )


def write_json_lines(df: DataFrame, directory: str) -> None:
    to_json_records(df).write.text(directory)


def read_raw_records(spark: SparkSession, directory: str) -> DataFrame:
    """Read unparsed lines into the ``record`` column."""
    return spark.read.schema("record string").text(directory)


def read_json_lines(spark: SparkSession, directory: str, ddl: str) -> DataFrame:
    """Read JSON Lines with an explicit schema, failing on malformed records."""
    return spark.read.schema(ddl).json(directory, mode="FAILFAST")
