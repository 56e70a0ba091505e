"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazeloom.operators.sampling import draw, split_at_random
from hazeloom.schema import READINGS, Table
from hazeloom.sources.inline import create_small_df

HEADER = "No,year,month,day,hour,PM2.5,TEMP,wd,station"


def hour(offset: float) -> datetime:
    return datetime(2015, 1, 1) + timedelta(hours=offset)


def make_table_df(
    spark: SparkSession, table: Table, records: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the table's schema, filling missing fields with null."""
    columns = StructType.fromDDL(table.ddl).names
    return create_small_df(
        spark, [[record.get(name) for name in columns] for record in records], table.ddl
    )


def make_hourly_readings(
    spark: SparkSession, **pm25_by_station: Sequence[float | None]
) -> DataFrame:
    """Create hourly readings from each station's PM2.5 values."""
    rows = [
        (station, hour(n), pm25)
        for station, values in pm25_by_station.items()
        for n, pm25 in enumerate(values)
    ]
    records = [
        {"reading_id": i, "station": s, "ts": ts, "pm25": pm25}
        for i, (s, ts, pm25) in enumerate(rows)
    ]
    return make_table_df(spark, READINGS, records)


def deliver(directory: Path, filename: str, *lines: str, header: str = HEADER) -> str:
    """Write a synthetic station CSV file under ``directory`` and return that directory."""
    path = directory / filename
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([header, *lines]) + "\n", encoding="utf-8")
    return str(directory)


def call(
    request_id: int,
    backend: str,
    method: str,
    target: int | str | None = None,
    **fields,
) -> dict:
    """Build a request log entry. ``fields`` sets the payload's ``station``, hour offset ``at`` and ``pm25``."""
    request = {"request_id": request_id, "backend": backend, "verb": method}
    request["observation_id" if backend == "sql" else "doc_key"] = target
    if method in ("POST", "PUT"):
        ts = hour(fields.get("at", 0))
        payload = {
            "station": fields.get("station", "A"),
            "timestamp": ts.isoformat(),
            "weather": {},
        }
        payload |= {"year": ts.year, "month": ts.month, "day": ts.day, "hour": ts.hour}
        request["payload"] = json.dumps(
            payload | {"pollutants": {"PM2_5": fields.get("pm25")}}
        )
    return request


def make_synthetic_examples(spark: SparkSession, num_rows: int) -> DataFrame:
    """Create randomly split examples with a nonlinear label. Of the four features, one is noise and one constant."""
    a, b, noise = (draw("reading_id", name) for name in ("a", "b", "noise"))
    columns = {
        "features": F.array(a, b, noise, F.lit(7.0)).cast("array<float>"),
        "actual": 200 * a * a + 50 * b,
    }
    return split_at_random(
        spark.range(num_rows).toDF("reading_id").withColumns(columns)
    )


def relative_absolute_error(predictions_df: DataFrame) -> float:
    """Return the mean absolute error relative to a baseline that predicts the mean."""
    pdf = predictions_df.select("actual", "predicted").toPandas()
    return (pdf["actual"] - pdf["predicted"]).abs().mean() / (
        pdf["actual"] - pdf["actual"].mean()
    ).abs().mean()


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` without capturing stdout, which is not thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def column(df: DataFrame, column_name: str, order_by: str = "reading_id") -> list:
    return [row[column_name] for row in df.orderBy(order_by).collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(
        (tuple(row) for row in df.select(*columns or ["*"]).collect()), key=_sort_key
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return pa.table(connection.sql(statement))


def assert_same_rows(actual: pa.Table, *expected: pa.Table) -> None:
    """Assert that tables match, ignoring row order. With several expected tables, each value may match any of them."""
    assert all(actual.column_names == table.column_names for table in expected)
    columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    actual_rows, *expected_row_lists = (
        sorted(zip(*(t[c].to_pylist() for c in columns)), key=_sort_key)
        for t in (actual, *expected)
    )
    for row, *candidates in zip(actual_rows, *expected_row_lists):
        matches = row in candidates or all(
            any(_is_close(value, x) for x in allowed)
            for value, *allowed in zip(row, *candidates)
        )
        assert matches, f"{columns}\n{row}\n{candidates}"
    assert all(len(actual_rows) == len(rows) for rows in expected_row_lists)


def run_sql_with_both_roundings(statement: str, data_dir: str) -> list[pa.Table]:
    """Run the query with ties rounded down and up. Results differ only where a double is within 1e-9 of a tie."""
    variants = {
        statement.replace("round_even(", f"round_even({epsilon} + ")
        for epsilon in ("-1e-9", "1e-9")
    }
    return [run_sql(variant, data_dir) for variant in variants]


def assert_close_to_exact_density(curve: pd.DataFrame, values: np.ndarray) -> None:
    curve = curve.sort_values("point_no")
    points = np.linspace(values.min(), values.max(), 200)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-(((points[:, None] - values) / bandwidth) ** 2) / 2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    exact_density = kernels.mean(axis=1)
    np.testing.assert_allclose(curve["x"], points, atol=1e-9)
    np.testing.assert_allclose(curve["bandwidth"], bandwidth)
    np.testing.assert_allclose(
        curve["density"], exact_density, atol=0.003 * exact_density.max()
    )


def _sort_key(value) -> tuple:
    if isinstance(value, (tuple, list, dict)):
        return (
            1,
            [
                _sort_key(item)
                for item in (value.values() if isinstance(value, dict) else value)
            ],
        )
    if value is None:
        return (0,)
    return (1, value) if value == value else (2,)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        return list(actual) == list(expected) and _is_close(
            list(actual.values()), list(expected.values())
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (int, float, Decimal)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
