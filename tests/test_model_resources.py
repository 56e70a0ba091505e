"""Tests for disk usage and per-task resource usage during model fitting and scoring."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazeloom.execution import scratch_scope
from hazeloom.operators.features import (
    NUMERIC_INPUTS,
    build_feature_array,
    training_features,
)
from hazeloom.plans.datasets import prepare_examples
from hazeloom.schema import MEASURES
from tests.helpers import column

FEATURE_COLUMNS = ["a", "b", "c", "d"]


@pytest.fixture
def new_shuffle_files(spark):
    """Return a function that lists the sizes of shuffle files written during the test and still on disk."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    def get_file_size(path):
        try:
            return path.stat().st_size
        except FileNotFoundError:
            return 0

    existing_files = list_shuffle_files()
    return lambda: [
        get_file_size(path) for path in list_shuffle_files() - existing_files
    ]


def spy_on(monkeypatch, module, name, observe):
    """Patch a function to record ``observe(*args)`` before each call, and return the list of recorded values."""
    recorded, original = [], getattr(module, name)
    monkeypatch.setattr(
        module, name, lambda *args: recorded.append(observe(*args)) or original(*args)
    )
    return recorded


def make_synthetic_readings(spark, num_rows):
    """Build hourly readings for three stations, with a separate range of 50 values for each measure."""
    measures = {
        name: F.pmod(F.hash("id", F.lit(name)), 50) + 100.0 * i
        for i, name in enumerate(MEASURES)
    }
    ts_expr = "timestamp_ntz'2015-01-01' + make_dt_interval(0, id) AS ts"
    df = spark.range(num_rows).selectExpr(
        "id", "id AS reading_id", "string(id % 3) AS station", ts_expr, "'N' AS wd"
    )
    return df.withColumns(measures).drop("id")


def list_table_dirs(root):
    return {path.parent for path in root.rglob("*.parquet")}


def test_prepare_examples_leaves_one_compact_table_and_minimal_shuffle_data(
    strained_spark, monkeypatch, tmp_path, new_shuffle_files
):
    readings = make_synthetic_readings(strained_spark, 30_000)
    scratch_dir = tmp_path / "scratch"
    baseline_dir = tmp_path / "plain"
    monkeypatch.setattr("hazeloom.execution.shared_folder", lambda _: str(scratch_dir))
    with scratch_scope(strained_spark):
        examples = prepare_examples(readings, NUMERIC_INPUTS)
        examples.write.parquet(str(baseline_dir))
        assert sum(new_shuffle_files()) < 30_000
        assert len(list_table_dirs(scratch_dir)) == 1
        scratch_bytes, baseline_bytes = (
            sum(path.stat().st_size for path in root.rglob("*.parquet"))
            for root in (scratch_dir, baseline_dir)
        )
        assert scratch_bytes < 0.8 * baseline_bytes
        expected = training_features(readings).withColumn(
            "features", build_feature_array(NUMERIC_INPUTS, "float")
        )
        assert column(examples, "features") == column(expected, "features")
