from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from hazeloom.operators.series import MIN_BLOCK_ROWS_SETTING
from hazeloom.session import build_local_session
from tests.awkward_network import write_edge_case_tables
from tests.helpers import get_physical_plan


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_local_session()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark: SparkSession) -> SparkSession:
    """Return a session that splits series into blocks, as on large datasets, and uses a time zone with DST."""
    session = spark.newSession()
    session.conf.set(MIN_BLOCK_ROWS_SETTING, 1)
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(awkward_data: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory in which every table except ``feature_list`` is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    for path in Path(awkward_data).iterdir():
        table = pq.read_table(path)
        pq.write_table(
            table if path.stem == "feature_list" else table.slice(0, 0),
            data_dir / path.name,
        )
    return str(data_dir)


@pytest.fixture(params=["medium_data", "awkward_data"])
def any_data(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
