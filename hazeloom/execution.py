"""Utilities for shared scratch space, materializing intermediate results and running concurrent actions."""

from __future__ import annotations

import contextvars
import functools
import io
import math
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources
from typing import TypeVar

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeloom.filesystem import TemporaryFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

_TREE_REDUCE_FAN_IN = 16

_scratch_scope: contextvars.ContextVar[str | None] = contextvars.ContextVar(
    "scratch_scope", default=None
)
_app_scratch_dirs: dict[tuple[str, str], str] = {}
_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hazeloom-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is deleted when the enclosing scope or the application ends."""
    parent = _scratch_scope.get()
    if parent is None:
        shared_dir = shared_folder(spark)
        key = (spark.sparkContext.applicationId, shared_dir)
        if key not in _app_scratch_dirs:
            _app_scratch_dirs[key] = TemporaryFolder(spark, shared_dir).path
        parent = _app_scratch_dirs[key]
    return f"{parent}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created inside the block on exit, so it does not accumulate in long jobs."""
    temp_dir = TemporaryFolder(spark, shared_folder(spark))
    token = _scratch_scope.set(temp_dir.path)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        temp_dir.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    The result survives executor loss and has accurate size statistics, so Spark broadcasts it in a join
    only when it is actually small.
    """
    path = scratch_path(rows.sparkSession, "table")
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def transient_shuffles(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield an equivalent DataFrame whose shuffle files are cleaned up when the block exits.

    Otherwise shuffle files remain until the JVM garbage-collects their plan, so iterative jobs fill the disks.
    """
    pinned_df, java_rdd = _pin_query_plan(rows)
    try:
        yield pinned_df
    finally:
        java_rdd.cleanShuffleDependencies(True)


def _pin_query_plan(rows: DataFrame) -> tuple[DataFrame, JavaObject]:
    """Pin the query plan so downstream operations reuse its shuffles. Return the DataFrame and its backing RDD."""
    spark = rows.sparkSession
    java_rdd = rows._jdf.rdd()
    return (
        DataFrame(
            spark._jsparkSession.createDataFrame(java_rdd, rows._jdf.schema()), spark
        ),
        java_rdd,
    )


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
            entries = [(__package__, resources.files(__package__))]
            for name, entry in entries:
                if entry.is_dir():
                    entries += [
                        (f"{name}/{child.name}", child) for child in entry.iterdir()
                    ]
                elif name.endswith(".py"):
                    zip_file.writestr(name, entry.read_bytes())
        temp_dir = TemporaryFolder(spark, shared_folder(spark))
        temp_dir.publish("hazeloom-modules.zip", archive.getvalue())
        sc.addPyFile(f"{temp_dir.qualified()}/hazeloom-modules.zip")
        _shipped_app_ids.add(sc.applicationId)


def sum_arrays(partial_sums_df: DataFrame, shape: int | tuple[int, ...]) -> np.ndarray:
    """Sum per-task float64 arrays stored in a single binary column, tree-reducing so that few reach the driver.

    Avoids the RDD API, which would make every executor start and keep a second pool of Python workers.
    """

    def sum_buffers(buffers: Iterable[bytes]) -> np.ndarray:
        return sum(
            (np.frombuffer(buffer).reshape(shape) for buffer in buffers),
            np.zeros(shape),
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "sum": [
                    sum_buffers(
                        x.as_py() for batch in batches for x in batch["sum"]
                    ).tobytes()
                ]
            }
        )

    sums_df, java_rdd = _pin_query_plan(partial_sums_df.toDF("sum"))
    num_tasks = java_rdd.getNumPartitions()
    while num_tasks > _TREE_REDUCE_FAN_IN:
        num_tasks = math.ceil(num_tasks / _TREE_REDUCE_FAN_IN)
        shuffled_df = sums_df.withColumn(
            "task", F.spark_partition_id() % num_tasks
        ).repartitionById(num_tasks, "task")
        sums_df = shuffled_df.mapInArrow(sum_partition, "sum binary")
    return sum_buffers(row["sum"] for row in sums_df.collect())


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 8,
) -> list[Result]:
    """Run an independent Spark action for each item concurrently, to use cores that would otherwise be idle."""
    calls = [
        functools.partial(contextvars.copy_context().run, action, item)
        for item in items
    ]
    if len(calls) < 2:
        return [call() for call in calls]
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(call)) for call in calls
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    return map_concurrently(spark, lambda action: action(), actions)
