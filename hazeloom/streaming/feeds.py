"""Streaming sources: Parquet files landing in a directory, or a replay of a stored table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeloom.execution import scratch_path
from hazeloom.schema import Table

REPLAY_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory using the table's declared schema."""
    reader = spark.readStream.schema(table.ddl)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def replay(
    df: DataFrame,
    table: Table,
    order_col: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Backfill a streaming job with stored rows, in batches of ascending ``order_col``, a non-null ID column.

    ``start_query`` must start a query that stops once all available data is processed. The next batch is written
    only after that, so batch order does not depend on file modification times, and the job resumes from its
    checkpoint every time.
    """
    spark = df.sparkSession
    replay_dir = scratch_path(spark, "replay")
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    boundaries = sorted(
        set(df.agg(F.percentile_approx(order_col, quantiles)).first()[0] or [])
    )[:-1]
    batch_index = sum(
        ((F.col(order_col) > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    for i in range(len(boundaries) + 1):
        df.where(batch_index == i).write.parquet(replay_dir, mode="append")
        start_query(read_parquet_stream(spark, replay_dir, table)).awaitTermination()
