"""Streaming sink that writes to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hazeloom.execution import scratch_scope
from hazeloom.sources.store import ChangeSet, Store


def build_stream_writer(
    stream_df: DataFrame, checkpoint_path: str, every: str | None
) -> DataStreamWriter:
    """Build a writer with the trigger interval ``every``, or an ``availableNow`` trigger if none is given."""
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_path)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def write_stream_to_store(
    stream_df: DataFrame,
    location: str,
    stream_name: str,
    compute_changes: Callable[[Store, DataFrame], ChangeSet],
    every: str | None,
) -> StreamingQuery:
    """Start a query that commits each micro-batch's changes. Reusing ``stream_name`` resumes from its checkpoint.

    The batch ID is committed in the same store version as the changes, which makes writes idempotent:
    a batch that Spark redelivers after a restart is detected and skipped.
    """
    spark = stream_df.sparkSession
    last_batch_key = f"last_batch_of_{stream_name}"
    store = Store(spark, location)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal store
        store = store.refreshed()
        if batch_id <= store.marks.get(last_batch_key, -1):
            # Consume the batch anyway, because a stateful query only saves its state when the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(spark):
            store.commit(
                compute_changes(store, batch_df)
                | ChangeSet(marks={last_batch_key: batch_id})
            )

    return (
        build_stream_writer(stream_df, f"{location}/_streams/{stream_name}", every)
        .outputMode("update")
        .foreachBatch(commit_batch)
        .start()
    )
