"""Test that failures, restarts and duplicate delivery do not change a stream's stored output."""

from contextlib import contextmanager
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from hazeloom.operators.features import build_features_without_history
from hazeloom.operators.relational import RelationalTables, build_hourly_view
from hazeloom.operators.windows import filter_with_station_and_time
from hazeloom.queries import streams_sql
from hazeloom.schema import (
    API_REQUESTS,
    DOCUMENT_OUTCOMES,
    READING_DOCS,
    READINGS,
    REJECTED_READINGS,
    STAGING_ROWS,
)
from hazeloom.sources.parquet import read_table
from hazeloom.sources.store import Store
from hazeloom.streaming import ingest, monitors
from hazeloom.streaming.feeds import read_parquet_stream, replay
from tests.helpers import (
    assert_same_rows,
    call,
    column,
    deliver,
    hour,
    run_sql,
    make_table_df,
    collect_sorted_tuples,
)


@contextmanager
def stop_during_commit(after_publishing):
    """Make the stream fail just before, or just after, its changes are committed."""
    original_commit = Store.commit

    def failing_commit(store, changes):
        if after_publishing:
            original_commit(store, changes)
        raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(Store, "commit", failing_commit)
        yield


class StreamHarness:
    """Append rows to a source directory and run a streaming job on the available data."""

    def __init__(self, spark, tmp_path, table, job):
        self.spark = spark
        self.table = table
        self.job = job
        self.folder = str(tmp_path / "inbox")
        self.location = str(tmp_path / "store")

    def deliver(self, rows):
        rows = (
            make_table_df(self.spark, self.table, rows)
            if isinstance(rows, list)
            else rows
        )
        rows.write.mode("append").parquet(self.folder)
        return self

    def catch_up(self):
        self.job(
            read_parquet_stream(self.spark, self.folder, self.table), self.location
        ).awaitTermination()
        return Store(self.spark, self.location)


def test_replay_emits_batches_in_ascending_order(spark, small_data, tmp_path):
    readings = read_table(spark, small_data, READINGS)
    batches = []

    def start_query(stream):
        writer = stream.writeStream.foreachBatch(
            lambda batch, _: batches.append(column(batch, "reading_id"))
        )
        return writer.trigger(availableNow=True).start(checkpointLocation=str(tmp_path))

    replay(readings.orderBy("pm25"), READINGS, "reading_id", start_query)
    assert len(batches) == 3
    assert [reading_id for batch in batches for reading_id in batch] == column(
        readings, "reading_id"
    )


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (
            monitors.track_station_status,
            monitors.STATION_STATUS,
            streams_sql.STREAM_STATION_STATUS,
        ),
        (
            monitors.track_daily_means,
            monitors.DAILY_MEANS,
            streams_sql.STREAM_DAILY_GUIDELINE,
        ),
        (
            monitors.track_moving_averages,
            monitors.CURRENT_MEANS,
            streams_sql.STREAM_MOVING_AVERAGES,
        ),
    ],
    ids=["status", "daily", "moving"],
)
def test_monitor_handles_restarts_and_out_of_order_data(
    spark, awkward_data, tmp_path, job, table, statement
):
    readings = read_table(spark, awkward_data, READINGS)
    harness = StreamHarness(spark, tmp_path, READINGS, job)
    with stop_during_commit(after_publishing=True):
        harness.deliver(readings.where("reading_id % 5000 > 3000")).catch_up()
    with stop_during_commit(after_publishing=False):
        harness.deliver(
            readings.where("reading_id % 5000 BETWEEN 1500 AND 3000")
        ).catch_up()
    store = harness.deliver(readings.where("reading_id % 5000 < 1500")).catch_up()
    expected = run_sql(statement, awkward_data)
    assert_same_rows(
        store.read(table).select(expected.column_names).toArrow(), expected
    )


def test_each_file_is_staged_once(spark, tmp_path):
    location = str(tmp_path / "store")
    input_dir = deliver(
        tmp_path / "in",
        "site_data_b.csv",
        "1,2015,1,1,0,1.005,1,N,A",
        "2,2015,1,1,1,NA,1,N,A",
    )
    with stop_during_commit(after_publishing=True):
        ingest.start_staging_stream(spark, input_dir, location).awaitTermination()
    deliver(tmp_path / "in", "site_data_a 10:00+%é.csv", "made up and unreadable")
    ingest.start_staging_stream(spark, input_dir, location).awaitTermination()
    assert collect_sorted_tuples(
        ingest.summarize_staged_files(Store(spark, location))
    ) == [
        ("site_data_a 10:00+%é.csv", 0, 1, 0, None),
        ("site_data_b.csv", 2, 0, 1, Decimal("1.01")),
    ]


def test_correction_in_later_batch_preserves_ids(spark, tmp_path):
    row = {"obs_year": 2015, "obs_month": 1, "obs_day": 1, "obs_hour": 0}
    harness = StreamHarness(spark, tmp_path, STAGING_ROWS, ingest.merge_staged_rows)
    store = harness.deliver(
        [row | {"staging_id": 1, "station_name": "Á", "source_row_no": 2, "wd": "N"}]
    ).catch_up()
    before = build_hourly_view(RelationalTables.read(store.read)).first()
    with stop_during_commit(after_publishing=False):
        harness.deliver(
            [
                row
                | {"staging_id": 2, "station_name": "a", "source_row_no": 9, "pm25": 5}
            ]
        ).catch_up()
    (after,) = build_hourly_view(
        RelationalTables.read(harness.catch_up().read)
    ).collect()
    assert after.asDict() == before.asDict() | {"wd": None, "pm25": 5}


def test_redelivered_batch_does_not_overwrite_correction(spark, tmp_path):
    row = {
        "station_name": "A",
        "obs_year": 2015,
        "obs_month": 1,
        "obs_day": 1,
        "obs_hour": 0,
    }
    original = row | {"staging_id": 1, "pm25": 10}
    correction = row | {"staging_id": 2, "pm25": 99}
    harness = StreamHarness(spark, tmp_path, STAGING_ROWS, ingest.merge_staged_rows)
    pm25_history = []
    for record in (original, correction, original):
        pm25_history += collect_sorted_tuples(
            build_hourly_view(
                RelationalTables.read(harness.deliver([record]).catch_up().read)
            ),
            "pm25",
        )
    assert pm25_history == [(10,), (99,), (99,)]


def test_redelivered_request_is_applied_once(spark, tmp_path):
    create_request = call(1, "doc", "POST", pm25=1)
    harness = StreamHarness(
        spark, tmp_path, API_REQUESTS, ingest.apply_document_requests
    )
    harness.deliver(
        [create_request, call(2, "doc", "DELETE", "A_2015-01-01T00:00:00")]
    ).catch_up()
    store = harness.deliver(
        [create_request, call(3, "doc", "POST", station="B")]
    ).catch_up()
    assert collect_sorted_tuples(store.read(READING_DOCS), "station") == [("B",)]
    assert column(store.read(DOCUMENT_OUTCOMES), "outcome", "request_id") == [
        "created",
        "deleted",
        "created",
    ]


def test_skips_duplicates_and_accepts_readings_regardless_of_lateness(spark, tmp_path):
    def build_reading_row(reading_id, hour_offset, station="A"):
        return {"reading_id": reading_id, "station": station, "ts": hour(hour_offset)}

    harness = StreamHarness(spark, tmp_path, READINGS, ingest.insert_readings)
    with stop_during_commit(after_publishing=True):
        harness.deliver(
            [
                build_reading_row(1, 0),
                build_reading_row(2, 50_000),
                build_reading_row(3, 0, station=None),
            ]
        ).catch_up()
    store = harness.deliver(
        [build_reading_row(4, 0), build_reading_row(5, -50_000)]
    ).catch_up()
    assert column(store.read(ingest.READING_DOCS_WITH_ID), "reading_id") == [1, 2, 5]
    assert collect_sorted_tuples(
        store.read(REJECTED_READINGS), "reading_id", "reason"
    ) == [(3, "no_station")]
    assert ingest.get_insertion_counts(store) == (3, 1)
