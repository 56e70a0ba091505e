"""Streaming inference on incoming readings."""

from __future__ import annotations

from contextlib import suppress
from threading import Thread

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hazeloom.models.forest import Forest
from hazeloom.operators.features import build_features_without_history
from hazeloom.operators.windows import filter_with_station_and_time
from hazeloom.plans.forecasting import FORECAST_COLUMNS, judge
from hazeloom.streaming.sinks import build_stream_writer


def forecast_arrivals(
    readings: DataFrame, model: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Append a forecast to ``<output>/predictions`` for each reading that has a station and a timestamp.

    Readings are scored independently, so the query is stateless and needs no shuffle, and Spark's file sink
    writes every forecast exactly once. The model is loaded once and released when the query terminates.
    """
    forest = Forest.load(readings.sparkSession, model)
    forecasts_df = judge(
        forest, build_features_without_history(filter_with_station_and_time(readings))
    ).select("reading_id", *FORECAST_COLUMNS)
    query = build_stream_writer(forecasts_df, f"{output}/checkpoint", every).start(
        f"{output}/predictions", format="parquet"
    )

    def release_model_on_termination() -> None:
        # Safe to suppress: failures reach the caller through the returned query.
        with forest, suppress(StreamingQueryException):
            query.awaitTermination()

    Thread(target=release_model_on_termination, daemon=True).start()
    return query
