"""Streaming PM2.5 aggregates per station. No watermarks are used, so late readings are never dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazeloom.execution import materialize
from hazeloom.functions.thresholds import HAZARDOUS, exceeds, guideline_status
from hazeloom.functions.values import finite
from hazeloom.operators.keyed import filter_by_batch_keys
from hazeloom.operators.pruning import date_in_ranges, collect_day_ranges
from hazeloom.operators.ranking import top_per_key
from hazeloom.operators.windows import (
    AVERAGE_SIZES,
    SERIES_ORDER,
    filter_with_station_and_time,
)
from hazeloom.schema import Table
from hazeloom.session import setting
from hazeloom.sources.store import ChangeSet, Store
from hazeloom.streaming.sinks import write_stream_to_store

STATION_STATUS = Table(
    "station_status",
    "station string, readings bigint, latest_ts timestamp_ntz, latest_pm25 double, avg_pm25 double, "
    "max_pm25 double, hazardous bigint",
    ("station",),
)
DAILY_MEANS = Table(
    "daily_means",
    "station string, reading_date date, readings bigint, max_pm25 double, avg_pm25 double, status string, "
    "sum_pm25 double",
    ("station", "reading_date"),
)
CURRENT_MEANS = Table(
    "current_means",
    f"station string, reading_id bigint, ts timestamp_ntz, {', '.join(f'avg_{n} double' for n in AVERAGE_SIZES)}, "
    "recent array<struct<ts timestamp_ntz, reading_id bigint, pm25 double>>",
    ("station",),
)

# Floating-point means vary slightly with summation order. The tolerance stops that from changing a status.
_STATUS_TOLERANCE = 1e-9


def _select_pm25(readings: DataFrame) -> DataFrame:
    return filter_with_station_and_time(readings).select(
        "station", *SERIES_ORDER, finite("pm25").alias("pm25")
    )


def track_station_status(
    readings: DataFrame,
    location: str,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain each station's latest, mean and maximum PM2.5 and hazardous count. State is one row per station.

    Spark checkpoints every state partition in every micro-batch and never coalesces them, so the default is one per core.
    """
    spark = readings.sparkSession
    status_df = (
        _select_pm25(readings)
        .groupBy("station")
        .agg(
            F.count("*").alias("readings"),
            F.max("ts").alias("latest_ts"),
            F.max_by("pm25", F.struct(*SERIES_ORDER)).alias("latest_pm25"),
            F.avg("pm25").alias("avg_pm25"),
            F.max("pm25").alias("max_pm25"),
            F.count_if(exceeds("pm25", HAZARDOUS)).alias("hazardous"),
        )
    )
    with setting(
        spark,
        "spark.sql.shuffle.partitions",
        state_partitions or spark.sparkContext.defaultParallelism,
    ):
        return write_stream_to_store(
            status_df,
            location,
            STATION_STATUS.name,
            lambda _, updates_df: ChangeSet(upsert={STATION_STATUS: updates_df}),
            every,
        )


def track_daily_means(
    readings: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each station's daily mean PM2.5 and its guideline status.

    Daily windows are never finalized, so running sums are kept in the stored table to avoid unbounded streaming state.
    """
    key_cols = list(DAILY_MEANS.key)
    pm25_df = _select_pm25(readings).where(F.col("pm25").isNotNull())
    partial_aggs_df = pm25_df.select(
        "station",
        F.col("ts").cast("date").alias("reading_date"),
        F.lit(1).alias("readings"),
        F.col("pm25").alias("max_pm25"),
        F.col("pm25").alias("sum_pm25"),
    )

    def merge_aggregates(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_cols).agg(
            F.sum("readings").alias("readings"),
            F.max("max_pm25").alias("max_pm25"),
            F.sum("sum_pm25").alias("sum_pm25"),
        )

    def compute_changes(store: Store, batch_df: DataFrame) -> ChangeSet:
        incoming_df = materialize(merge_aggregates(batch_df))
        pruned_df = store.read(DAILY_MEANS).where(
            date_in_ranges(
                F.col("reading_date"), collect_day_ranges(incoming_df, "reading_date")
            )
        )
        existing_df = pruned_df.join(incoming_df, key_cols, "left_semi").select(
            *incoming_df.columns
        )
        mean = F.col("sum_pm25") / F.col("readings")
        derived_cols = {
            "avg_pm25": mean,
            "status": guideline_status(mean, _STATUS_TOLERANCE),
        }
        return ChangeSet(
            upsert={
                DAILY_MEANS: merge_aggregates(
                    incoming_df.unionByName(existing_df)
                ).withColumns(derived_cols)
            }
        )

    return write_stream_to_store(
        partial_aggs_df, location, DAILY_MEANS.name, compute_changes, every
    )


def track_moving_averages(
    readings: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each station's moving averages as of its latest reading.

    A reading that has dropped out of the largest window can never re-enter it, so the ``recent`` rows
    stored with the averages are the only history needed.
    """

    def get_latest_readings(df: DataFrame) -> DataFrame:
        return top_per_key(
            df,
            ["station"],
            [F.desc(col_name) for col_name in SERIES_ORDER],
            max(AVERAGE_SIZES),
            "age",
        )

    def value_in_window(window_size: int, col_name: str) -> Column:
        return F.when(F.col("age") <= window_size, F.col(col_name))

    def compute_changes(store: Store, batch_df: DataFrame) -> ChangeSet:
        incoming_df = materialize(get_latest_readings(batch_df).drop("age"))
        existing_df = filter_by_batch_keys(
            store.read(CURRENT_MEANS), incoming_df, ["station"]
        ).select("station", F.inline("recent"))
        averages_df = (
            get_latest_readings(incoming_df.unionByName(existing_df))
            .groupBy("station")
            .agg(
                *[
                    F.max(value_in_window(1, col_name)).alias(col_name)
                    for col_name in SERIES_ORDER
                ],
                *[
                    F.avg(value_in_window(size, "pm25")).alias(f"avg_{size}")
                    for size in AVERAGE_SIZES
                ],
                F.collect_list(F.struct(*SERIES_ORDER, "pm25")).alias("recent"),
            )
        )
        return ChangeSet(upsert={CURRENT_MEANS: averages_df})

    return write_stream_to_store(
        _select_pm25(readings), location, CURRENT_MEANS.name, compute_changes, every
    )
