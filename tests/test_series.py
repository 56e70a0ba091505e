"""Tests that splitting a series into blocks does not change operator results."""

import pandas as pd
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazeloom.operators import ranking, windows
from hazeloom.operators.series import Series
from hazeloom.schema import FIELDS, READINGS
from hazeloom.sources.inline import create_small_df
from hazeloom.sources.parquet import read_table
from tests.helpers import (
    column,
    get_physical_plan,
    make_hourly_readings,
    collect_sorted_tuples,
)

KEYS = st.sampled_from(["busy"] * 6 + ["calm", None])
VALUES = st.one_of(st.none(), st.none(), st.integers(-5, 5).map(float))


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@example(
    [("busy", None)] * 40
    + [("busy", 3.0)]
    + [("busy", None)] * 40
    + [(None, None)] * 9
    + [("calm", 1.0)]
)
@given(st.lists(st.tuples(KEYS, VALUES), min_size=30, max_size=120))
def test_chained_operations_match_pandas(strained_spark, pairs):
    rows = [(key, row_no, value) for row_no, (key, value) in enumerate(pairs)]
    series = Series.of(
        create_small_df(strained_spark, rows[::-1], "key string, no int, x double"),
        ["key"],
        ["no"],
    )
    assert series.long is not None
    series = (
        series.with_columns({"forward": F.col("x"), "both": F.col("x")})
        .fill(["forward"])
        .fill(["both"], then_backward=True)
        .previous_known("previous", F.col("x"))
        .running_total("place", F.lit(1))
    )
    actual = (
        windows.add_moving_averages(series, "both", [9]).rows().orderBy("no").toPandas()
    )

    expected = pd.DataFrame(rows, columns=["key", "no", "x"]).astype({"x": float})
    by_key = expected.groupby("key", dropna=False)
    expected["forward"] = by_key["x"].ffill()
    expected["both"] = by_key["forward"].bfill()
    expected["previous"] = by_key["forward"].shift()
    expected["place"] = by_key.cumcount() + 1
    expected["avg_9"] = by_key["both"].transform(
        lambda values: values.rolling(9, min_periods=1).mean()
    )
    pd.testing.assert_frame_equal(
        actual.drop(columns="key").astype(float),
        expected.drop(columns="key").astype(float),
    )


@pytest.mark.parametrize("then_backward", [False, True])
def test_fill_and_lag_matches_pandas(strained_spark, then_backward):
    values = (
        [None] * 17 + [3.0, None, 1.0, 2.0] + [None] * 23 + [5.0, 6.0, None, 7.0] * 9
    )
    rows = [("busy", i, value) for i, value in enumerate(values)] + [
        (None, 100 + i, None) for i in range(9)
    ]
    series = Series.of(
        create_small_df(strained_spark, rows[::-1], "key string, no int, x double"),
        ["key"],
        ["no"],
    )
    actual = (
        windows.fill_and_lag(series, ["x"], ["x"], [1, 4], then_backward)
        .rows()
        .orderBy("no")
        .toPandas()
    )

    expected = pd.DataFrame(rows, columns=["key", "no", "x"]).astype({"x": float})
    by_key = expected.groupby("key", dropna=False)
    expected["x"] = by_key["x"].transform(
        lambda x: x.ffill().bfill() if then_backward else x.ffill()
    )
    expected["x_lag_1"], expected["x_lag_4"] = by_key["x"].shift(1), by_key["x"].shift(
        4
    )
    pd.testing.assert_frame_equal(
        actual.drop(columns="key").astype(float),
        expected.drop(columns="key").astype(float),
    )


def test_skewed_key_with_tied_timestamps_is_split_evenly(spark):
    df = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1_000).alias("key"),
        F.lit(0).alias("ts"),
        "id",
    )
    series = Series.of(df, ["key"], ["ts", "id"])
    block_sizes = [
        row["count"] for row in series.long.groupBy(ranking.BLOCK_COL).count().collect()
    ]
    assert sum(block_sizes) == 100_000
    assert max(block_sizes) < 30_000
    assert series.short.where("key = -1").isEmpty()


def test_short_series_share_one_shuffle_and_one_sort(spark, small_data):
    filled = windows.build_station_series(read_table(spark, small_data, READINGS)).fill(
        FIELDS, then_backward=True
    )
    plan = get_physical_plan(windows.add_lags(filled, ["pm25"], [1, 2]).rows())
    assert (plan.count(") Exchange"), plan.count(") Sort")) == (1, 1)


def test_fill_gaps_forward_fills_then_backfills_per_station(spark):
    readings_df = make_hourly_readings(
        spark, a=[None, 4.0, None, float("nan"), 9.0, None], b=[None, None], c=[7.0]
    )
    filled_df = windows.fill_gaps(readings_df)
    assert column(filled_df, "pm25") == [4, 4, 4, 4, 9, 9, None, None, 7]
    assert column(filled_df, "filled") == [1, 0, 1, 1, 0, 1, 0, 0, 0]


def test_fill_report_matches_filled_table(spark, awkward_data):
    readings_df = read_table(spark, awkward_data, READINGS)
    filled_df = windows.fill_gaps(readings_df)
    report = windows.build_fill_report(readings_df).toPandas().set_index("column_name")
    arrow_table = filled_df.toArrow()
    assert report["missing_after"].to_dict() == {
        name: arrow_table[name].null_count for name in FIELDS
    }
    assert (report["missing_before"] - report["missing_after"]).sum() == sum(
        arrow_table["filled"].to_pylist()
    )
    assert collect_sorted_tuples(
        windows.fill_gaps(filled_df).drop("filled")
    ) == collect_sorted_tuples(filled_df.drop("filled"))


@pytest.mark.parametrize(
    ("min_values", "expected"), [(1, [2, 2, 3, 5]), (2, [None, None, 3, 5])]
)
def test_null_rows_count_toward_window_size(spark, min_values, expected):
    series = windows.build_station_series(
        make_hourly_readings(spark, a=[2.0, None, 4.0, 6.0]), ["pm25"]
    )
    assert (
        column(
            windows.add_moving_averages(series, "pm25", [3], min_values).rows(), "avg_3"
        )
        == expected
    )


def test_ids_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_df, last_id = ranking.assign_ids(
        session.range(1_000), [F.desc("id")], "new_id", after=2**40
    )
    assert last_id == 2**40 + 1_000
    assert column(numbered_df, "new_id", "id") == list(range(last_id, 2**40, -1))


def test_empty_input_allocates_no_ids(spark):
    numbered_df, last_id = ranking.assign_ids(spark.range(0), ["id"], "new_id", after=7)
    assert (numbered_df.count(), last_id) == (0, 7)


@pytest.mark.parametrize("busy_rows", [0, 6_000])
def test_sort_parallelism_scales_without_extra_shuffles(
    strained_spark, monkeypatch, busy_rows
):
    key_expr = f"if(id < {busy_rows}, -1, id % 600) AS key"
    df = strained_spark.range(12_000).selectExpr(
        "id", key_expr, "if(id % 7 = 0, null, id) AS x"
    )

    def build_lagged_df():
        return windows.fill_and_lag(
            Series.of(df, ["key"], ["id"]), ["x"], ["x"], [1], then_backward=True
        ).rows()

    expected_df = build_lagged_df()
    monkeypatch.setattr("hazeloom.operators.series.ROWS_PER_SORT", 500)
    actual_df = build_lagged_df()
    assert get_physical_plan(actual_df).count("hashpartitioning") == get_physical_plan(
        expected_df
    ).count("hashpartitioning")
    assert (
        max(
            size
            for _, size in actual_df.groupBy(F.spark_partition_id()).count().collect()
        )
        <= 3 * 500
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df)
