"""Tests for physical plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql import functions as F

from hazeloom.operators.features import training_features
from hazeloom.operators.ranges import (
    answer_range_requests,
    period_moving_averages,
    range_join,
)
from hazeloom.operators.skew import NUM_SALT_BUCKETS, salted_join, with_group_aggregates
from hazeloom.queries import changes, features, lookups, profiles
from hazeloom.queries.tables import read_relational_tables
from hazeloom.schema import RANGE_REQUESTS, READING_DOCS, READINGS
from hazeloom.sources.parquet import read_table
from tests.helpers import (
    assert_same_rows,
    hour,
    get_physical_plan,
    run_sql,
    make_table_df,
    collect_sorted_tuples,
)
from tests.test_queries_against_sql import STATEMENTS


@pytest.fixture
def without_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def get_pushed_filters(plans, table):
    """Return the pushed-down filters for each scan of the table."""
    return re.findall(
        rf"Location: .*/{table}\.parquet\]\n(PushedFilters: .*)?", "\n".join(plans)
    )


def get_read_schemas(plan):
    return re.findall(r"ReadSchema: struct<(.*)>", plan)


def test_correlation_matrix_uses_single_scan(spark, small_data):
    assert (
        len(
            get_read_schemas(
                get_physical_plan(profiles.correlation_matrix(spark, small_data))
            )
        )
        == 1
    )


def test_range_join_avoids_cross_product_for_narrow_ranges_on_hot_key(spark):
    """A cross product would require 90 billion comparisons."""
    ids = spark.range(300_000).withColumn("scope", F.lit("busy"))
    ranges = ids.selectExpr("id AS request_id", "scope", "id - 1 AS start", "id AS end")
    matches = range_join(ranges, ids.withColumnRenamed("id", "ts"), tie_order=[])
    counts = (
        matches.groupBy("place", F.col("request_id") - F.col("ts")).count().collect()
    )
    assert sorted(map(tuple, counts)) == [(1, 0, 1), (1, 1, 299_999), (2, 0, 299_999)]


def test_short_all_station_ranges_sort_only_readings_in_requested_hours(
    spark, monkeypatch
):
    readings = [
        {"reading_id": i, "station": "abc"[i % 3], "ts": hour(i // 3)}
        for i in range(3 * 96)
    ]
    requests = [
        {
            "request_id": i,
            "backend": "doc",
            "start_date": hour(i).isoformat(),
            "end_date": hour(i + 1).isoformat(),
        }
        for i in (23, 71)
    ]
    input_row_counts = []

    def spy_range_join(ranges, rows, tie_order):
        input_row_counts.append(rows.count())
        return range_join(ranges, rows, tie_order)

    monkeypatch.setattr("hazeloom.operators.ranges.range_join", spy_range_join)
    averages_df = period_moving_averages(
        make_table_df(spark, RANGE_REQUESTS, requests),
        make_table_df(spark, READINGS, readings),
    )
    assert collect_sorted_tuples(averages_df, "reading_id") == [
        (i,) for i in (*range(69, 75), *range(213, 219))
    ]
    assert input_row_counts == [12]


def test_date_filters_are_pushed_down_to_both_stores(spark, small_data, written_plans):
    bounds = {"start_date": "2015-01-01", "end_date": "2015-01-03T23:00:00"}
    requests = make_table_df(
        spark,
        RANGE_REQUESTS,
        [bounds | {"request_id": 1, "backend": name} for name in ("sql", "doc")],
    )
    answer_range_requests(
        requests,
        read_relational_tables(spark, small_data),
        read_table(spark, small_data, READING_DOCS),
    )
    (doc_filters,), (sql_filters,) = (
        get_pushed_filters(written_plans, name)
        for name in ("reading_docs", "observations")
    )
    assert (
        "GreaterThanOrEqual(time_text,2015-01-01), LessThanOrEqual(time_text,2015-01-03U)"
        in doc_filters
    )
    assert (
        "GreaterThanOrEqual(observed_at,2015-01-01T00:00), LessThan(observed_at,2015-01-04T00:00)"
        in sql_filters
    )


def test_long_series_are_filled_and_lagged_in_one_shuffle(strained_spark, small_data):
    plan = get_physical_plan(
        training_features(read_table(strained_spark, small_data, READINGS))
    )
    shuffle_keys = re.findall(
        r"Arguments: hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", plan)
    )
    # Shuffles keyed only by series move just a few summary rows per block.
    assert sorted(shuffle_keys) == ["_series", "_series, _block", "station"]


def test_salted_join_distributes_hot_key_without_replicating_other_keys(
    without_broadcasts,
):
    without_broadcasts.conf.set("spark.sql.adaptive.enabled", False)
    skewed_df = without_broadcasts.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = salted_join(
        skewed_df,
        without_broadcasts.range(100).selectExpr("id AS key", "-id AS value"),
        ["key"],
        ["id"],
    )
    expected = [(i, -i if i % 3 else 0) for i in range(30_000) if i < 100 or i % 3 == 0]
    assert collect_sorted_tuples(joined_df, "id", "value") == expected
    assert (
        max(
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 10_000 * 20 / NUM_SALT_BUCKETS
    )

    counts_df = with_group_aggregates(
        skewed_df, ["key"], ["id"], [F.count("*").alias("n")]
    )
    assert collect_sorted_tuples(counts_df.groupBy("n").count()) == [
        (1, 20_000),
        (10_000, 10_000),
    ]


@pytest.mark.parametrize(
    "query",
    [
        features.build_features,
        lookups.answer_range_requests,
        lookups.fetch_requested_readings,
        changes.bulk_update_records,
    ],
)
def test_joins_on_hot_keys_are_salted_without_broadcasts(
    without_broadcasts, awkward_data, written_plans, query
):
    result_df = query(without_broadcasts, awkward_data)
    assert "_salt" in "".join([*written_plans, get_physical_plan(result_df)])
    assert_same_rows(
        result_df.toArrow(), run_sql(STATEMENTS[query.__name__], awkward_data)
    )
