import math

import pytest
from pyspark.sql import functions as F

from hazeloom.operators import sampling
from hazeloom.operators.features import NUMERIC_INPUTS
from hazeloom.plans import datasets
from hazeloom.queries import features
from hazeloom.queries.features_sql import BUILD_FEATURES
from hazeloom.schema import READINGS
from hazeloom.sources.inline import create_small_df
from hazeloom.sources.parquet import read_table
from tests.helpers import hour, run_sql, collect_sorted_tuples


def numbered(spark, num_rows):
    return spark.range(num_rows).withColumnRenamed("id", "reading_id")


def test_random_split_is_unbiased_across_stations_and_years(spark, any_data):
    df = features.split_random(spark, any_data).toPandas()
    assert sorted(df["reading_id"]) == sorted(
        run_sql(BUILD_FEATURES, any_data)["reading_id"].to_pylist()
    )
    for _, group in [
        ("all", df),
        *df.groupby("station"),
        *df.groupby(df["ts"].dt.year),
    ]:
        for split, fraction in (("train", 0.8), ("validation", 0.1), ("test", 0.1)):
            stddev = math.sqrt(len(group) * fraction * (1 - fraction))
            assert (
                abs((group["split"] == split).sum() - fraction * len(group))
                <= 4 * stddev + 1
            )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    df = numbered(spark, 2_000)
    for sampler in (sampling.split_at_random, sampling.bootstrap):
        assert collect_sorted_tuples(sampler(df)) == collect_sorted_tuples(
            sampler(df.repartition(5))
        )
        assert collect_sorted_tuples(sampler(df)) != collect_sorted_tuples(
            sampler(df, seed=1)
        )


@pytest.mark.parametrize("count", [1, 700, 150_000, 3_000_000])
def test_bootstrap_approximates_sampling_with_replacement(spark, count):
    distinct_count, total_copies, min_copies = (
        sampling.bootstrap(numbered(spark, count))
        .agg(F.count("*"), F.sum("copies"), F.min("copies"))
        .first()
    )
    assert total_copies == pytest.approx(150_000, rel=0.01)
    assert distinct_count == pytest.approx(
        count * (1 - (1 - 1 / count) ** 150_000), rel=0.01
    )
    assert min_copies >= 1


def test_tuning_sample_preserves_station_proportions(spark, any_data):
    sample_counts = (
        features.bootstrap_sample(spark, any_data)
        .toPandas()
        .groupby("station")["copies"]
        .sum()
    )
    expected_fractions = (
        run_sql(BUILD_FEATURES, any_data)
        .to_pandas()["station"]
        .value_counts(normalize=True)
    )
    assert (sample_counts / sample_counts.sum()).sub(
        expected_fractions, fill_value=0
    ).abs().max() < 0.005


def test_time_split_keeps_equal_timestamps_together(spark, tmp_path):
    df = create_small_df(
        spark, [(hour(n),) for n in (0, 1, 2, 3, 4, 5, 6, 6, 6, 7)], "ts timestamp_ntz"
    )
    datasets.write_time_split(df, str(tmp_path))
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "cuts"))) == [
        (hour(6), hour(6))
    ]
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "sizes"))) == [
        ("test", 1),
        ("train", 9),
    ]


def test_feature_table_round_trips_with_station_columns(spark, small_data, tmp_path):
    built_df = datasets.build_feature_table(
        read_table(spark, small_data, READINGS), str(tmp_path)
    )
    stored_df = datasets.read_feature_table(spark, str(tmp_path))
    assert stored_df.columns == [
        "reading_id",
        "station",
        "ts",
        "pm25",
        *NUMERIC_INPUTS,
        "station_index",
    ]
    assert collect_sorted_tuples(stored_df) == collect_sorted_tuples(built_df)
