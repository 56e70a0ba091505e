import math
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hazeloom.functions import aggregates, times, values, wind
from hazeloom.sources.inline import create_small_df

DST_GAP_TIMESTAMP = datetime(2015, 3, 8, 2, 30, 15, 900_000)


def apply_column_function(spark, function, inputs, data_type):
    return [
        row[0]
        for row in create_small_df(spark, zip(inputs), f"x {data_type}")
        .select(function(F.col("x")))
        .collect()
    ]


def test_parse_doubles_accepts_only_finite_decimal_numbers(spark):
    texts = [
        " -2.975 ",
        "+1e3",
        ".5",
        "5.",
        "",
        "NaN",
        "Infinity",
        "1e400",
        "12d",
        "0x1p3",
        "7\n",
        None,
    ]
    assert apply_column_function(
        spark, values.parse_doubles, [texts], "array<string>"
    ) == [[-2.975, 1000, 0.5, 5] + [None] * 8]


def test_parse_rounded_uses_exact_decimal_value(spark):
    texts = [
        "1.005",
        "-2.975",
        "0.0049999999999999999999",
        "1e-999999999",
        "0e999",
        "oops",
    ]
    expected = [Decimal("1.01"), Decimal("-2.98"), 0, 0, 0, None]
    assert apply_column_function(
        spark, values.parse_rounded, [texts], "array<string>"
    ) == [expected]


def test_overflow_is_checked_after_rounding(spark):
    def has_overflow(texts):
        return F.coalesce(
            values.any_overflow(values.parse_rounded(texts)), F.lit(False)
        )

    texts = [["999999.994"], ["-999999.995"], ["1e400"], ["word"]]
    assert apply_column_function(spark, has_overflow, texts, "array<string>") == [
        False,
        True,
        True,
        False,
    ]
    doubles = [9999.994, -9999.995, math.inf, math.nan]
    assert apply_column_function(
        spark, lambda x: values.overflows(x, "rain"), doubles, "double"
    ) == [False, True, False, False]


def test_parse_integer_accepts_only_int32_literals(spark):
    texts = [" +7 ", "-2147483648", "2147483648", "7.0", "1e2"]
    assert apply_column_function(spark, values.parse_integer, texts, "string") == [
        7,
        -(2**31),
        None,
        None,
        None,
    ]


def test_normalize_name_ignores_case_and_accents_but_not_spaces(spark):
    def is_elan(name):
        return values.normalize_name(name) == values.normalize_name(F.lit("elan"))

    names = ["ÉLAN", "élan", "elan ", "el an"]
    assert apply_column_function(spark, is_elan, names, "string") == [
        True,
        True,
        False,
        False,
    ]


def test_timestamps_are_independent_of_session_time_zone(strained_spark):
    assert apply_column_function(
        strained_spark, times.time_text, [DST_GAP_TIMESTAMP], "timestamp_ntz"
    ) == ["2015-03-08T02:30:15"]
    assert apply_column_function(
        strained_spark, times.parse_time, ["2015-03-08T02:00:00"], "string"
    ) == [datetime(2015, 3, 8, 2)]


def test_parse_time_returns_null_for_invalid_timestamps(spark):
    texts = [
        "2015-02-29T00:00:00",
        "2015-01-01T24:00:00",
        "2015-01-01T23:59:60",
        "0000-01-01T00:00:00",
        "2015-01-01",
    ]
    assert apply_column_function(spark, times.parse_time, texts, "string") == [None] * 5


def test_months_map_to_seasons(spark):
    expected = (
        ["Winter"] * 2
        + ["Spring"] * 3
        + ["Summer"] * 3
        + ["Autumn"] * 3
        + ["Winter", None]
    )
    assert (
        apply_column_function(spark, times.season, [*range(1, 13), None], "int")
        == expected
    )


def test_strict_and_lenient_compass_parsing(spark):
    labels = ["N", "NNW", " ne\t", "XX", None]
    assert apply_column_function(spark, wind.compass_degrees, labels, "string") == [
        0,
        337.5,
        None,
        None,
        None,
    ]
    assert apply_column_function(spark, wind.lenient_degrees, labels, "string") == [
        0,
        337.5,
        45,
        0,
        0,
    ]


def test_east_wind_maps_to_second_vector_component(spark):
    vector = (
        spark.range(1)
        .select(
            *wind.wind_vector(F.lit(2.0), wind.compass_degrees(F.lit("E"))).values()
        )
        .first()
    )
    assert tuple(vector) == pytest.approx((0, 2))


def test_exact_mean_rounds_down_just_below_midpoint(spark):
    df = spark.range(2_000_001).select(
        (F.col("id") % 2 / 100).cast("decimal(8,2)").alias("x")
    )
    assert df.agg(aggregates.exact_mean("x", F.lit(1))).first()[0] == Decimal("0.00")


def test_pearson_is_null_for_constant_column_across_partitions(spark):
    df = spark.range(0, 1_000, numPartitions=7).select(
        F.col("id").alias("x"), F.lit(0.1).alias("y")
    )
    assert df.agg(aggregates.pearson("x", "y")).first()[0] is None
