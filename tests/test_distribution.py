import math

import numpy as np
import pytest
from hazeloom.operators import correlation
from hazeloom.queries import profiles
from hazeloom.schema import MEASURES, READINGS
from hazeloom.sources.inline import create_small_df
from hazeloom.sources.parquet import read_table
from tests.helpers import assert_close_to_exact_density, collect_sorted_tuples


def finite_values(series):
    values = series.to_numpy(float)
    return values[np.isfinite(values)]


def test_densities_approximate_exact_kde(spark, any_data):
    readings = read_table(spark, any_data, READINGS).toPandas()
    curves = profiles.measure_density(spark, any_data).toPandas()
    assert set(curves["measure"]) == {
        name for name in MEASURES if len(set(finite_values(readings[name]))) > 1
    }
    for name, curve in curves.groupby("measure"):
        assert_close_to_exact_density(curve, finite_values(readings[name]))


def test_correlation_uses_pairwise_complete_observations(spark):
    df = create_small_df(
        spark,
        zip([1.0, 2.0, None, 4.0, 9.0], [1.0, 3.0, 50.0, 4.0, math.nan]),
        "x double, y double",
    )
    cells = collect_sorted_tuples(correlation.correlation_matrix(df, ["x", "y"]))
    assert [cell[2:] for cell in cells] == [
        (4, 1),
        (3, pytest.approx(13 / 14)),
        (3, pytest.approx(13 / 14)),
        (4, 1),
    ]
