import pytest
from hazeloom.operators.features import NUMERIC_INPUTS, get_default_feature_names
from hazeloom.schema import (
    API_REQUESTS,
    RANGE_REQUESTS,
    READING_DOCS,
    RELATIONAL_TABLES,
)
from tests.helpers import deliver, make_hourly_readings


def test_default_features_include_one_indicator_per_station_unless_capped(spark):
    readings = make_hourly_readings(
        spark, **{f"s{i:02}": [1.0] * (1 + i) for i in range(15)}
    )
    assert len(get_default_feature_names(readings)) == len(NUMERIC_INPUTS) + 15
    assert get_default_feature_names(readings, indicators=2) == [
        *NUMERIC_INPUTS,
        "st_s13",
        "st_s14",
    ]
