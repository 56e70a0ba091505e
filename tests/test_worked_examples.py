"""Query tests on a small synthetic station network, with expected results computed by hand or with pandas."""

import math
from datetime import date
from decimal import Decimal

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeloom import schema
from hazeloom.queries.catalogue import all_queries
from tests.helpers import call, hour, collect_sorted_tuples

QUERIES = all_queries()
# Hour offsets from 2015-01-01 (Thursday) to 2015-03-01 (Sunday) and 2015-07-01 (Wednesday).
MARCH, JULY = 59 * 24, 181 * 24
A0 = "Alder_2015-01-01T00:00:00"
A1 = "Alder_2015-01-01T01:00:00"
B0 = "Birch_2015-01-01T00:00:00"
A_JULY = "Alder_2015-07-01T00:00:00"
B_MARCH = "Birch_2015-03-01T00:00:00"


def make_reading(reading_id, station, hour_offset, pm25):
    defaults = dict.fromkeys(schema.MEASURES, 2.0) | {"wd": "N"}
    return defaults | {
        "reading_id": reading_id,
        "station": station,
        "ts": None if hour_offset is None else hour(hour_offset),
        "pm25": pm25,
    }


def make_document(doc_key, season, pm25, weather=None):
    station, time_text = doc_key.split("_")
    metadata = {
        "doc_key": doc_key,
        "station": station,
        "time_text": time_text,
        "obs_year": 2015,
        "season": season,
    }
    return metadata | {"pollutants": {"pm25": pm25}, "weather": weather}


TABLES = {
    schema.READINGS: [
        make_reading(1, "Alder", 0, 10.0),
        make_reading(2, "Alder", 1, 20.0),
        make_reading(3, "Alder", 1, 30.0),
        make_reading(4, "Alder", 5, math.nan),
        make_reading(5, "Birch", MARCH, 100.0),
        make_reading(6, "Birch", 0, 60.0),
        make_reading(7, None, 24, 5.0),
        make_reading(8, "Cedar", None, None),
    ],
    schema.STATIONS: [
        {"station_id": 1, "station_name": "Alder"},
        {"station_id": 2, "station_name": "Birch"},
    ],
    schema.OBSERVATIONS: [
        {
            "observation_id": observation_id,
            "station_id": station_id,
            "observed_at": hour(hour_offset),
        }
        for observation_id, station_id, hour_offset in [
            (1, 1, 0),
            (2, 1, 1),
            (3, 2, MARCH),
            (4, 2, JULY),
        ]
    ],
    schema.POLLUTANT_READINGS: [
        {"observation_id": observation_id, "pm25": pm25 and Decimal(pm25)}
        for observation_id, pm25 in [
            (1, "10.00"),
            (2, "10.01"),
            (3, "7.00"),
            (4, None),
            (9, "1.00"),
        ]
    ],
    schema.WEATHER_READINGS: [
        {"observation_id": 1, "wd": "s", "wspm": Decimal(3)},
        {"observation_id": 2, "wd": "S"},
        {"observation_id": 3, "wd": "E"},
    ],
    schema.READING_DOCS: [
        make_document(A0, "Winter", 10.004, {"wd": "s", "wspm": 3.0}),
        make_document(A1, "Winter", 400.26, {"wd": "N", "temperature": -2.975}),
        make_document(A_JULY, "Summer", 300.0),
        make_document(B0, "Winter", 500.004),
        make_document("Birch_soon", "Summer", math.inf),
    ],
    schema.API_REQUESTS: [
        call(1, "sql", "GET", 2),
        call(2, "sql", "GET", 4),
        *[call(3, "doc", "GET", B0)] * 2,
    ],
    schema.FORECAST_REQUESTS: [
        {"request_id": 1, "backend": "sql", "station": "ÁLDER", "ts": hour(0)},
        {"request_id": 2, "backend": "doc", "station": "alder", "ts": hour(0)},
        {"request_id": 3, "backend": "sql", "station": "Alder"},
        {"request_id": 4, "backend": "doc", "station": ""},
    ],
    schema.RANGE_REQUESTS: [
        {
            "request_id": 1,
            "station": "Alder",
            "start_date": "2015-01-01 01:00:00",
            "end_date": "9999-12-31",
        },
        {
            "request_id": 2,
            "station": "",
            "start_date": "2015-01-01",
            "end_date": "2015-01-01",
        },
        {"request_id": 3, "start_date": "2015-02-01", "end_date": "2015-01-01"},
    ],
    schema.FEATURE_LIST: [
        {"feature_name": name, "feature_no": feature_no}
        for feature_no, name in [
            (2, "pm25_lag_2"),
            (1, "day_of_week"),
            (3, "wind_u"),
            (4, "st_Alder"),
            (5, "unheard_of"),
        ]
    ],
    schema.CSV_LINES: [
        {"source_file": "a.csv", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(
            ['No,"PM2.5",wd,O3', "1,7,N,NA", "2,1e2,3"], start=1
        )
    ],
}

# Query name -> (space-separated columns to select or "*" for all, expected rows).
EXPECTED = {
    "monthly_means_by_station": (
        "*",
        [
            ("Alder", date(2015, 1, 31), 3, 20),
            ("Birch", date(2015, 1, 31), 1, 60),
            ("Birch", date(2015, 2, 28), 0, None),
            ("Birch", date(2015, 3, 31), 1, 100),
        ],
    ),
    "monthly_means_overall": (
        "*",
        [
            (date(2015, 1, 31), 5, 25),
            (date(2015, 2, 28), 0, None),
            (date(2015, 3, 31), 1, 100),
        ],
    ),
    "weekday_profile": (
        "*",
        [(3, "Thursday", 4, 30), (4, "Friday", 1, 5), (6, "Sunday", 1, 100)],
    ),
    "station_means": ("*", [("Alder", 2, 20), ("Birch", 1, 80), ("Cedar", 3, None)]),
    "latest_per_station": (
        "station reading_id pm25 newest_overall",
        [("Alder", 4, None, False), ("Birch", 5, 100, True)],
    ),
    "series_coverage": (
        "*",
        [
            ("Alder", 4, hour(0), hour(5), 3, 3, 3),
            ("Birch", 2, hour(0), hour(MARCH), 2, MARCH - 1, MARCH - 1),
        ],
    ),
    "duplicate_keys": ("*", [("Alder", hour(1), 2, 2, 2, 3)]),
    "period_moving_averages": (
        "request_id reading_id place avg_24",
        [(1, 2, 1, 20), (1, 3, 2, 25), (1, 4, 3, 25), (2, 1, 1, 10), (2, 6, 1, 60)],
    ),
    "infer_csv_schemas": (
        "column_no column_name inferred_type data_lines missing",
        [
            (1, "No", "integer", 2, 0),
            (2, "PM2.5", "double", 2, 0),
            (3, "wd", "string", 2, 0),
            (4, "O3", "empty", 2, 2),
        ],
    ),
    "lookup_records_by_id": (
        "request_id found time_text pm25",
        [
            (1, True, "2015-01-01T01:00:00", 10.01),
            (2, False, None, None),
            (3, True, "2015-01-01T00:00:00", 500.004),
        ],
    ),
    "fetch_requested_readings": (
        "request_id lookup found station pm25",
        [
            (1, "exact", True, "Alder", 10),
            (2, "exact", False, None, None),
            (3, "latest", True, "Birch", 7),
            (4, "latest", True, "Alder", 300),
        ],
    ),
    "newest_stored_readings": (
        "layout station ts",
        [("doc", "Alder", hour(JULY)), ("sql", "Birch", hour(MARCH))],
    ),
    "feature_tensors": (
        "*",
        [(3, 30, [[3, 10, 2, 1, 0]]), (4, 30, [[3, 20, 2, 1, 0]])],
    ),
    "serving_features": (
        "request_id features",
        [(1, [3, 10, -3, 1, 0]), (3, [6, 7, 0, 0, 0]), (4, [2, 300, 0, 1, 0])],
    ),
}


def write_tables(data_dir, tables):
    for table, records in tables.items():
        arrow_table = pa.Table.from_pylist(
            records, to_arrow_schema(StructType.fromDDL(table.ddl))
        )
        pq.write_table(arrow_table, data_dir / f"{table.name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def network(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_results(spark, network, name):
    columns, expected_rows = EXPECTED[name]
    assert (
        collect_sorted_tuples(QUERIES[name](spark, network), *columns.split())
        == expected_rows
    )


def test_missing_report_ranks_columns_by_descending_missing_count(spark, network):
    report_df = QUERIES["missing_report"](spark, network).where("place <= 4")
    assert collect_sorted_tuples(report_df) == [
        ("co", 4, 0, 0),
        ("pm25", 1, 2, 25),
        ("station", 2, 1, 12.5),
        ("ts", 3, 1, 12.5),
    ]


def test_lag_features_use_history_without_lookahead(spark, tmp_path):
    readings = [
        make_reading(i, "Alder", i, pm25)
        for i, pm25 in enumerate([None, 8.0, None, 5.0])
    ]
    requests = [{"request_id": i, "station": "Alder", "ts": hour(i)} for i in range(5)]
    data_dir = write_tables(
        tmp_path, {schema.READINGS: readings, schema.FORECAST_REQUESTS: requests}
    )
    lags = collect_sorted_tuples(
        QUERIES["serving_features_with_history"](spark, data_dir),
        "request_id",
        "pm25_lag_1",
        "pm25_lag_2",
    )
    assert lags == [(0, 0, 0), (1, 0, 8), (2, 8, 0), (3, 8, 8)]


def test_lagged_correlations_match_pandas(spark, tmp_path):
    pandas_df = pd.DataFrame(
        {"pm25": n * n % 17 if n % 9 else None, "wspm": n**3 % 31} for n in range(60)
    )
    readings = [
        make_reading(i, "Alder", i, row.pm25) | {"wspm": row.wspm}
        for i, row in pandas_df.iterrows()
    ]
    data_dir = write_tables(tmp_path, {schema.READINGS: readings[::-1]})
    expected = [
        (lag, round(pandas_df["pm25"].corr(pandas_df["wspm"].shift(lag)), 2))
        for lag in range(1, 25)
    ]
    assert (
        collect_sorted_tuples(
            QUERIES["lagged_wind_correlation"](spark, data_dir), "lag_rows", "r"
        )
        == expected
    )
    strongest_lags = collect_sorted_tuples(
        QUERIES["strongest_wind_lags"](spark, data_dir), "place", "lag_rows", "r"
    )
    assert [row[1:] for row in strongest_lags] == sorted(
        expected, key=lambda pair: -abs(pair[1])
    )[:5]
