"""Generate edge-case test data for a small station network.

All names, files and payloads are synthetic, and many are intentionally malformed.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from hazeloom import schema
from hazeloom.functions.wind import COMPASS_POINTS
from hazeloom.operators.features import NUMERIC_INPUTS
from hazeloom.schema import FIELDS, MEASURES, POLLUTANTS, TIME_PARTS, WEATHER, Table
from hazeloom.sources.payloads import PAYLOAD_KEYS
from hazeloom.sources.station_csv import HEADERS

BUSY_STATION = "Orvanthe Central"
EXISTING_STATION_NAMES = (
    BUSY_STATION,
    "Élan, Gate 2",
    "O'Dell_yard",
    "霧丘 4",
    "Twin",
    "TWÍN",
    "Twin ",
    "Idle",
)
INCOMING_STATION_NAMES = (
    *EXISTING_STATION_NAMES[:-1],
    "elan, gate 2",
    "twin",
    "Néw",
    "NEW",
    "new ",
    'The "Dip"',
    "\U0001f32b",
    "～",
)
# The first hours span New York's daylight saving time transition, which skips 02:00.
HOURS = (
    *(datetime(2015, 3, 8, n) for n in range(5)),
    *(datetime(2015, 1, day, n) for day in (1, 3, 4) for n in (0, 23)),
    datetime(2014, 7, 31, 12),
    datetime(2016, 2, 29, 7),
    datetime(1969, 12, 31, 23),
)
BIG_ID = 5_000_000_000
LOADED_AT = datetime(2015, 11, 1, 1, 30, 0, 250_000)
DEFAULT_HEADER = [header for name, header in HEADERS.items() if name != "remark"]

EDGE_CASE_CSV_FIELDS = (
    *(
        "",
        "NA",
        "NaN",
        '"NA"',
        " NA ",
        "nan",
        "Infinity",
        "oops",
        "12d",
        "0x1p3",
        "1_0",
        "--",
        ".",
        "1e",
        "1e400",
    ),
    *(
        " 7 ",
        "+7",
        "-0",
        '"8"',
        "7.0",
        "5.",
        ".5",
        "1.005",
        "-2.975",
        "1.5e2",
        "1E-9",
        "9999.994",
        "9999.995",
    ),
    *(
        "999999.995",
        "2147483647",
        "2147483648",
        "99999999999999999999",
        "light and variable",
        "x" * 51,
        "#1",
    ),
)
EDGE_CASE_JSON_VALUES = (
    *(
        "null",
        "true",
        "[]",
        "{}",
        '""',
        '"high"',
        '"12.5"',
        '" 3 "',
        '"NaN"',
        "1.005",
        "-2.675",
        "9999.995",
        "1e2",
    ),
    *(
        "1e30",
        "13.5",
        "2015.0",
        '"2015"',
        "3",
        '"light and variable"',
        f'"{"y" * 51}"',
        '"2015-02-30T01:00:00"',
    ),
    *('"2015-03-08"', '"2015-03-08T02:00:00Z"', '"2015-03-08T24:00:00"'),
)


def write_records(path: Path, table: Table, records: list[dict]) -> None:
    ddl = (
        table.ddl.replace("timestamp_ntz", "timestamp")
        .replace("<", "(")
        .replace(">", ")")
    )
    with duckdb.connect() as connection:
        connection.execute(f"CREATE TABLE t ({ddl})")
        arrow_schema = pa.table(connection.sql("FROM t")).schema
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    tables = _generate_relational_tables(rng) | {
        schema.READINGS: _generate_readings(rng),
        schema.READING_DOCS: _generate_documents(rng),
    }
    feature_names = [
        *NUMERIC_INPUTS,
        *[f"st_{name}" for name in EXISTING_STATION_NAMES[:3]],
        "pm10",
        "pm25",
        "SO2",
        "st_twin",
    ]
    tables |= {
        schema.CSV_LINES: _generate_csv_lines(rng),
        schema.STAGING_ROWS: _generate_staging_rows(rng),
        schema.API_REQUESTS: _generate_api_requests(
            rng, tables[schema.POLLUTANT_READINGS]
        ),
        schema.RANGE_REQUESTS: _generate_range_requests(rng),
        schema.FORECAST_REQUESTS: _generate_forecast_requests(
            rng, tables[schema.READINGS]
        ),
        schema.FEATURE_LIST: [
            {"feature_name": name, "feature_no": 3 * i}
            for i, name in enumerate(feature_names)
        ],
    }
    for table, records in tables.items():
        write_records(
            output_dir / f"{table.name}.parquet",
            table,
            rng.sample(records, len(records)),
        )


def _parts(ts: datetime) -> dict:
    return dict(zip(TIME_PARTS, (ts.year, ts.month, ts.day, ts.hour)))


def _random_wind_direction(rng: random.Random) -> str | None:
    return rng.choice(
        [
            *COMPASS_POINTS,
            *COMPASS_POINTS,
            None,
            None,
            "",
            "ne",
            " ne ",
            "N ",
            "\tS",
            "CALM",
        ]
    )


def _random_double_measures(rng: random.Random) -> dict:
    def sample_value() -> float | None:
        edge_cases = [
            None,
            None,
            None,
            math.nan,
            math.inf,
            -math.inf,
            -0.0,
            0.0,
            -5.0,
            15.0,
            300.0,
            9999.995,
        ]
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.3
            else round(rng.expovariate(1 / 120), 3)
        )

    return {name: sample_value() for name in MEASURES} | {
        "wd": _random_wind_direction(rng)
    }


def _random_decimal_measures(rng: random.Random) -> dict:
    values = {
        name: Decimal(rng.randrange(-500, 40_000)) / 100
        for name in MEASURES
        if rng.random() < 0.8
    }
    return values | {"wd": _random_wind_direction(rng)}


def _generate_readings(rng: random.Random) -> list[dict]:
    def sample_reading(station: str | None, ts: datetime | None, **overrides) -> dict:
        return {
            "station": station,
            "ts": ts,
            **_random_double_measures(rng),
            **overrides,
        }

    def sample_timestamp(days: int) -> datetime:
        return HOURS[0] + timedelta(seconds=rng.randrange(days * 86_400 * 4) / 4)

    duplicate_row = sample_reading(BUSY_STATION, HOURS[2])
    rows = [
        *[sample_reading(BUSY_STATION, sample_timestamp(3)) for _ in range(150)],
        *[sample_reading(BUSY_STATION, HOURS[2]) for _ in range(60)],
        *[dict(duplicate_row) for _ in range(20)],
        *[
            sample_reading(
                BUSY_STATION, HOURS[0] + timedelta(microseconds=n), so2=None, wd=None
            )
            for n in range(50)
        ],
        *[
            sample_reading(BUSY_STATION, HOURS[3], o3=math.nan, pm25=None)
            for _ in range(80)
        ],
        *[
            sample_reading(rng.choice(INCOMING_STATION_NAMES), sample_timestamp(200))
            for _ in range(150)
        ],
        *[
            sample_reading(rng.choice(INCOMING_STATION_NAMES), rng.choice(HOURS[:-1]))
            for _ in range(40)
        ],
        *[sample_reading("No dust", sample_timestamp(5), pm25=None) for _ in range(6)],
        *[
            sample_reading("No coarse dust", sample_timestamp(5), pm10=math.nan)
            for _ in range(6)
        ],
        *[
            sample_reading("Stuck", sample_timestamp(5), wspm=0.1, pm25=15.0)
            for _ in range(30)
        ],
        *[
            sample_reading(None, sample_timestamp(5)),
            sample_reading("Timeless", None),
            sample_reading(None, None),
            sample_reading("z" * 300, HOURS[0]),
            sample_reading("", HOURS[1]),
        ],
    ]
    ids = [-7, *rng.sample(range(BIG_ID, BIG_ID + 5_000), len(rows) - 1)]
    return [
        row | {"reading_id": reading_id, "pres": 1013.3}
        for row, reading_id in zip(rows, ids)
    ]


def _generate_relational_tables(rng: random.Random) -> dict[Table, list[dict]]:
    station_ids = [BIG_ID + 2 * i for i in range(len(EXISTING_STATION_NAMES))]
    stations = [
        {
            "station_id": key,
            "station_name": name,
            "city": "Eastby",
            "is_active": key % 4 > 0,
            "created_at": LOADED_AT,
        }
        for key, name in zip(station_ids, EXISTING_STATION_NAMES)
    ]
    # Some observations are orphans: they reference a missing station whose ID is the next available one.
    missing_station_id = station_ids[-1] + 1
    observation_keys = [
        (key, ts)
        for key in (*station_ids[:-1], missing_station_id)
        for ts in HOURS
        if rng.random() < 0.6
    ]
    observation_keys += [
        (station_ids[0], HOURS[5] + timedelta(seconds=7 * n)) for n in range(1, 200)
    ]
    observation_keys.append((missing_station_id, datetime(2017, 1, 1)))
    observations = [
        {
            "observation_id": BIG_ID + 3 * i,
            "station_id": key,
            "observed_at": ts,
            "created_at": LOADED_AT,
        }
        | {"source_row_no": rng.choice([None, i])}
        for i, (key, ts) in enumerate(observation_keys)
    ]

    def generate_child_rows() -> list[dict]:
        parent_ids = [
            row["observation_id"] for row in observations if rng.random() < 0.85
        ]
        orphan_ids = [observations[-1]["observation_id"] + n for n in (1, 2)]
        return [
            {"observation_id": key, **_random_decimal_measures(rng)}
            for key in (*parent_ids, *orphan_ids)
        ]

    return dict(
        zip(
            schema.RELATIONAL_TABLES,
            (stations, observations, generate_child_rows(), generate_child_rows()),
        )
    )


def _generate_documents(rng: random.Random) -> list[dict]:
    invalid_timestamps = (
        "2017-02-30T00:00:00",
        "31/12/2018T00:00:00",
        "2018-01-01 00:00:00",
        "2018-01-01T00:00:00\n",
    )
    timestamps = [(ts.isoformat(), ts) for ts in HOURS] + [
        (text, HOURS[0]) for text in invalid_timestamps
    ]
    return [
        {
            "doc_key": f"{station}_{text}",
            "station": station,
            "time_text": text,
            **_parts(ts),
            "season": rng.choice(["Winter", "Summer", "Spring", "winter"]),
            "pollutants": _random_double_measures(rng) if rng.random() < 0.9 else None,
            "weather": _random_double_measures(rng) if rng.random() < 0.9 else None,
        }
        for station in INCOMING_STATION_NAMES
        for text, ts in timestamps
        if rng.random() < 0.55
    ]


def _generate_staging_rows(rng: random.Random) -> list[dict]:
    invalid_parts = (
        {"obs_day": 32},
        {"obs_hour": 24},
        {"obs_year": 0},
        {"obs_year": 10_000},
        {"obs_month": -1},
    )
    return [
        {
            "staging_id": BIG_ID + 5 * i,
            "source_file": f"batch é {i % 3}.csv ",
            "source_row_no": rng.choice([None, i]),
            "station_name": rng.choice(INCOMING_STATION_NAMES) if i else "Never timely",
            "loaded_at": rng.choice([LOADED_AT, datetime(2015, 3, 8, 2, 30)]),
            **_parts(
                rng.choice([*HOURS, datetime(1, 1, 1), datetime(9999, 12, 31, 23)])
            ),
            **(rng.choice(invalid_parts) if i % 12 == 0 else {}),
            **_random_decimal_measures(rng),
        }
        for i in range(240)
    ]


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    def quote_field(text: str) -> str:
        return '"' + text.replace('"', '""') + '"'

    def generate_data_line(header: list[str]) -> str:
        values = {name: f"{rng.uniform(-20, 400):.3f}" for name in MEASURES} | _parts(
            rng.choice(HOURS)
        )
        values |= {
            "row_no": rng.randrange(99),
            "wd": _random_wind_direction(rng) or "",
            "remark": quote_field('a, "b" \\' * 900),
        }
        values["station"] = quote_field(rng.choice(INCOMING_STATION_NAMES))
        by_header = {HEADERS[name]: str(value) for name, value in values.items()}
        fields = [
            (
                rng.choice(EDGE_CASE_CSV_FIELDS)
                if rng.random() < 0.06
                else by_header.get(name, "x")
            )
            for name in header
        ]
        malformed_rows = (
            fields[: rng.randrange(len(fields))],
            [*fields, "more"],
            header,
            ["  "],
            [""],
        )
        return ",".join(rng.choice(malformed_rows) if rng.random() < 0.1 else fields)

    file_specs = {
        "site_data_a.csv": (DEFAULT_HEADER, 250),
        "site_data_Bé 100%+[x]=y.csv": (DEFAULT_HEADER[::-1], 60),
        "site_data_.csv": (
            [
                "spare",
                *[name for name in DEFAULT_HEADER if name != "O3"],
                "o3",
                "remark",
            ],
            40,
        ),
        "site_data_header_only.csv": (DEFAULT_HEADER, 0),
        "site_data_nameless.csv": (DEFAULT_HEADER[:-1], 5),
        "archive/year=2015/site_data_a.csv": (DEFAULT_HEADER, 20),
        "site_data_folder.csv/inner.csv": (DEFAULT_HEADER, 5),
        "other.csv": (["PM2.5", "comment"], 5),
        "site_data_a.csv.tmp": (DEFAULT_HEADER, 5),
        "SITE_DATA_c.CSV": (DEFAULT_HEADER, 5),
    }
    lines = []
    for name, (header, row_count) in file_specs.items():
        texts = [
            ",".join(map(quote_field, header) if row_count > 50 else header),
            *[generate_data_line(header) for _ in range(row_count)],
        ]
        line_numbers = sorted(rng.sample(range(1, 2 * row_count + 4), row_count + 1))
        lines += [
            {"source_file": name, "line_no": n, "line_text": text}
            for n, text in zip(line_numbers, texts)
        ]
    return lines


def _generate_payload(rng: random.Random, station: str, ts: datetime) -> str | None:
    values = {name: round(rng.uniform(-20, 400), 3) for name in MEASURES} | {
        "wd": _random_wind_direction(rng)
    }
    values |= {
        "station": station,
        "timestamp": ts.isoformat(rng.choice("T ")),
        **_parts(ts),
    }

    def build_fuzzed_json(fields: dict[str, str]) -> str:
        fuzzed = {
            key: rng.choice(EDGE_CASE_JSON_VALUES) if rng.random() < 0.02 else text
            for key, text in fields.items()
        }
        pairs = [
            f'"{key.swapcase() if rng.random() < 0.01 else key}": {text}'
            for key, text in fuzzed.items()
        ]
        return "{" + ", ".join(pairs) + "}"

    def serialize_fields(names) -> dict[str, str]:
        return {
            PAYLOAD_KEYS[name].split(".")[-1]: json.dumps(values[name])
            for name in names
        }

    nested = {
        "pollutants": build_fuzzed_json(serialize_fields(POLLUTANTS)),
        "weather": build_fuzzed_json(serialize_fields(WEATHER)),
        "extra": '[1, {"a": 2}]',
    }
    text = build_fuzzed_json(
        serialize_fields(name for name in values if name not in FIELDS) | nested
    )
    edge_cases = (
        None,
        "",
        "null",
        text[:-9],
        f"[{text}]",
        f"{text} x",
        f"{text}, {text}",
        f"{text}]{text}",
        f" {text}\n",
    )
    return rng.choice(edge_cases) if rng.random() < 0.1 else text


def _generate_api_requests(rng: random.Random, pollutants: list[dict]) -> list[dict]:
    observation_ids = [
        None,
        1,
        *[BIG_ID + 3 * i for i in range(70)],
        pollutants[-1]["observation_id"],
    ]
    requests = []
    for i in range(900):
        verb = rng.choice(
            ["POST", "POST", "POST", "PUT", "PUT", "DELETE", "GET", "PATCH"]
        )
        is_hot_key = rng.random() < 0.33
        station, ts = (
            (BUSY_STATION, HOURS[2])
            if is_hot_key
            else (rng.choice(INCOMING_STATION_NAMES), rng.choice(HOURS[:6]))
        )
        request = {
            "request_id": BIG_ID + 2 * i,
            "backend": rng.choice(["sql", "doc"] * 9 + ["SQL"]),
            "verb": verb,
        }
        if verb != "POST":
            request["observation_id"] = (
                BIG_ID if is_hot_key else rng.choice(observation_ids)
            )
            request["doc_key"] = (
                f"{station}_{ts.isoformat()}" if rng.random() < 0.9 else None
            )
            station, ts = "Elsewhere", HOURS[-2]
        request["payload"] = (
            _generate_payload(rng, station, ts)
            if verb in ("POST", "PUT")
            else rng.choice([None, "{"])
        )
        requests += [request] * rng.choice([1, 1, 1, 2])
    return requests


def _generate_range_requests(rng: random.Random) -> list[dict]:
    def sample_bound() -> str | None:
        ts = rng.choice([*HOURS, HOURS[5] + timedelta(seconds=700)])
        edge_cases = (
            None,
            "",
            "soon",
            "2015-02-30",
            "2015-1-1",
            "2015-03-08T02:00",
            "0001-01-01",
            "9999-12-31",
        )
        return rng.choice(
            [
                ts.isoformat(),
                ts.isoformat(),
                ts.isoformat(" "),
                str(ts.date()),
                rng.choice(edge_cases),
            ]
        )

    requests = []
    for i in range(150):
        start = sample_bound()
        requests.append(
            {
                "request_id": BIG_ID + i,
                "backend": rng.choice(["sql", "doc"] * 6 + ["ftp"]),
                "station": rng.choice(
                    [
                        *INCOMING_STATION_NAMES,
                        BUSY_STATION,
                        BUSY_STATION,
                        BUSY_STATION.upper(),
                        None,
                        "",
                        "sql",
                        "Nowhere",
                    ]
                ),
                "start_date": start,
                "end_date": start if i % 5 == 0 else sample_bound(),
            }
        )
    return requests


def _generate_forecast_requests(rng: random.Random, readings: list[dict]) -> list[dict]:
    stations = [*INCOMING_STATION_NAMES, None, "", "Nowhere"]
    timestamps = [*HOURS, None, HOURS[0] + timedelta(microseconds=5)]
    requests = [
        {"station": rng.choice(stations), "ts": rng.choice(timestamps)}
        for _ in range(200)
    ]
    requests += [
        {"station": row["station"], "ts": row["ts"]}
        for row in rng.sample(readings, 150)
    ]
    return [
        {
            "request_id": BIG_ID + i,
            "backend": rng.choice(["sql", "sql", "doc", "other"]),
            **request,
        }
        for i, request in enumerate(requests)
    ]
