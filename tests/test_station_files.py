"""Tests for reading and loading station files. All data is synthetic, and some is intentionally malformed."""

import csv
import random
from decimal import Decimal
from pathlib import Path

import pytest

from hazeloom.plans import exploration, loading
from hazeloom.queries import files as file_queries
from hazeloom.schema import (
    CSV_LINES,
    READING_DOCS,
    REJECTED_LINES,
    REJECTED_STAGING_ROWS,
    STAGING_ROWS,
    STATIONS,
)
from hazeloom.sources import station_csv
from hazeloom.sources.inline import create_small_df
from hazeloom.sources.line_archive import restore_files
from hazeloom.sources.parquet import table_path
from hazeloom.sources.store import Store
from tests.helpers import HEADER, column, deliver, hour, collect_sorted_tuples


@pytest.fixture
def deliveries(tmp_path):
    input_dir = tmp_path / "in box"
    deliver(
        input_dir,
        "site_data_1.csv",
        "1,2015,1,1,0,10,-2.975,N,Élan",
        "",
        "2,2015,1,1,1,NA,1,N,Élan",
        "x,,,,,,,,",
    )
    deliver(
        input_dir,
        "site_data_2.csv",
        "1,2015,1,1,0,,5,S,ELAN",
        "2,2015,2,30,0,1,1,N,Other",
    )
    return deliver(input_dir, "archive/site_data_3.csv", "1,2015,1,1,5,10,1,N,Archived")


def test_line_numbers_continue_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    lines = [
        "" if i % 7 == 0 else f"{i}," + "x" * (2_000 if i == 50 else i % 11)
        for i in range(2, 500)
    ]
    deliver(tmp_path, "a.csv", *lines, header="No,remark")
    files = station_csv.read_csv_recursive(
        session, deliver(tmp_path, "b.csv", "2", header="No")
    )
    parsed_rows = station_csv.parse_lines(files).orderBy("load_no").collect()
    assert [(row.source_file, row.line_no) for row in parsed_rows] == [
        *[("a.csv", line_no) for line_no in range(2, 500) if line_no % 7],
        ("b.csv", 2),
    ]
    assert all(row.row_no == row.line_no for row in parsed_rows)


def test_parses_bom_and_crlf_line_endings(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        '﻿"PM2.5",station\r\n1.5,"The ""Dip"", east"\r\n'.encode()
    )
    parsed_df = station_csv.parse_lines(
        station_csv.read_csv_recursive(spark, str(tmp_path))
    )
    assert collect_sorted_tuples(parsed_df, "pm25", "station") == [
        (1.5, 'The "Dip", east')
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_correctly_quoted_fields_round_trip(spark, tmp_path, quoting):
    rng = random.Random(0)
    chars = [
        '"',
        '"',
        ",",
        " ",
        "\t",
        "\\",
        "#",
        "'",
        ";",
        "a",
        "é",
        "\U0001f32b",
        "\u2028",
        "\x00",
    ]
    rows = [
        ["".join(rng.choices(chars, k=rng.randrange(6))) for _ in range(3)]
        for _ in range(5_000)
    ]
    with open(tmp_path / "a.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, quoting=quoting).writerows(
            [["station", "wd", "remark"], *rows]
        )
    parsed_rows = (
        station_csv.parse_lines(station_csv.read_csv_recursive(spark, str(tmp_path)))
        .orderBy("line_no")
        .collect()
    )
    assert [
        [row.station or "", row.wd or "", row.remark or ""] for row in parsed_rows
    ] == rows


def test_raises_when_directory_is_missing_or_has_no_csv_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        loading.load_relational_store(
            spark, str(tmp_path / "absent"), str(tmp_path / "store")
        )
    input_dir = deliver(tmp_path / "in", "notes.txt")
    with pytest.raises(FileNotFoundError):
        station_csv.read_csv_recursive(spark, input_dir)
    with pytest.raises(FileNotFoundError):
        loading.load_document_store(spark, input_dir, str(tmp_path / "store"))


def test_restores_archived_files_in_parallel_chunks(spark):
    lines = [("deep/a.csv", i, f"é{i}") for i in (1, 2, 3, 7, 8, 20)] + [
        ("b.csv", 2, "top"),
        ("b.csv", 4, "x"),
    ]
    restored_uri = restore_files(
        create_small_df(spark, lines, CSV_LINES.ddl), lines_per_piece=3
    )
    restored_dir = Path(restored_uri.removeprefix("file:"))

    def read_chunks(name):
        return [
            path.read_text("utf-8")
            for path in [
                restored_dir / name,
                *sorted((restored_dir / f"{name}.pieces").iterdir()),
            ]
        ]

    assert read_chunks("deep/a.csv") == [
        "é1\né2\n",
        "é3\n",
        "\n\n\né7\né8\n",
        "\n" * 11 + "é20\n",
    ]
    assert read_chunks("b.csv") == ["top\n\n", "\nx\n"]
    lines_df = station_csv.read_csv_recursive(spark, restored_uri).lines([])
    assert collect_sorted_tuples(lines_df, "source_file", "line_no", "line_text") == [
        lines[-1],
        *lines[1:6],
    ]


def test_reads_hidden_files_and_names_with_special_characters(spark, tmp_path):
    names = sorted(
        [
            "a.csv",
            "_b.csv",
            ".c.csv",
            "_old/d.csv",
            "site_data_2015-01-01T10:00.csv",
            "e [1] 50%+.csv",
        ]
    )
    lines = [
        (name, *line)
        for name in names
        for line in enumerate([HEADER, "1,2015,1,1,0,10,1,N,A"], start=1)
    ]
    create_small_df(spark, lines, CSV_LINES.ddl).write.parquet(
        table_path(str(tmp_path), CSV_LINES)
    )
    assert (
        column(
            file_queries.stack_csv_files(spark, str(tmp_path)),
            "source_file",
            "source_file",
        )
        == names
    )
    schemas_df = file_queries.infer_csv_schemas(spark, str(tmp_path)).where(
        "column_name = 'PM2.5'"
    )
    assert collect_sorted_tuples(
        schemas_df, "source_file", "inferred_type", "data_lines"
    ) == [(name, "integer", 1) for name in names]
    summary_df = file_queries.explore_station_files(spark, str(tmp_path))
    assert collect_sorted_tuples(summary_df.where("measure = 'pm25'"), "present") == [
        (6,)
    ]
    assert collect_sorted_tuples(
        file_queries.stage_csv_files(spark, str(tmp_path)), "source_file"
    ) == [(names[-1],)]


@pytest.mark.parametrize("task_bytes", [20, 44])
def test_handles_mixed_line_endings_at_split_boundaries(spark, tmp_path, task_bytes):
    session = spark.newSession()
    rng = random.Random(task_bytes)
    session.conf.set("spark.sql.files.maxPartitionBytes", task_bytes)
    text = "No\n" + "".join(rng.choices(["\n", "\r", "\r\n", "1", "22"], k=200))
    (tmp_path / "a.csv").write_bytes(text.encode())
    expected = [
        (line_no, line)
        for line_no, line in enumerate(text.splitlines(), start=1)
        if line and line_no > 1
    ]
    assert (
        collect_sorted_tuples(
            station_csv.read_csv_recursive(session, str(tmp_path)).lines([]),
            "line_no",
            "line_text",
        )
        == expected
    )


def test_wide_file_uses_separate_parser(spark, tmp_path):
    deliver(tmp_path, "wide.csv", "," * 99 + "7", header="," * 99 + "PM2.5")
    files = station_csv.read_csv_recursive(
        spark, deliver(tmp_path, "narrow.csv", "5", header="PM2.5")
    )
    assert files.widths == {1, 100}
    assert collect_sorted_tuples(
        station_csv.parse_lines(files), "source_file", "pm25"
    ) == [("narrow.csv", 5), ("wide.csv", 7)]


def test_restore_files_rejects_path_traversal(spark):
    with pytest.raises(Exception, match="leads out of the folder"):
        restore_files(create_small_df(spark, [("../a.csv", 1, "x")], CSV_LINES.ddl))


def test_reload_appends_to_staging_and_leaves_target_tables_unchanged(
    spark, deliveries, tmp_path
):
    store_path = str(tmp_path / "store")
    first_load = loading.load_relational_store(spark, deliveries, store_path)
    assert first_load.staged == 4
    assert collect_sorted_tuples(
        first_load.view,
        "station_name",
        "observed_at",
        "source_row_no",
        "pm25",
        "temperature",
    ) == [
        ("Élan", hour(0), 2, None, Decimal(5)),
        ("Élan", hour(1), 4, None, Decimal(1)),
    ]
    store = Store(spark, store_path)
    assert collect_sorted_tuples(store.read(STATIONS), "station_name") == [
        ("Other",),
        ("Élan",),
    ]
    assert collect_sorted_tuples(store.read(REJECTED_LINES), "line_no", "reason") == [
        (5, "bad_integer")
    ]
    assert collect_sorted_tuples(
        store.read(REJECTED_STAGING_ROWS), "obs_day", "reason"
    ) == [(30, "impossible_time")]

    assert collect_sorted_tuples(
        loading.load_relational_store(spark, deliveries, store_path).view
    ) == collect_sorted_tuples(first_load.view)
    staging_df = Store(spark, store_path).read(STAGING_ROWS)
    assert column(staging_df, "source_row_no", "staging_id") == [2, 4, 2, 3] * 2
    assert staging_df.select("staging_id").distinct().count() == 8


def test_next_load_merges_pending_staged_rows(spark, deliveries, tmp_path):
    store_path = str(tmp_path / "store")
    loading.stage_files(spark, deliveries, store_path)
    next_input_dir = deliver(
        tmp_path / "later", "site_data_0.csv", "1,2015,1,1,1,7,1,N,elan"
    )
    view_df = loading.load_relational_store(spark, next_input_dir, store_path).view
    assert collect_sorted_tuples(view_df, "station_name", "observed_at", "pm25") == [
        ("Élan", hour(0), None),
        ("Élan", hour(1), 7),
    ]


def test_document_load_is_idempotent(spark, deliveries, tmp_path):
    store_path = str(tmp_path / "store")
    assert loading.load_document_store(spark, deliveries, store_path).counts == (
        3,
        3,
        0,
        2,
        3,
    )
    assert loading.load_document_store(spark, deliveries, store_path).counts == (
        3,
        0,
        3,
        2,
        3,
    )
    store = Store(spark, store_path)
    assert collect_sorted_tuples(store.read(REJECTED_LINES), "reason") == [
        ("impossible_time",),
        ("no_station",),
    ]
    assert collect_sorted_tuples(
        store.read(READING_DOCS), "doc_key", "weather.temperature"
    )[1] == ("Élan_2015-01-01T00:00:00", -2.975)


def test_explore_files_writes_all_output_tables(spark, deliveries, tmp_path):
    tables = exploration.explore_files(spark, deliveries, str(tmp_path / "study"))
    assert {path.name for path in (tmp_path / "study").iterdir()} == set(tables)
    assert collect_sorted_tuples(tables["input_size"]) == [(3, 6)]
    assert collect_sorted_tuples(tables["hourly_profile"]) == [
        (0, 1, 10),
        (1, 0, None),
        (5, 1, 10),
    ]
    assert column(tables["moving_averages"], "avg_24") == [10, 10, 10, None]
