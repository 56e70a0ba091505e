"""Check that every query with a DuckDB reference statement returns the same rows as that statement."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from hazeloom.queries import files
from hazeloom.queries.catalogue import all_queries
from tests.helpers import assert_same_rows, run_sql_with_both_roundings

QUERIES = all_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if find_spec(f"{query.__module__}_sql")
    and (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
# Most file-based queries raise when there are no input files; the station file tests cover that case.
CASES = [
    (name, tables)
    for name in STATEMENTS
    for tables in ("supplied", "awkward", "empty")
    if tables != "empty" or not hasattr(files, name)
]


@pytest.fixture(scope="module")
def inputs(spark, strained_spark, medium_data, awkward_data, empty_data):
    return {
        "supplied": (spark, medium_data),
        "awkward": (strained_spark, awkward_data),
        "empty": (spark, empty_data),
    }


@pytest.fixture(scope="module")
def results(request, inputs):
    """Run the selected queries concurrently, since Spark planning dominates the runtime of small queries."""

    def run_query(name, tables):
        return QUERIES[name](*inputs[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_reference_sql(results, inputs, name, tables):
    expected = run_sql_with_both_roundings(STATEMENTS[name], inputs[tables][1])
    assert expected[0].num_rows or tables == "empty"
    assert_same_rows(results[name, tables].result(), *expected)
