"""Run a corpus query from the command line and write its result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hazeloom.llm import queries
from hazeloom.session import build_session
from hazeloom.sources.parquet import write_table

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hazeloom.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("folder", help="holds the tables as <name>.parquet")
    parser.add_argument("output", help="a new Parquet table")
    args = parser.parse_args(argv)
    write_table(
        QUERIES[args.query](spark or build_session(), args.folder), args.output
    ).show()


if __name__ == "__main__":
    main()
