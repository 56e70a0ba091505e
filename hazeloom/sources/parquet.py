"""Read and write plain Parquet tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeloom.execution import map_concurrently
from hazeloom.schema import Table


def table_path(directory: str, table: Table) -> str:
    return f"{directory}/{table.name}.parquet"


def read_table(spark: SparkSession, directory: str, table: Table) -> DataFrame:
    """Read ``<directory>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(table.ddl).parquet(table_path(directory, table))


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table and read it back. Fails if the path already exists."""
    df.write.parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_vectors(
    df: DataFrame,
    path: str,
    array_col: str,
    elements: Iterable[Column],
    output_cols: Sequence[str],
) -> DataFrame:
    """Write and read back ``output_cols``, where ``array_col`` is an array built from ``elements``.

    Each element is stored as a column. Parquet would encode a whole array with one dictionary, which compresses poorly.
    """
    element_cols = {f"_{array_col}_{i}": element for i, element in enumerate(elements)}
    other_cols = [name for name in output_cols if name != array_col]
    stored_df = write_table(
        df.withColumns(element_cols).select(*other_cols, *element_cols), path
    )
    return stored_df.withColumn(array_col, F.array(*element_cols)).select(*output_cols)


def write_tables(
    tables: Mapping[str, DataFrame], directory: str
) -> dict[str, DataFrame]:
    """Write the DataFrames concurrently, each to ``<directory>/<name>``, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    stored_dfs = map_concurrently(
        spark, lambda name: write_table(tables[name], f"{directory}/{name}"), tables
    )
    return dict(zip(tables, stored_dfs))


def build_and_write_tables(
    spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]], directory: str
) -> dict[str, DataFrame]:
    """Like ``write_tables``, but also build the DataFrames concurrently, for builders that trigger Spark jobs."""
    stored_dfs = map_concurrently(
        spark,
        lambda name: write_table(builders[name](), f"{directory}/{name}"),
        builders,
    )
    return dict(zip(builders, stored_dfs))
