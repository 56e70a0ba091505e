"""Predefined queries over a folder of monitoring network tables stored as ``<name>.parquet``.

Every query takes ``(spark, sf_dir)`` and returns a DataFrame. Queries that run a job write to scratch
space and leave the input folder unchanged. The ``*_sql`` modules define equivalent queries in DuckDB SQL.
"""
