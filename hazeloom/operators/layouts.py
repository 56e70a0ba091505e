"""Flatten the relational and document layouts to a common schema and reconcile them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeloom.functions.times import parse_time, time_parts, time_text
from hazeloom.functions.values import double_measures, finite_measures
from hazeloom.operators.documents import document_key, flatten
from hazeloom.schema import (
    DOCUMENT_BACKEND,
    FIELDS,
    MEASURES,
    RELATIONAL_BACKEND,
    TIME_PARTS,
)

# Rounding to two decimals changes a value by at most 0.005; the extra margin covers floating-point error.
ROUNDING_TOLERANCE = 0.0051


def to_readings(stored: DataFrame) -> DataFrame:
    """Flatten the hourly view or a collection, detecting the layout from its columns. Values are kept as stored.

    ``record_id`` keeps its source type. ``ts`` is null for a document with an unparseable timestamp.
    """
    if "pollutants" in stored.columns:
        flattened = flatten(stored).withColumns(
            {
                "layout": F.lit(DOCUMENT_BACKEND),
                "record_id": F.col("doc_key"),
                "ts": parse_time("time_text"),
            }
        )
    else:
        flattened = stored.withColumnsRenamed(
            {
                "observation_id": "record_id",
                "station_name": "station",
                "observed_at": "ts",
            }
        ).withColumns(
            {"layout": F.lit(RELATIONAL_BACKEND), "time_text": time_text("ts")}
            | time_parts("ts")
            | double_measures()
        )
    return flattened.select(
        "layout", "record_id", "station", "ts", "time_text", *TIME_PARTS, *FIELDS
    )


def flatten_stores(view: DataFrame, collection: DataFrame) -> DataFrame:
    """Union the readings of both stores, casting IDs to strings and replacing NaN and infinities with null."""
    id_as_string = {"record_id": F.col("record_id").cast("string")}
    combined = (
        to_readings(view).withColumns(id_as_string).unionByName(to_readings(collection))
    )
    return combined.withColumns(finite_measures()).drop("time_text")


def reconcile_stores(view: DataFrame, collection: DataFrame) -> DataFrame:
    """Return the keys that exist in only one store or whose fields differ beyond the rounding tolerance."""

    def prepare_join_side(stored: DataFrame, key: Column, alias: str) -> DataFrame:
        readings = to_readings(stored).withColumns(finite_measures())
        return readings.select(key.alias("record_key"), "layout", *FIELDS).alias(alias)

    def field_differs(name: str) -> Column:
        sql_value = F.col(f"sql.{name}")
        doc_value = F.col(f"doc.{name}")
        if name not in MEASURES:
            return ~sql_value.eqNullSafe(doc_value)
        return F.coalesce(
            F.abs(sql_value - doc_value) > ROUNDING_TOLERANCE,
            sql_value.isNull() != doc_value.isNull(),
        )

    joined = prepare_join_side(view, document_key("station", "ts"), "sql").join(
        prepare_join_side(collection, F.col("record_id"), "doc"), "record_key", "full"
    )
    in_both = F.col("sql.layout").isNotNull() & F.col("doc.layout").isNotNull()
    finding = (
        F.when(in_both, "differs")
        .when(F.col("doc.layout").isNull(), "only_sql")
        .otherwise("only_doc")
    )
    differing_cols = F.when(
        in_both,
        F.concat_ws(",", *[F.when(field_differs(name), name) for name in FIELDS]),
    )
    findings = joined.select(
        "record_key",
        finding.alias("finding"),
        differing_cols.alias("differing_columns"),
    )
    return findings.where(~F.col("differing_columns").eqNullSafe(""))
