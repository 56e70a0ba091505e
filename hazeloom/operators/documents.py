"""The document layout: one nested record per reading, keyed by station and timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeloom.functions.times import season, time_parts, time_text
from hazeloom.operators.keyed import first_per_key
from hazeloom.schema import FIELDS, POLLUTANTS, WEATHER


def document_key(station: Column | str, ts: Column | str) -> Column:
    return F.concat(station, F.lit("_"), time_text(ts))


def sub_documents() -> dict[str, Column]:
    return {"pollutants": F.struct(*POLLUTANTS), "weather": F.struct(*WEATHER)}


def nest_readings(readings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build documents from flat rows with ``station``, ``ts`` and the fields, passing ``keep`` columns through."""
    columns = {
        "doc_key": document_key("station", "ts"),
        "station": F.col("station"),
        "time_text": time_text("ts"),
        **time_parts("ts"),
        "season": season(F.month("ts")),
        **sub_documents(),
    }
    return readings.select(*[expr.alias(name) for name, expr in columns.items()], *keep)


def flatten(documents: DataFrame) -> DataFrame:
    """Flatten both sub-documents into top-level columns. A null sub-document yields null fields."""
    return documents.select(
        *[
            f"{name}.*" if name in sub_documents() else name
            for name in documents.columns
        ]
    )


def build_new_documents(
    collection: DataFrame, readings: DataFrame, order_col: str
) -> DataFrame:
    """Build a document for each key missing from the collection, using its first reading by ``order_col``."""
    keyed = readings.select(
        document_key("station", "ts").alias("doc_key"),
        order_col,
        "station",
        "ts",
        *FIELDS,
    )
    deduplicated = first_per_key(keyed, ["doc_key"], [order_col])
    return nest_readings(
        deduplicated.join(collection.select("doc_key"), "doc_key", "left_anti"),
        keep=[order_col],
    )
