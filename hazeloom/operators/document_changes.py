"""Apply requests to the document layout as if they were replayed sequentially.

Regardless of the outcome, a document always exists after a create and never after a delete.
Whether it exists before a request therefore depends only on the most recent create or delete, so
replaying the log reduces to a forward fill per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeloom.execution import materialize
from hazeloom.operators.documents import document_key, nest_readings, sub_documents
from hazeloom.operators.keyed import last_per_key, filter_by_batch_keys, union_all
from hazeloom.operators.series import Series
from hazeloom.operators.skew import salted_join
from hazeloom.schema import DOCUMENT_OUTCOMES, FIELDS, READING_DOCS, REJECTED_REQUESTS
from hazeloom.sources.payloads import CREATE, DELETE, UPDATE, rejected_requests
from hazeloom.sources.store import ChangeSet

EFFECTIVE_OUTCOMES = ("created", "updated", "deleted")
_KEY = ["doc_key"]


def _replay_requests(collection: DataFrame, requests: DataFrame) -> Series:
    """Replay the valid requests in order per key, adding each ``outcome`` and the initial ``stored_pm25``."""
    verb = F.col("verb")
    key = F.when(verb == CREATE, document_key("station", "ts")).otherwise(
        F.col("doc_key")
    )
    valid_requests = requests.where(F.col("reason").isNull()).select(
        "request_id", "verb", key.alias("doc_key"), "station", "ts", *FIELDS
    )
    stored = filter_by_batch_keys(collection, valid_requests, _KEY).select(
        "doc_key",
        F.lit(True).alias("is_stored"),
        F.col("pollutants.pm25").alias("stored_pm25"),
    )
    stored = materialize(stored)
    exists = F.coalesce("left_existing", "is_stored", F.lit(False))
    outcome = (
        F.when(verb == CREATE, F.when(exists, "conflict").otherwise("created"))
        .when(~exists, "not_found")
        .when(verb == UPDATE, "updated")
        .when(verb == DELETE, "deleted")
        .otherwise("found")
    )
    return (
        Series.of(valid_requests, _KEY, ["request_id"])
        .transform(lambda df: salted_join(df, stored, _KEY, ["request_id"], "left"))
        .previous_known(
            "left_existing", F.when(verb == CREATE, True).when(verb == DELETE, False)
        )
        .with_columns({"outcome": outcome})
    )


def _invalid_outcomes(requests: DataFrame) -> DataFrame:
    return rejected_requests(requests).select(
        "request_id", "verb", F.lit("invalid").alias("outcome")
    )


def _took_effect() -> Column:
    return F.col("outcome").isin(*EFFECTIVE_OUTCOMES)


def compute_request_outcomes(collection: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the outcome of every validated request, including reads, and the document's PM2.5 right after it."""
    # The struct distinguishes "set to null" from "unchanged". A delete has no payload, so it sets null.
    written = F.when(_took_effect(), F.struct("pm25"))
    replayed = (
        _replay_requests(collection, requests)
        .with_columns({"written": written})
        .fill(["written"])
        .rows()
    )
    pm25 = F.when(F.col("written").isNull(), F.col("stored_pm25")).otherwise(
        F.col("written.pm25")
    )
    valid_outcomes = replayed.select(
        "request_id", "verb", "doc_key", "outcome", pm25.alias("pm25")
    )
    return union_all([valid_outcomes, _invalid_outcomes(requests)])


def apply_requests(collection: DataFrame, requests: DataFrame) -> ChangeSet:
    """Build the change set for validated create, update and delete requests, with an outcome for each."""
    replayed = materialize(_replay_requests(collection, requests).rows())
    created_by = F.when(F.col("outcome") == "created", F.col("request_id"))
    changes = replayed.where(_took_effect()).select(
        "doc_key", "request_id", "outcome", "station", "ts", *FIELDS
    )
    latest = last_per_key(
        changes,
        _KEY,
        ["request_id"],
        F.max_by(F.struct("station", "ts"), created_by).alias("origin"),
    )

    # Updates also include a station and timestamp, but only a create sets them on the document.
    upserts = latest.where(F.col("outcome") != "deleted")
    created = nest_readings(
        upserts.where(F.col("origin").isNotNull()).select("origin.*", *FIELDS)
    )
    updates = upserts.where(F.col("origin").isNull()).select("doc_key", *FIELDS)
    updated = (
        filter_by_batch_keys(collection, changes, _KEY)
        .join(updates, _KEY)
        .withColumns(sub_documents())
        .drop(*FIELDS)
    )
    return ChangeSet(
        delete={READING_DOCS: latest.where(F.col("outcome") == "deleted")},
        upsert={READING_DOCS: created.unionByName(updated)},
        append={
            DOCUMENT_OUTCOMES: union_all([replayed, _invalid_outcomes(requests)]),
            REJECTED_REQUESTS: rejected_requests(requests),
        },
    )


def change_history(collection: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the change count, last modifying request and current document state for each changed key."""
    change_stats = (
        outcomes.where(_took_effect())
        .groupBy(*_KEY)
        .agg(
            F.count("*").alias("changes"), F.max("request_id").alias("last_request_id")
        )
    )
    documents = filter_by_batch_keys(collection, outcomes, _KEY).withColumn(
        "found", F.lit(True)
    )
    return change_stats.join(documents, _KEY, "left").select(
        "doc_key",
        F.col("found").isNotNull().alias("present"),
        "changes",
        "last_request_id",
        "pollutants.*",
        "weather.*",
    )
