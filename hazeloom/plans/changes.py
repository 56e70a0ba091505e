"""Apply a log of create, update and delete requests to the relational or document store.

Outcomes are committed in the same version as the changes, and later runs skip requests that already
have an outcome. This makes replay idempotent across restarts and duplicate deliveries.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeloom.execution import materialize, run_concurrently, scratch_scope
from hazeloom.operators import document_changes, relational_changes
from hazeloom.operators.keyed import filter_new_rows
from hazeloom.operators.pruning import prune_by_id_range
from hazeloom.operators.relational import RelationalTables
from hazeloom.plans.loading import get_high_water_marks
from hazeloom.schema import (
    DOCUMENT_BACKEND,
    DOCUMENT_OUTCOMES,
    FIELDS,
    READING_DOCS,
    RELATIONAL_BACKEND,
    RELATIONAL_OUTCOMES,
)
from hazeloom.sources.parquet import write_tables
from hazeloom.sources.payloads import (
    CHANGE_VERBS,
    PAYLOAD_VERBS,
    filter_requests,
    rejected_requests,
    validate_requests,
)
from hazeloom.sources.store import ChangeSet, Store


def validate_records(requests: DataFrame, output: str) -> dict[str, DataFrame]:
    """Validate create and update requests, writing parsed records to ``valid`` and failures to ``rejected``."""
    with scratch_scope(requests.sparkSession):
        validated = materialize(
            validate_requests(requests.where(F.col("verb").isin(*PAYLOAD_VERBS))).drop(
                "rounded"
            )
        )
        valid_records = validated.where(F.col("reason").isNull()).select(
            "request_id", "station", "ts", *FIELDS
        )
        return write_tables(
            {"valid": valid_records, "rejected": rejected_requests(validated)}, output
        )


def replay_relational(
    requests: DataFrame, location: str, verbs: Collection[str] = CHANGE_VERBS
) -> Store:
    """Apply relational requests with the given verbs in ``request_id`` order and return the updated store."""
    store = Store(requests.sparkSession, location)
    with scratch_scope(store.spark):
        pending, high_water_marks = run_concurrently(
            store.spark,
            lambda: _get_pending_requests(
                filter_requests(requests, RELATIONAL_BACKEND, verbs),
                store.read(RELATIONAL_OUTCOMES),
            ),
            lambda: get_high_water_marks(store),
        )
        store.commit(
            relational_changes.apply_requests(
                RelationalTables.read(store.read), pending, high_water_marks
            )
        )
    return store


def compute_document_changes(
    store: Store, requests: DataFrame, verbs: Collection[str] = CHANGE_VERBS
) -> ChangeSet:
    pending = _get_pending_requests(
        filter_requests(requests, DOCUMENT_BACKEND, verbs),
        store.read(DOCUMENT_OUTCOMES),
    )
    return document_changes.apply_requests(store.read(READING_DOCS), pending)


def replay_documents(
    requests: DataFrame, location: str, verbs: Collection[str] = CHANGE_VERBS
) -> Store:
    """Apply document requests with the given verbs in ``request_id`` order and return the updated store."""
    store = Store(requests.sparkSession, location)
    with scratch_scope(store.spark):
        store.commit(compute_document_changes(store, requests, verbs))
    return store


def _get_pending_requests(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Validate and return the requests that have no recorded outcome yet."""
    return materialize(
        validate_requests(
            filter_new_rows(
                requests,
                prune_by_id_range(outcomes, requests, "request_id"),
                ["request_id"],
            )
        )
    )
