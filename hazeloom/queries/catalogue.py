"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hazeloom.queries import (
    changes,
    features,
    files,
    lookups,
    models,
    profiles,
    reports,
    stores,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: query
        for module in (
            files,
            stores,
            changes,
            lookups,
            reports,
            profiles,
            features,
            models,
            streams,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
