"""A versioned Parquet store with atomic multi-table commits.

Parquet does not support updates, and Spark cannot write several tables atomically. A job therefore writes
only changed rows to new directories, then publishes a small version manifest listing the directories of
every table. If the job fails before publishing, the previous version remains current, so readers never see
a partial commit.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazeloom.execution import map_concurrently
from hazeloom.filesystem import Location
from hazeloom.operators.pruning import DayRanges, date_in_ranges
from hazeloom.schema import Table
from hazeloom.sources.inline import create_empty_df

# A table with more parts than this has its recent parts compacted, which keeps query plans small.
MAX_PARTS = 24
COMPACTION_BYTES = 32 << 20
# Spark does not push timestamp_ntz predicates down to Parquet, so tables with dated_by also store a date column.
_DAY_COLUMN = "_day"


@dataclass
class ChangeSet:
    """Per-table changes, applied in this order: replace, delete, upsert, append.

    Each DataFrame is projected to its table's schema; ``delete`` needs only the key columns. ``append`` is for
    new keys only. ``marks`` are counters committed with the data, such as the last assigned id.
    """

    replace: dict[Table, DataFrame] = field(default_factory=dict)
    delete: dict[Table, DataFrame] = field(default_factory=dict)
    upsert: dict[Table, DataFrame] = field(default_factory=dict)
    append: dict[Table, DataFrame] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)

    def __or__(self, other: ChangeSet) -> ChangeSet:
        merged = {}
        for kind, entries in vars(self).items():
            other_entries = getattr(other, kind)
            if entries.keys() & other_entries.keys():
                raise ValueError(
                    f"both sides have '{kind}' entries for the same target"
                )
            merged[kind] = entries | other_entries
        return ChangeSet(**merged)


class _Part(NamedTuple):
    """Metadata for one table write. ``path`` is relative to the store, except for adopted external data."""

    kind: str
    path: str
    size: int
    rows: int | None = None


class Store:
    """A snapshot of the tables at ``location``, opened at the latest version. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = Location(spark, location).qualified()
        self._versions = Location(spark, f"{location}/_versions")
        manifest_files = [
            name for name in self._versions.names() if name.endswith(".json")
        ]
        manifest = (
            json.loads(self._versions.read_text(manifest_files[-1]))
            if manifest_files
            else {}
        )
        self.version: int = manifest.get("version", 0)
        # Unique store id that stays the same if the store is moved.
        self.identity: str = manifest.get(
            "identity", self.location if manifest else uuid.uuid4().hex
        )
        # Rows written per table by this instance's latest commit.
        self.rows_written: Counter[Table] = Counter()
        self.marks: dict[str, int] = manifest.get("marks", {})
        self._parts = {
            name: [_Part(*part) for part in parts]
            for name, parts in manifest.get("parts", {}).items()
        }

    @classmethod
    def existing(cls, spark: SparkSession, location: str) -> Store:
        """Open a store for reading. Raises ``FileNotFoundError`` if none exists at ``location``."""
        store = cls(spark, location)
        if not store.version:
            raise FileNotFoundError(f"no store at {location}")
        return store

    def refreshed(self) -> Store:
        """Return the latest snapshot. If unchanged, this costs one existence check instead of a directory listing."""
        next_manifest = Location(
            self.spark, f"{self._versions.path}/{_version_filename(self.version + 1)}"
        )
        return Store(self.spark, self.location) if next_manifest.exists() else self

    def adopt(self, paths: Mapping[Table, str]) -> Store:
        """Initialise a new store from external Parquet data, which is referenced in place and never modified."""
        if self.version:
            raise FileExistsError(f"there is a store at {self.location} already")
        sources = {
            table.name: Location(self.spark, path) for table, path in paths.items()
        }
        self._publish(
            {
                name: [_Part("adopted", source.qualified(), source.size())]
                for name, source in sources.items()
            },
            {},
        )
        return self

    def read(self, table: Table) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it was never written."""
        return self._live_rows(table, self._parts.get(table.name, []))

    def read_days(self, table: Table, date_ranges: DayRanges) -> DataFrame:
        """Read rows whose ``dated_by`` value is within ``date_ranges``, pruning other files and row groups."""
        df = self.read(replace(table, ddl=f"{table.ddl}, {_DAY_COLUMN} date"))
        pushdown_filter = F.col(_DAY_COLUMN).isNull() | date_in_ranges(
            F.col(_DAY_COLUMN), date_ranges
        )
        return df.where(
            pushdown_filter
            & date_in_ranges(F.expr(table.dated_by).cast("date"), date_ranges)
        ).drop(_DAY_COLUMN)

    def commit(self, changes: ChangeSet) -> ChangeSet:
        """Commit all changes atomically as one version and return them as read back from storage."""
        writes = [
            (table, kind, df)
            for kind in ("replace", "delete", "upsert", "append")
            for table, df in getattr(changes, kind).items()
        ]
        new_parts = map_concurrently(
            self.spark, lambda write: self._write(*write), writes
        )
        stored_changes, self.rows_written = ChangeSet(marks=changes.marks), Counter()
        parts = {table: self._parts.get(table.name, []) for table, _, _ in writes}
        for (table, kind, _), part in zip(writes, new_parts):
            if kind == "replace":
                parts[table] = []
            if part.rows:
                parts[table] = [*parts[table], part]
            self.rows_written[table] += part.rows
            getattr(stored_changes, kind)[table] = self._scan(table, part)
        self._publish(
            {table.name: self._shortened(table, parts[table]) for table in parts},
            changes.marks,
        )
        return stored_changes

    def compact(self, *tables: Table) -> None:
        """Rewrite each table as a single part, so reads no longer anti-join against deleted and upserted keys."""
        self.commit(ChangeSet(replace={table: self.read(table) for table in tables}))

    def unused_folders(self, table: Table) -> list[str]:
        """List the table's directories that this version no longer references.

        Nothing is deleted here, since readers of older versions may still be running.
        """
        names = Location(self.spark, f"{self.location}/{table.name}").names()
        candidate_paths = {
            f"{table.name}/{name}"
            for name in names
            if int(name.split("-")[0]) <= self.version
        }
        referenced_paths = {part.path for part in self._parts.get(table.name, [])}
        return [
            f"{self.location}/{path}"
            for path in sorted(candidate_paths - referenced_paths)
        ]

    def _publish(
        self, updated_parts: dict[str, list[_Part]], marks: dict[str, int]
    ) -> None:
        version = self.version + 1
        marks = self.marks | marks
        parts = self._parts | updated_parts
        manifest = {
            "identity": self.identity,
            "version": version,
            "marks": marks,
            "parts": parts,
        }
        self._versions.publish_text(_version_filename(version), json.dumps(manifest))
        self.version, self.marks, self._parts = version, marks, parts

    def _write(self, table: Table, kind: str, df: DataFrame) -> _Part:
        relative_path = (
            f"{table.name}/{self.version + 1:012d}-{kind}-{uuid.uuid4().hex[:8]}"
        )
        path = f"{self.location}/{relative_path}"
        if kind == "delete":
            df = df.select(*table.key)
        else:
            df = df.to(StructType.fromDDL(table.ddl))
            if table.dated_by:
                df = df.withColumn(
                    _DAY_COLUMN, F.expr(table.dated_by).cast("date")
                ).sortWithinPartitions(_DAY_COLUMN)
        write_metrics = Observation()
        partition_cols = [name for name in table.partition_by if name in df.columns]
        df.observe(write_metrics, F.count("*").alias("rows")).write.parquet(
            path, partitionBy=partition_cols
        )
        return _Part(
            kind,
            relative_path,
            Location(self.spark, path).size(),
            write_metrics.get["rows"],
        )

    def _scan(self, table: Table, part: _Part) -> DataFrame:
        path = part.path if part.kind == "adopted" else f"{self.location}/{part.path}"
        return self.spark.read.schema(table.ddl).parquet(path)

    def _stack(self, table: Table, parts: Mapping[int, _Part]) -> DataFrame:
        part_dfs = [
            self._scan(table, part).withColumn("_part", F.lit(i))
            for i, part in parts.items()
        ]
        return reduce(DataFrame.unionByName, part_dfs)

    def _live_rows(self, table: Table, parts: Sequence[_Part]) -> DataFrame:
        """Merge parts on read, excluding rows whose key is upserted or deleted by a later part."""
        data_parts = {i: part for i, part in enumerate(parts) if part.kind != "delete"}
        if not data_parts:
            return create_empty_df(self.spark, table.ddl)
        df = self._stack(table, data_parts)
        delta_parts = {
            i: part
            for i, part in _get_delete_and_upsert_parts(parts).items()
            if i > min(data_parts)
        }
        if delta_parts:
            delta_df = self._stack(table, delta_parts)
            key_conditions = [df[name] == delta_df[name] for name in table.key]
            df = df.join(
                delta_df,
                [*key_conditions, df["_part"] < delta_df["_part"]],
                "left_anti",
            )
        return df.drop("_part")

    def _shortened(self, table: Table, parts: list[_Part]) -> list[_Part]:
        """Compact recent parts when there are too many, retaining older parts larger than all later ones combined.

        The whole table is compacted once its deletes and upserts are too large to anti-join cheaply and exceed
        10% of its size, which amortises the rewrite cost over the commits that made those changes.
        """
        delta_bytes = sum(
            part.size for part in _get_delete_and_upsert_parts(parts[1:]).values()
        )
        if delta_bytes > max(COMPACTION_BYTES, sum(part.size for part in parts) // 10):
            return [self._write(table, "replace", self._live_rows(table, parts))]
        if len(parts) <= MAX_PARTS:
            return parts
        sizes = [part.size for part in parts]
        split_index = max(
            (i + 1 for i in range(MAX_PARTS // 2) if sizes[i] > sum(sizes[i + 1 :])),
            default=0,
        )
        retained_parts = parts[:split_index]
        recent_parts = parts[split_index:]
        if retained_parts and _get_delete_and_upsert_parts(recent_parts):
            tombstones_df = (
                self._stack(table, _get_delete_and_upsert_parts(recent_parts))
                .select(*table.key)
                .distinct()
            )
            retained_parts.append(self._write(table, "delete", tombstones_df))
        return [
            *retained_parts,
            self._write(table, "append", self._live_rows(table, recent_parts)),
        ]


def _version_filename(version: int) -> str:
    return f"{version:012d}.json"


def _get_delete_and_upsert_parts(parts: Sequence[_Part]) -> dict[int, _Part]:
    return {
        i: part for i, part in enumerate(parts) if part.kind in ("delete", "upsert")
    }
