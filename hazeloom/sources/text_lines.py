"""Read text files into DataFrames of headers and numbered lines.

Spark's file sources provide no line numbers, assume one header for all files, skip names that start with
``_`` or ``.`` and fail on names with a colon. This module therefore lists the files itself, and the executors
read byte-range splits in two passes: one to count the lines, and one to emit them with line numbers. Both passes
use the same splits, so no data has to be copied and line numbers are deterministic across task retries.

A large file may arrive in line-aligned chunks. Chunks in the directory ``<name>.pieces`` are read as a
continuation of ``<name>``, in file name order.
"""

from __future__ import annotations

import codecs
import csv
import fnmatch
import functools
import math
import posixpath
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeloom.execution import ship_library
from hazeloom.filesystem import Location, arrow_files
from hazeloom.sources.inline import create_small_df

CHUNKS_SUFFIX = ".pieces"
LINES_SCHEMA = "source_file string, line_no long, load_no long, line_text binary, width int, places array<int>"

_SMALLEST_RANGE, _LARGEST_RANGE = 1 << 18, 1 << 24
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 1 << 12
_SPLITS_SCHEMA = "no long, source_file string, path string, start long, stop long"


class _FileSplit(NamedTuple):
    """A split of a file or chunk, covering the lines that begin in the byte range ``[start, stop)``."""

    no: int
    source_file: str
    path: str
    start: int
    stop: int


class TextFiles(NamedTuple):
    """Text files identified by ``source_file``, their path relative to the scanned directory.

    ``headers`` holds the column ``names`` from each file's first line, and ``widths`` the distinct column counts.
    ``lines(names)`` returns all other non-empty lines as ``line_text``, with the header's column count (``width``)
    and the index of each requested name in it (``places``, -1 if absent). ``line_no`` is the line number within a
    file. ``load_no`` is the global line number, up to ``line_count``, with files in code-point order of their paths.
    """

    headers: DataFrame
    lines: Callable[[Sequence[str]], DataFrame]
    line_count: int
    widths: frozenset[int]

    def where(self, file_filter: Column) -> TextFiles:
        return self._replace(
            headers=self.headers.where(file_filter),
            lines=lambda names: self.lines(names).where(file_filter),
        )


def read_files(
    spark: SparkSession, folder: str, pattern: str, recursive: bool
) -> TextFiles:
    """Read all files whose name matches the glob. Raise ``FileNotFoundError`` if the directory is missing."""
    root = Location(spark, folder).qualified()
    fs, base_path = arrow_files(root)
    if fs.get_file_info(base_path).type != FileType.Directory:
        raise FileNotFoundError(f"no folder at {folder}")
    entries = fs.get_file_info(FileSelector(base_path, recursive=recursive))
    return _read_text_files(
        spark,
        root,
        entries,
        lambda entry: fnmatch.fnmatchcase(entry.base_name, pattern),
    )


def read_named_files(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> TextFiles:
    """Read the named files without listing the directory."""
    root = Location(spark, folder).qualified()
    fs, base_path = arrow_files(root)
    paths = {f"{base_path}/{name}" for name in names}
    entries = fs.get_file_info(
        [path + suffix for path in paths for suffix in ("", CHUNKS_SUFFIX)]
    )
    if missing := paths - {entry.path for entry in entries if entry.is_file}:
        raise FileNotFoundError(f"no file at {min(missing)}")
    return _read_text_files(spark, root, entries, lambda entry: entry.path in paths)


def _read_text_files(
    spark: SparkSession,
    root: str,
    entries: list[FileInfo],
    file_filter: Callable[[FileInfo], bool],
) -> TextFiles:
    ship_library(spark)
    splits, task_ids = _plan_splits(
        spark, _list_files_with_chunks(root, entries, file_filter)
    )

    def map_splits(
        read_split: Callable[..., dict],
        schema: str,
        split_rows: Iterable[tuple],
        extra_ddl: str = "",
    ) -> DataFrame:
        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            ):
                yield pa.record_batch(read_split(root, _FileSplit(*row[:5]), *row[5:]))

        splits_df = create_small_df(
            spark,
            [(task_ids[row[0]], *row) for row in split_rows],
            f"task int, {_SPLITS_SCHEMA}{extra_ddl}",
        )
        return (
            splits_df.repartitionById(max(task_ids, default=0) + 1, "task")
            .drop("task")
            .mapInArrow(read_partition, schema)
        )

    # Safe to collect: three numbers per split is less than the file listing that any directory scan needs.
    split_stats = (
        map_splits(_compute_split_stats, "no long, lines long, width long", splits)
        .toArrow()
        .sort_by("no")
    )
    splits_with_offsets, line_count = [], 0
    for _, file_splits in groupby(
        zip(splits, split_stats["lines"].to_pylist()), lambda pair: pair[0].source_file
    ):
        file_line_offset = line_count
        for split, count in file_splits:
            splits_with_offsets.append(
                (*split, line_count - file_line_offset, line_count)
            )
            line_count += count

    def read_lines(names: Sequence[str]) -> DataFrame:
        lines_df = map_splits(
            functools.partial(_read_data_lines, names),
            LINES_SCHEMA,
            splits_with_offsets,
            ", in_file long, in_load long",
        )
        return lines_df.withColumn("line_text", F.col("line_text").cast("string"))

    header_splits = [
        split
        for split in splits
        if split.start == 0 and split.path == split.source_file
    ]
    headers_df = map_splits(
        _build_header_row, "source_file string, names array<string>", header_splits
    )
    return TextFiles(
        headers_df,
        read_lines,
        line_count,
        frozenset(split_stats["width"].unique().to_pylist()),
    )


def _list_files_with_chunks(
    root: str, entries: list[FileInfo], file_filter: Callable[[FileInfo], bool]
) -> list[tuple[str, str, int]]:
    """Return ``(source_file, path, size)`` for each matching file, followed by each of its chunks."""
    fs, base_path = arrow_files(root)
    directories = {entry.path for entry in entries if entry.type == FileType.Directory}
    files = []
    for entry in sorted(entries, key=lambda entry: entry.path):
        if (
            entry.is_file
            and file_filter(entry)
            and not posixpath.dirname(entry.path).endswith(CHUNKS_SUFFIX)
        ):
            chunks_dir = entry.path + CHUNKS_SUFFIX
            chunks = (
                fs.get_file_info(FileSelector(chunks_dir))
                if chunks_dir in directories
                else []
            )
            for chunk in [entry, *sorted(chunks, key=lambda chunk: chunk.path)]:
                files.append(
                    (
                        entry.path[len(base_path) + 1 :],
                        chunk.path[len(base_path) + 1 :],
                        chunk.size,
                    )
                )
    return files


def _plan_splits(
    spark: SparkSession, files: list[tuple[str, str, int]]
) -> tuple[list[_FileSplit], list[int]]:
    """Return the splits in load order and the task ID of each. Tasks are sized as in Spark's own file scans."""
    total_bytes = sum(size + _OPEN_COST_BYTES for _, _, size in files)
    bytes_per_core = max(
        math.ceil(total_bytes / spark.sparkContext.defaultParallelism), _SMALLEST_RANGE
    )
    bytes_per_task = min(bytes_per_core, spark._jconf.filesMaxPartitionBytes())
    split_size = min(max(bytes_per_task // 4, 1), _LARGEST_RANGE)
    splits, task_ids, planned_bytes = [], [], 0
    for source_file, path, size in files:
        for start in range(0, size, split_size):
            splits.append(
                _FileSplit(
                    len(splits), source_file, path, start, min(start + split_size, size)
                )
            )
            task_ids.append((planned_bytes + start) // bytes_per_task)
        planned_bytes += size + _OPEN_COST_BYTES
    return splits, task_ids


def _read_split_lines(root: str, path: str, start: int, stop: int) -> pa.Array:
    """Read the lines that begin in a byte range, stripping their line terminators (LF, CR or CRLF)."""
    fs, base_path = arrow_files(root)
    read_offset = max(start - 1, 0)
    with fs.open_input_file(f"{base_path}/{path}") as file:
        file.seek(read_offset)
        blocks = [file.read(stop - read_offset), file.read(_OPEN_COST_BYTES)]
        while blocks[-1] and b"\n" not in blocks[-1] and b"\r" not in blocks[-1]:
            blocks.append(file.read(_SMALLEST_RANGE))
    data = np.frombuffer(b"".join([b"" if start else b"\n", *blocks, b"\n"]), np.uint8)
    eol_offsets = np.flatnonzero((data == 0x0A) | (data == 0x0D))
    is_crlf = np.append(
        (np.diff(eol_offsets) == 1)
        & (data[eol_offsets[:-1]] == 0x0D)
        & (data[eol_offsets[1:]] == 0x0A),
        False,
    )
    line_starts = eol_offsets[~is_crlf][:-1] + 1
    line_ends = eol_offsets[~np.roll(is_crlf, 1)][1:]
    offsets = np.append(
        np.column_stack([line_starts, line_ends])[line_starts <= stop - start],
        len(data),
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).take(
        np.arange(0, len(offsets) - 1, 2)
    )


def _read_header(root: str, part: _FileSplit) -> list[str]:
    line = b"".join(
        _read_split_lines(root, part.source_file, 0, 1).to_pylist()
    ).removeprefix(codecs.BOM_UTF8)
    csv.field_size_limit(max(csv.field_size_limit(), len(line)))
    return next(csv.reader([line.decode(errors="replace")])) or [""]


def _compute_split_stats(root: str, part: _FileSplit) -> dict:
    return {
        "no": [part.no],
        "lines": [len(_read_split_lines(root, *part[2:]))],
        "width": [len(_read_header(root, part))],
    }


def _build_header_row(root: str, part: _FileSplit) -> dict:
    return {"source_file": [part.source_file], "names": [_read_header(root, part)]}


def _read_data_lines(
    names: Sequence[str],
    root: str,
    part: _FileSplit,
    before_in_file: int,
    before_in_load: int,
) -> dict:
    lines = _read_split_lines(root, *part[2:])
    header = _read_header(root, part)
    line_indices = np.flatnonzero(pc.binary_length(lines).to_numpy())
    line_indices = line_indices[line_indices + before_in_file > 0]
    column_indices = [header.index(name) if name in header else -1 for name in names]
    return {
        "source_file": pa.repeat(part.source_file, len(line_indices)),
        "line_no": line_indices + before_in_file + 1,
        "load_no": line_indices + before_in_load + 1,
        "line_text": lines.take(line_indices).cast(pa.binary()),
        "width": np.full(len(line_indices), len(header), np.int32),
        "places": pa.array([column_indices], pa.list_(pa.int32())).take(
            np.zeros_like(line_indices)
        ),
    }
