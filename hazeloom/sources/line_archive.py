"""Restore source files from the line-level archive table."""

from __future__ import annotations

import functools
import itertools
import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeloom.execution import scratch_path, ship_library
from hazeloom.filesystem import Location, arrow_files
from hazeloom.sources.text_lines import CHUNKS_SUFFIX

LINES_PER_CHUNK = 500_000


def restore_files(lines_df: DataFrame, lines_per_piece: int = LINES_PER_CHUNK) -> str:
    """Restore archived files under their original names in a new scratch directory and return its path.

    A file's first archived line is its header. Lines missing from the archive are written as blank lines to
    preserve line numbers. HDFS and object stores allow one writer per file, so large files are written in
    parallel as chunks that ``text_lines`` reads as one file. Task retries are idempotent.
    """
    spark = lines_df.sparkSession
    ship_library(spark)
    output_dir = Location(spark, scratch_path(spark, "files"))
    output_dir.create()
    chunk_keys = ["source_file", "piece_no"]
    lines_df = lines_df.withColumn(
        "piece_no", F.floor(F.col("line_no") / lines_per_piece)
    )
    file_window = Window.partitionBy("source_file").orderBy("piece_no")
    # Each chunk after the first starts with a boundary row: the previous chunk's last line number, with no text.
    boundaries_df = (
        lines_df.groupBy(*chunk_keys)
        .agg(F.lag(F.max("line_no")).over(file_window).alias("line_no"))
        .dropna()
    )
    combined_df = lines_df.unionByName(
        boundaries_df.withColumn("is_joint", F.lit(True)), allowMissingColumns=True
    )

    chunk_window = Window.partitionBy(*chunk_keys).orderBy("line_no")
    prev_line_no = F.lag("line_no").over(chunk_window)
    text = F.coalesce("line_text", F.lit(""))
    padding = F.repeat(
        F.lit("\n"), (F.col("line_no") - F.zeroifnull(prev_line_no) - 1).cast("int")
    )
    content = F.concat(
        F.when(prev_line_no.isNull(), F.concat(text, padding)).otherwise(
            F.concat(padding, text)
        ),
        F.lit("\n"),
    )
    chunk_path = F.format_string(f"%s{CHUNKS_SUFFIX}/%019d", *chunk_keys)
    path = F.when(F.first("is_joint").over(chunk_window), chunk_path).otherwise(
        F.col("source_file")
    )
    output_df = combined_df.select(
        path.alias("path"), content.cast("binary").alias("content"), "is_joint"
    )
    write_partition = functools.partial(_write_chunks, output_dir.qualified())
    output_df.where(F.col("is_joint").isNull()).mapInArrow(
        write_partition, "unused int"
    ).write.format("noop").mode("append").save()
    return output_dir.path


def _write_chunks(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = arrow_files(root)
    runs = (run for batch in batches for run in _runs(batch))
    for name, chunk_runs in itertools.groupby(runs, key=lambda run: run[0]):
        if name.startswith("/") or ".." in name.split("/"):
            raise ValueError(f"archived file name leads out of the folder: {name}")
        fs.create_dir(posixpath.dirname(f"{base_path}/{name}"))
        with fs.open_output_stream(f"{base_path}/{name}", compression=None) as file:
            for _, content in chunk_runs:
                file.write(content)
    yield from ()


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Buffer]]:
    """Return a (path, Arrow buffer slice) pair for each run of consecutive lines with the same path."""
    paths = pc.run_end_encode(batch["path"])
    content = batch["content"].cast(pa.large_binary())
    _, offsets, data = content.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        content.offset + np.append(0, paths.run_ends)
    ]
    return zip(
        paths.values.to_pylist(),
        (data[start:stop] for start, stop in itertools.pairwise(bounds.tolist())),
    )
