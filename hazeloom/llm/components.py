"""Connected components using alternating large-star/small-star (Kiveris et al., 2014), with per-task union-find."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeloom.llm.batches import (
    Columns,
    map_slices,
    align_slices_to_groups,
    materialize_and_clean_shuffle,
)
from hazeloom.operators.skew import with_group_aggregates

# Number of slices per union-find batch, about one million edges in total.
_SLICES_PER_BATCH = 64


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each id to the minimum id in its component, given ``(doc_id, root)`` edges with the smaller id as root.

    The minimum id of each component has no output row.
    """
    stars_df = _contract_edges(edges_df)
    while True:
        symmetric_df = stars_df.union(stars_df.select("root", "doc_id")).toDF(
            "node", "neighbour"
        )
        degrees_df = symmetric_df.groupBy("node").agg(
            F.min("neighbour").alias("least"), F.count("*").alias("degree")
        )
        if (
            degrees_df.where(
                (F.col("least") < F.col("node")) & (F.col("degree") > 1)
            ).count()
            == 0
        ):
            return stars_df
        with_min_df = with_group_aggregates(
            symmetric_df, ["node"], ["neighbour"], [F.min("neighbour").alias("least")]
        )
        larger_df = with_min_df.where(F.col("neighbour") > F.col("node"))
        stars_df = _contract_edges(
            larger_df.select(
                F.col("neighbour").alias("doc_id"),
                F.least("node", "least").alias("root"),
            )
        )


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place. On entry and exit, ``roots`` maps each element to its set's minimum."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    """Contract edges into stars with local union-find. A node's edges to smaller ids always share a batch."""

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        aligned_batches = align_slices_to_groups(batches, ["doc_id"])
        while chunks := list(islice(aligned_batches, _SLICES_PER_BATCH)):
            nodes, endpoints = np.unique(
                [ids.to_numpy() for ids in pa.concat_batches(chunks).columns],
                return_inverse=True,
            )
            roots = np.arange(len(nodes))
            union_pairs(roots, *endpoints.reshape(2, -1))
            is_non_root = nodes[roots] != nodes
            yield [nodes[is_non_root], nodes[roots[is_non_root]]]

    partitioned_df = (
        edges_df.select("doc_id", "root")
        .repartition("doc_id")
        .sortWithinPartitions("doc_id", "root")
    )
    return materialize_and_clean_shuffle(
        map_slices(partitioned_df, contract_partition, "doc_id long, root long")
    )
