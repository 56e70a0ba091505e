"""Clustering within arbitrarily large groups using a pairwise test, without materializing the pairs.

Each group is split into blocks of bounded weight, and its leader (the member with the smallest id) is replicated
to every block. Each block is clustered within a task. Members of the leader's cluster are connected across all
blocks and need no further comparison with each other, so a huge group of near-duplicates takes linear work. Only
members not matched to the leader are then compared with all other members, one tile (pair of blocks) at a time.
Every pair that could merge two clusters is tested.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeloom.llm.batches import (
    Columns,
    group_start_mask,
    map_slices,
    align_slices_to_groups,
    materialize_and_clean_shuffle,
)
from hazeloom.llm.components import union_pairs
from hazeloom.operators.skew import with_group_aggregates

# Takes two arrays of row indices and returns a mask of the pairs that are linked.
PairTest = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Builds the pair test for a batch from its payloads and the row offsets of its tile boundaries.
TestMaker = Callable[[pa.Array, np.ndarray], PairTest]

_TILE_KEYS = ["group", "first_block", "second_block"]
_CLUSTERED_SCHEMA = (
    "group long, doc_id long, weight double, leader long, blocks long, root long"
)


def cluster_groups(
    members: DataFrame, payloads: DataFrame, make_test: TestMaker
) -> DataFrame:
    """Return ``(doc_id, root)`` edges from each member to the smallest id of a cluster it was assigned to.

    ``members`` has the columns ``group``, ``doc_id`` and ``weight`` (the member's share of one task's capacity).
    ``payloads`` has one row per ``doc_id`` with the ``payload`` that the test needs. Two members that pass the
    test always share a root, or one is the root of the other.
    """
    aggs = [
        F.min("doc_id").alias("leader"),
        _block_count(F.col("weight")).alias("blocks"),
        F.count("*").alias("n"),
    ]
    with_stats = with_group_aggregates(
        members, ["group"], ["doc_id"], aggs, having=F.col("n") > 1
    )
    leader_blocks = F.when(
        F.col("doc_id") == F.col("leader"), _index_range(F.col("blocks"))
    )
    diagonal_tiles = with_stats.withColumn(
        "block", F.explode(leader_blocks.otherwise(F.array(_assign_block("blocks"))))
    ).withColumns({"partner": F.col("block"), "origin": F.col("doc_id")})
    clustered = _cluster_tiles(diagonal_tiles, payloads, make_test)

    multi_block = clustered.where(F.col("blocks") > 1)
    is_unmatched = F.col("root") != F.col("leader")
    if multi_block.where(is_unmatched).count():
        aggs = [
            _block_count(F.when(is_unmatched, F.col("weight"))).alias("loose_blocks"),
            _block_count(F.when(~is_unmatched, F.col("weight"))).alias("led_blocks"),
        ]
        with_stats = with_group_aggregates(
            multi_block, ["group"], ["doc_id"], aggs, having=F.col("loose_blocks") > 0
        )
        matched_block = F.col("loose_blocks") + _assign_block("led_blocks")
        block = F.when(is_unmatched, _assign_block("loose_blocks")).otherwise(
            matched_block
        )
        partner_blocks = _index_range(
            F.col("loose_blocks")
            + F.when(is_unmatched, F.col("led_blocks")).otherwise(0)
        )
        pairwise_tiles = with_stats.withColumn(
            "partner", F.explode(partner_blocks)
        ).withColumns(
            {
                "block": block,
                "origin": F.when(is_unmatched, F.col("doc_id")).otherwise(
                    F.col("leader")
                ),
                "blocks": F.lit(1),
            }
        )
        clustered = clustered.union(_cluster_tiles(pairwise_tiles, payloads, make_test))
    return clustered.where(F.col("root") != F.col("doc_id")).select("doc_id", "root")


def _block_count(weight: Column) -> Column:
    return F.least(F.ceil(F.sum(weight)), F.count(weight))


def _assign_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("group", "doc_id"), F.col(block_count_col))


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), count - 1)


def _cluster_tiles(
    members: DataFrame, payloads: DataFrame, make_test: TestMaker
) -> DataFrame:
    """Cluster each ``(block, partner)`` tile. Members with the same ``origin`` start in the same cluster.

    Returns the members whose root changed, plus all members of groups with ``blocks > 1``.
    """
    passthrough_cols = ["group", "doc_id", "weight", "leader", "blocks"]

    def cluster_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for tiles in align_slices_to_groups(slices, _TILE_KEYS):
            origins = tiles["origin"].to_numpy()
            roots = origins[_find_roots(tiles, make_test)]
            output_rows = np.flatnonzero(
                (roots != origins) | (tiles["blocks"].to_numpy() > 1)
            )
            yield [
                *tiles.select(passthrough_cols).take(output_rows).columns,
                roots[output_rows],
            ]

    assignments = members.select(
        *passthrough_cols,
        "origin",
        "block",
        F.least("block", "partner").alias("first_block"),
        F.greatest("block", "partner").alias("second_block"),
    )
    with_payloads = (
        materialize_and_clean_shuffle(assignments)
        .join(payloads, "doc_id")
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "origin")
    )
    return materialize_and_clean_shuffle(
        map_slices(with_payloads, cluster_partition, _CLUSTERED_SCHEMA)
    )


def _find_roots(tiles: pa.RecordBatch, make_test: TestMaker) -> np.ndarray:
    """Return the index of the first row in each row's cluster.

    Rows are compared at increasing distances (1, 2, ...), vectorized across all tiles.
    """
    bounds = np.append(np.flatnonzero(group_start_mask(tiles, _TILE_KEYS)), len(tiles))
    starts, ends = (
        np.repeat(offsets, np.diff(bounds)) for offsets in (bounds[:-1], bounds[1:])
    )
    blocks = tiles["block"].to_numpy()
    is_diagonal = tiles["first_block"].to_numpy() == tiles["second_block"].to_numpy()
    is_linked = make_test(tiles["payload"], bounds)
    rows = np.arange(len(tiles))
    roots = np.maximum.accumulate(
        rows * group_start_mask(tiles, [*_TILE_KEYS, "origin"])
    )
    distance = 1
    while len(rows := rows[rows + distance < ends[rows]]):
        right = rows + distance
        left = rows[
            (roots[rows] != roots[right])
            & (is_diagonal[rows] | (blocks[rows] != blocks[right]))
        ]
        if len(left) and len(left := left[is_linked(left, left + distance)]):
            union_pairs(roots, left, left + distance)
            has_multiple_clusters = np.zeros(len(tiles), bool)
            has_multiple_clusters[starts[roots != starts]] = True
            rows = rows[has_multiple_clusters[starts[rows]]]
        distance += 1
    return roots
