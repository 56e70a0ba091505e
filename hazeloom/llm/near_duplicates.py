"""Near-duplicate detection with MinHash LSH, sequential Bayesian pruning and exact verification.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Treat representatives that share a band as candidate pairs. Compare their signatures batch by batch and
   prune a pair as soon as it is very unlikely to meet the threshold. This step shuffles no text.
3. Cluster the remaining pairs into candidate groups. Shuffle only their texts and verify edges on the full sets.
4. Compute the connected components of the verified edges.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeloom.llm.batches import (
    Columns,
    annotate,
    broadcast_if_small,
    column,
    materialize_and_clean_shuffle,
)
from hazeloom.llm.components import connected_components
from hazeloom.llm.minhash import (
    ExactJaccardVerifier,
    MinHashSettings,
    compute_pruning_thresholds,
    build_shingle_sets,
    compute_signatures,
    passes_pruning,
)
from hazeloom.llm.ragged import Ragged
from hazeloom.llm.tiles import PairTest, cluster_groups
from hazeloom.operators.keyed import first_per_key
from hazeloom.operators.skew import salted_join, with_group_aggregates


def find_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return one row per document with ``n_shingles``, ``component_id`` (its component's lowest id) and ``kept``.

    Text is split on ASCII whitespace, with A-Z lowercased. A null text, or one without words, has no shingles
    and matches nothing. Rows are deduplicated by id, keeping the text with the lowest hash. Rows with a null
    id are dropped because the result could not identify them. Empty input returns no rows, and extra columns
    are ignored.
    """
    texts = documents.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text"
    )
    sketches = materialize_and_clean_shuffle(
        first_per_key(_compute_sketches(texts, settings), ["doc_id"], ["text_key"])
    )
    nonempty_docs = sketches.where(F.col("n_shingles") > 0).select("doc_id", "set_key")
    exact_groups = with_group_aggregates(
        nonempty_docs, ["set_key"], ["doc_id"], [F.min("doc_id").alias("original")]
    )
    exact_duplicates = materialize_and_clean_shuffle(
        exact_groups.where(F.col("doc_id") != F.col("original")).select(
            "doc_id", "original"
        )
    )
    representatives = materialize_and_clean_shuffle(
        sketches.where(F.col("n_shingles") > 0)
        .join(exact_duplicates, "doc_id", "left_anti")
        .drop("set_key")
    )

    roots = connected_components(
        _confirm(
            _find_candidate_groups(representatives, settings),
            representatives,
            texts,
            settings,
        )
    )

    # Exact duplicates inherit their representative's component. Many may share one, so salt the join to handle skew.
    representative_roots = roots.toDF("original", "root")
    duplicate_roots = salted_join(
        exact_duplicates, representative_roots, ["original"], ["doc_id"], "left"
    )
    all_roots = roots.union(
        duplicate_roots.select("doc_id", F.coalesce("root", "original"))
    )
    component_id = F.coalesce("root", "doc_id")
    return sketches.join(all_roots, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep one row for the document with the lowest id in each component, preserving all columns."""
    duplicate_ids = materialize_and_clean_shuffle(
        find_near_duplicates(documents, settings).where(~F.col("kept")).select("doc_id")
    )
    rows = documents.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        F.struct(*map(column, documents.columns)).alias("row"),
    )
    sort_keys = {
        "text_key": F.xxhash64("row.text"),
        "others": F.to_json(F.col("row").dropFields("text")),
    }
    deduplicated = first_per_key(
        rows.withColumns(sort_keys), ["doc_id"], list(sort_keys)
    )
    return deduplicated.join(duplicate_ids, "doc_id", "left_anti").select("row.*")


def _compute_sketches(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> Columns:
        sets = build_shingle_sets(batch, settings)
        signatures = compute_signatures(sets, settings.hashes)
        return [
            sets.sizes,
            [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            [row.tobytes() for row in signatures],
        ]

    schema = "n_shingles long, set_key binary, signature binary"
    return annotate(texts, ["text"], sketch_batch, schema, carry=["doc_id", "text_key"])


def _find_candidate_groups(
    representatives: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return ``(group, doc_id)`` rows such that every candidate pair that passes pruning shares a group."""
    thresholds = compute_pruning_thresholds(settings)

    def make_pair_test(payloads: pa.Array, _: np.ndarray) -> PairTest:
        signatures = Ragged.of_binary(payloads).values.reshape(-1, settings.hashes)
        return lambda left, right: passes_pruning(signatures, left, right, thresholds)

    starts = range(1, settings.hashes + 1, settings.band_hashes)
    bands = [
        F.xxhash64(F.lit(start), F.substring("signature", start, settings.band_hashes))
        for start in starts
    ]
    weight = F.lit(1 / settings.block_documents).alias("weight")
    buckets = representatives.select(
        F.explode(F.array(*bands)).alias("group"), "doc_id", weight
    )
    edges = cluster_groups(
        buckets,
        representatives.select("doc_id", F.col("signature").alias("payload")),
        make_pair_test,
    )
    return edges.select(
        F.col("root").alias("group"),
        F.explode(F.array("doc_id", "root")).alias("doc_id"),
    ).distinct()


def _confirm(
    candidate_groups: DataFrame,
    representatives: DataFrame,
    texts: DataFrame,
    settings: MinHashSettings,
) -> DataFrame:
    """Return edges, verified by exact Jaccard similarity, that span the components of each candidate group."""
    thresholds = compute_pruning_thresholds(settings)

    def make_pair_test(payloads: pa.Array, tile_bounds: np.ndarray) -> PairTest:
        sets = build_shingle_sets(payloads, settings)
        signatures = compute_signatures(sets, settings.hashes)
        verifier = ExactJaccardVerifier(sets, tile_bounds)

        def is_near_duplicate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mask = passes_pruning(signatures, left, right, thresholds)
            mask[np.flatnonzero(mask)] = verifier.reaches(
                left[mask], right[mask], settings.threshold_percent
            )
            return mask

        return is_near_duplicate

    weight = F.greatest(
        F.col("n_shingles") / settings.block_shingles,
        F.lit(1 / settings.block_documents),
    )
    members = materialize_and_clean_shuffle(
        candidate_groups.join(
            representatives.select("doc_id", "text_key", weight.alias("weight")),
            "doc_id",
        )
    )
    join_keys = ["doc_id", "text_key"]
    candidate_texts = texts.join(
        broadcast_if_small(members.select(join_keys)), join_keys, "left_semi"
    ).dropDuplicates(join_keys)
    payloads = materialize_and_clean_shuffle(
        candidate_texts.select("doc_id", F.col("text").alias("payload"))
    )
    return cluster_groups(members.drop("text_key"), payloads, make_pair_test)
