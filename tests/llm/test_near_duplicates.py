import itertools
import math
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hazeloom.llm.components import connected_components
from hazeloom.llm.minhash import (
    MinHashSettings,
    compute_pruning_thresholds,
    build_shingle_sets,
    compute_signatures,
    passes_pruning,
)
from hazeloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from hazeloom.llm.queries import near_duplicates
from hazeloom.llm.tiles import cluster_groups
from hazeloom.sources.inline import create_small_df
from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    RARE_WORDS,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)


def brute_force_clusters(texts):
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
    components = list(range(len(texts)))
    for (a, first), (b, second) in itertools.combinations(enumerate(shingle_sets), 2):
        if first and 100 * len(first & second) >= 75 * len(first | second):
            min_id, max_id = sorted((components[a], components[b]))
            components = [
                min_id if component == max_id else component for component in components
            ]
    return [
        (i, len(shingle_sets[i]), component, component == i)
        for i, component in enumerate(components)
    ]


@pytest.fixture(scope="module")
def tangled_texts():
    """Return sliding windows, near-threshold variants, texts sharing a passage, boundary pairs and short texts."""
    rng = Random(0)
    windows = [" ".join(RARE_WORDS[start : start + 60]) for start in range(0, 240, 6)]
    base = generate_text(rng, 120).split()
    passage = generate_text(rng, 70)
    variants = [
        " ".join(rng.choice(RARE_WORDS) if rng.random() < 0.025 else w for w in base)
        for _ in range(90)
    ]
    shared_prefix_texts = [
        f"{passage} {generate_text(rng, rng.randrange(5, 40))}" for _ in range(50)
    ]
    boundary_spans = [(900, 79), (900, 104), (2000, 78), (2000, 104)]
    boundary_texts = [
        " ".join(RARE_WORDS[start : start + size]) for start, size in boundary_spans
    ]
    short_texts = [
        "a b",
        "A\tB ",
        "a b c",
        "é",
        "É",
        "",
        " ",
        None,
        None,
        "a a a a a",
        "a a a a a a a",
        "a a a a",
    ]
    texts = [
        *windows,
        *variants,
        *variants[:9] * 3,
        " ".join(base),
        *shared_prefix_texts,
        *boundary_texts,
        *short_texts,
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "block_documents", [MinHashSettings.block_documents, 8], ids=["whole", "in blocks"]
)
def test_clusters_match_brute_force(spark, tangled_texts, block_documents):
    clusters_df = find_near_duplicates(
        make_documents_df(spark, tangled_texts),
        MinHashSettings(block_documents=block_documents),
    )
    assert collect_sorted_tuples(clusters_df) == brute_force_clusters(tangled_texts)


def test_sample_corpus_clusters_match_brute_force(spark, small_data):
    texts = (
        pq.read_table(f"{small_data}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert collect_sorted_tuples(
        near_duplicates(spark, small_data)
    ) == brute_force_clusters(texts)


def test_pruning_bounds_miss_probability_and_rejects_dissimilar_pairs_early():
    settings = MinHashSettings()
    thresholds = compute_pruning_thresholds(settings)
    miss_bound = sum(
        math.comb(n, m) * 0.751**m * 0.249 ** (n - m)
        for n, min_matches in thresholds.items()
        for m in range(min_matches)
    )
    assert miss_bound < 2 * settings.miss_probability
    assert (
        compute_pruning_thresholds(MinHashSettings(miss_probability=0.01))[40]
        > thresholds[40]
    )

    texts = [
        " ".join(RARE_WORDS[start + shift :][:74])
        for shift in (0, 10, 60)
        for start in range(0, 5_000, 25)
    ]
    signatures = compute_signatures(
        build_shingle_sets(pa.array(texts), settings), settings.hashes
    )
    left_indices = np.arange(200)
    assert (signatures[:200] == signatures[200:400]).mean() == pytest.approx(
        0.75, abs=0.01
    )
    assert passes_pruning(
        signatures, left_indices, left_indices + 200, thresholds
    ).all()
    assert not passes_pruning(
        signatures[:, :40], left_indices, left_indices + 400, {40: thresholds[40]}
    ).any()


def test_large_duplicate_group_uses_linear_comparisons_and_bounded_tiles(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    def make_pair_predicate(_, tile_bounds):
        if np.diff(tile_bounds).max() > 200:
            raise MemoryError("the tile is too large")
        return lambda left, right: comparison_count.add(len(left)) or np.ones(
            len(left), bool
        )

    members_df = spark.range(20_000).selectExpr(
        "7L AS group", "id AS doc_id", "0.01D AS weight"
    )
    edges_df = cluster_groups(
        members_df,
        members_df.selectExpr("doc_id", "'' AS payload"),
        make_pair_predicate,
    )
    assert collect_sorted_tuples(edges_df.groupBy("root").count()) == [(0, 19_999)]
    assert comparison_count.value < 21_000


def test_connected_components_handles_long_paths_with_shuffled_ids(spark):
    ids = Random(0).sample(range(600), 600)
    paths = [ids[:500], ids[500:]]
    edges = [
        (max(pair), min(pair)) for path in paths for pair in itertools.pairwise(path)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    components_df = connected_components(
        create_small_df(session, edges, "doc_id long, root long")
    )
    assert collect_sorted_tuples(components_df) == sorted(
        (node, min(path)) for path in paths for node in path if node != min(path)
    )


def test_deduplicates_edge_case_rows_to_one_row_per_id(spark):
    deduplicated_df = drop_near_duplicates(make_edge_case_documents(spark))
    assert deduplicated_df.columns == make_edge_case_documents(spark).columns
    rows = deduplicated_df.collect()
    assert sorted(row.doc_id for row in rows) == [-(2**62), 1, 2, 3, 4, 5, 6, 7]
    assert {row[5:] for row in rows} == {("other",) * len(CONFLICTING_COLUMNS)}
    assert (
        find_near_duplicates(make_edge_case_documents(spark).limit(0)).collect() == []
    )
