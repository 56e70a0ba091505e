from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeloom.llm.decontamination import (
    LeakSettings,
    lcs_length,
    drop_leaks,
    find_leaks,
    flag_leaks,
)
from hazeloom.llm.latent_space import (
    LatentSpaceSettings,
    split_passages,
    fit_latent_space,
    tf_idf,
)
from hazeloom.llm.queries import benchmark_leaks
from hazeloom.llm.tables import BENCHMARK
from hazeloom.llm.words import hash_terms
from hazeloom.sources.inline import create_small_df
from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    PLAIN_TEXT,
    RARE_WORDS,
    collect_column_by_doc_id,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)

SEQUENCES = st.lists(st.integers(1, 4), max_size=80)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(SEQUENCES, SEQUENCES)
def test_lcs_length_matches_dynamic_programming_reference(first, second):
    row = [0] * (len(second) + 1)
    for word in first:
        prev_row, row = row, [0]
        for j, other_word in enumerate(second):
            row.append(
                prev_row[j] + 1 if word == other_word else max(prev_row[j + 1], row[-1])
            )
    assert lcs_length(first, second) == row[-1]


def test_randomized_svd_approximates_exact_svd(spark):
    rng = Random(0)
    topics = [
        RARE_WORDS[20 * topic :][:20]
        for topic in range(6)
        for _ in range(5 + 9 * topic)
    ]
    texts = [" ".join(rng.choices(topic, k=48)) for topic in topics]
    config = LatentSpaceSettings(
        columns=512, rank=6, oversampling=10, power_iterations=1
    )
    space = fit_latent_space(make_documents_df(spark, texts), config)
    columns, weights = tf_idf(
        split_passages(hash_terms(pa.array(texts)), 24).values,
        space.idf,
        config.columns,
    )
    matrix = np.zeros((len(columns), config.columns))
    np.add.at(matrix, (np.arange(len(columns))[:, None], columns), weights)
    _, singular_values, singular_vectors = np.linalg.svd(matrix, full_matrices=False)
    assert space.singular_values == pytest.approx(singular_values[:6], rel=0.01)
    assert np.abs(np.diag(singular_vectors[:6] @ space.basis)).min() > 0.99


def perturb_text(rng, text, edit_rate):
    """Randomly delete, replace or insert words at ``edit_rate``, and change case and punctuation."""

    def perturb_word(word):
        new_word = rng.choice(RARE_WORDS)
        return (
            rng.choice(["", new_word, f"{new_word}, {word}"])
            if rng.random() < edit_rate
            else word
        )

    return " ".join(map(perturb_word, text.upper().replace(".", ";").split()))


@pytest.mark.parametrize(
    "block_bytes",
    [LeakSettings.block_bytes, 6_000],
    ids=["one block", "several blocks"],
)
def test_retrieval_has_high_recall_against_brute_force(spark, block_bytes):
    rng = Random(1)
    items = [generate_text(rng, size) for size in [*range(12, 60, 2), 300]]
    injected_leaks = [
        perturb_text(rng, item, edit_rate)
        for edit_rate in (0, 0, 0.15, 0.3)
        for item in items
    ]
    texts = [
        f"{generate_text(rng, rng.randrange(60))} {leak} {generate_text(rng, rng.randrange(60))}"
        for leak in injected_leaks
    ]
    texts += [generate_text(rng, 120) for _ in range(200)] + [
        " ".join(sorted(item.split())) for item in items
    ]
    benchmark_df = create_small_df(spark, enumerate(items), BENCHMARK.ddl)
    leaks_df = find_leaks(
        make_documents_df(spark, texts),
        benchmark_df,
        LeakSettings(block_bytes=block_bytes),
    )
    actual = set(collect_sorted_tuples(leaks_df, "doc_id", "item_id"))

    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(hash_terms(pa.array(texts)))
        for item_id, item in enumerate(hash_terms(pa.array(items)))
        if lcs_length(item.tolist(), text.tolist()) >= max(len(item) / 2, 12)
    }
    assert len(actual & expected) >= 0.97 * len(expected) > 80
    assert {(doc_id, doc_id % len(items)) for doc_id in range(2 * len(items))} <= actual
    assert actual <= {
        (doc_id, doc_id % len(items)) for doc_id in range(len(injected_leaks))
    }


def test_finds_every_occurrence_of_frequently_quoted_item(spark):
    rng = Random(2)
    item = generate_text(rng, 20)
    texts = [
        f"{generate_text(rng, i % 40)} {'' if i % 3 else item} {generate_text(rng, 30)}"
        for i in range(3_000)
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, texts),
        create_small_df(spark, [(1, item)], BENCHMARK.ddl),
    )
    assert collect_sorted_tuples(leaks_df, "doc_id") == [
        (doc_id,) for doc_id in range(0, 3_000, 3)
    ]


def test_low_overlap_is_a_leak_only_when_answer_is_present(spark):
    question = RARE_WORDS[:40]
    excerpt = " ".join(question[:17])
    benchmark_df = create_small_df(
        spark,
        [(1, " ".join(question), "Forty two")],
        "item_id long, text string, answer string",
    )
    documents_df = make_documents_df(
        spark, [f"{excerpt}: forty-two!", f"{excerpt}: forty-three!", "Forty two"]
    )
    assert collect_sorted_tuples(
        find_leaks(documents_df, benchmark_df), "doc_id", "overlap", "answer_found"
    ) == [(0, 17 / 40, True)]


@pytest.mark.parametrize(
    "min_cosine", [LeakSettings.min_cosine, 9.0], ids=["retrieval", "no candidates"]
)
def test_long_excerpt_is_a_leak_regardless_of_item_length(spark, min_cosine):
    items = [
        RARE_WORDS[:59],
        RARE_WORDS[100:400],
        RARE_WORDS[500:600] + RARE_WORDS[300:318] + RARE_WORDS[600:700],
    ]
    excerpts = [
        items[0][:29],
        items[1][:140],
        items[1][200:217],
        *[items[1][200:218]] * 12,
    ]
    texts = [
        " ".join(RARE_WORDS[900 : 900 + i] + words + RARE_WORDS[950:990])
        for i, words in enumerate(excerpts)
    ]
    benchmark_df = create_small_df(
        spark, enumerate(map(" ".join, items)), BENCHMARK.ddl
    )
    leaks_df = find_leaks(
        make_documents_df(spark, texts),
        benchmark_df,
        LeakSettings(min_cosine=min_cosine),
    )
    shared_excerpt_leaks = [
        (doc_id, item_id, 18 / len(items[item_id]))
        for doc_id in range(3, 15)
        for item_id in (1, 2)
    ]
    assert sorted(collect_sorted_tuples(leaks_df, "doc_id", "item_id", "overlap")) == [
        (0, 0, 29 / 59),
        (1, 1, 140 / 300),
        *shared_excerpt_leaks,
    ]


def test_flags_and_drops_leaks_in_edge_case_rows(spark):
    items = [
        (1, PLAIN_TEXT),
        (1, PLAIN_TEXT),
        (None, " ".join(LONG_TEXT.split()[-20:])),
        (3, None),
        (4, "?!"),
    ]
    documents_df = make_edge_case_documents(spark)
    benchmark_df = create_small_df(spark, items, BENCHMARK.ddl)
    leaks_df = find_leaks(documents_df, benchmark_df)
    flagged_df = flag_leaks(documents_df, leaks_df)
    assert collect_sorted_tuples(
        flagged_df.where("contaminated"), "doc_id", "n_items", "item_id"
    ) == [
        (None, 1, 1),
        (4, 1, None),
        (7, 1, 1),
        (7, 1, 1),
    ]
    clean_df = drop_leaks(documents_df, leaks_df)
    assert clean_df.columns == documents_df.columns
    assert collect_sorted_tuples(clean_df, "doc_id") == collect_sorted_tuples(
        flagged_df.where("NOT contaminated"), "doc_id"
    )
    assert find_leaks(documents_df, benchmark_df.limit(0)).collect() == []


def test_flags_sample_documents_that_quote_benchmark_items(spark, medium_data):
    texts = (
        pq.read_table(f"{medium_data}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    items = pq.read_table(f"{medium_data}/benchmark.parquet")["text"].to_pylist()
    expected = [any(item in text for item in items) for text in texts]
    assert (
        collect_column_by_doc_id(benchmark_leaks(spark, medium_data), "contaminated")
        == expected
    )
