import itertools
import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazeloom.llm.packing import assemble_sequences, best_two_fit, pack_documents
from hazeloom.llm.queries import pack_sequences
from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)


def assert_contiguous(chunks_pdf, capacity):
    for _, sequence in chunks_pdf.sort_values("offset").groupby("sequence_id"):
        assert (sequence["length"].cumsum() - sequence["length"]).tolist() == sequence[
            "offset"
        ].tolist()
        assert sequence["length"].sum() <= capacity


def chunk_token_ids(token_ids, capacity):
    bounds = itertools.pairwise([0, *sorted(range(len(token_ids), 0, -capacity))])
    return [
        (i, start, np.array(token_ids[start:stop], "<u4").tobytes())
        for i, (start, stop) in enumerate(bounds)
    ]


def test_best_two_fit_swaps_smallest_item_for_pair_to_save_a_bin():
    lengths = [5, 4, 3, 3, 3, 2]
    assert [
        [lengths[item] for item in items] for items in best_two_fit(lengths, 10)
    ] == [[5, 3, 2], [4, 3, 3]]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 30), max_size=25))
def test_bin_fill_matches_brute_force_pair_search(lengths):
    remaining = sorted(lengths, reverse=True)
    for items in best_two_fit(lengths, 30):
        greedy, unpacked = [], []
        for length in remaining:
            (greedy if sum(greedy) + length <= 30 else unpacked).append(length)
        swap_fills = [
            sum(greedy[:-1]) + sum(pair)
            for pair in itertools.combinations(unpacked, 2)
            if len(greedy) > 1
        ]
        assert sum(lengths[item] for item in items) == max(
            fill for fill in [sum(greedy), *swap_fills] if fill <= 30
        )
        for item in items:
            remaining.remove(lengths[item])
    assert not remaining


def test_packs_edge_case_rows_without_losing_tokens(spark, tokenizer_path, encode):
    chunks_pdf = pack_documents(
        make_edge_case_documents(spark), tokenizer_path, capacity=512
    ).toPandas()
    expected = [
        (row[0], *chunk)
        for row in EDGE_CASE_ROWS
        for chunk in chunk_token_ids([*encode(row[1]), 0], 512)
    ]
    doc_ids = [
        None if math.isnan(doc_id) else int(doc_id) for doc_id in chunks_pdf["doc_id"]
    ]
    assert Counter(
        zip(
            doc_ids,
            chunks_pdf["piece"],
            chunks_pdf["start"],
            map(bytes, chunks_pdf["ids"]),
        )
    ) == Counter(expected)
    assert_contiguous(chunks_pdf, 512)
    assert (
        pack_documents(
            make_edge_case_documents(spark).limit(0), tokenizer_path
        ).collect()
        == []
    )


def test_document_at_exact_capacity_is_not_split(spark, tokenizer_path):
    chunks_df = pack_documents(
        make_documents_df(spark, [" a" * 7, " a" * 8, " a" * 15]),
        tokenizer_path,
        capacity=8,
    )
    assert collect_sorted_tuples(chunks_df, "doc_id", "start", "length") == [
        (0, 0, 8),
        (1, 0, 1),
        (1, 1, 8),
        (2, 0, 8),
        (2, 8, 8),
    ]


def test_packing_is_independent_of_partitioning_with_many_duplicate_rows(
    spark, tokenizer_path
):
    rng = Random(0)
    texts = [generate_text(rng, rng.randrange(1, 60)) for _ in range(400)] + [
        "Once more."
    ] * 600
    documents_df = make_documents_df(spark, texts).withColumn(
        "doc_id", F.least("doc_id", F.lit(400))
    )
    input_dfs = (documents_df, documents_df.repartition(3))
    first_df, second_df = (
        pack_documents(df, tokenizer_path, 128, pool_bytes=30_000) for df in input_dfs
    )
    assert collect_sorted_tuples(first_df) == collect_sorted_tuples(second_df)
    chunks_pdf = first_df.toPandas().sort_values("offset")
    assert_contiguous(chunks_pdf, 128)
    expected = [
        (sequence_id, b"".join(sequence["ids"]))
        for sequence_id, sequence in chunks_pdf.groupby("sequence_id")
    ]
    assert (
        collect_sorted_tuples(assemble_sequences(first_df), "sequence_id", "ids")
        == expected
    )


def test_packs_sample_corpus_near_optimally(spark, medium_data, encode):
    chunks_pdf = pack_sequences(spark, medium_data).toPandas()
    expected = {
        (row["doc_id"], chunk_index, start, zlib.crc32(token_bytes))
        for row in pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
        for chunk_index, start, token_bytes in chunk_token_ids(
            [*encode(row["text"]), 0], 2048
        )
    }
    assert sorted(
        chunks_pdf[["doc_id", "piece", "start", "ids_crc32"]].itertuples(False)
    ) == sorted(expected)
    assert_contiguous(chunks_pdf, 2048)
    assert chunks_pdf["sequence_id"].nunique() <= 1.005 * math.ceil(
        chunks_pdf["length"].sum() / 2048
    )
