import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from hazeloom.llm.queries import token_shards
from hazeloom.llm.token_store import TokenStore, write_token_store
from hazeloom.llm.wavelet import WaveletMatrix
from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)


@pytest.mark.parametrize("length", [1, 63, 512, 513, 70_000])
@pytest.mark.parametrize("alphabet", [1, 3, 256, 100_000])
def test_wavelet_access_rank_and_select_match_numpy(length, alphabet):
    symbols = np.random.default_rng(length).zipf(1.2, length) % alphabet
    original = WaveletMatrix.build(symbols)
    matrix = WaveletMatrix.from_bytes(
        length, original.planes.tobytes(), original.ranks.tobytes()
    )
    np.testing.assert_array_equal(matrix.decode(), symbols)
    sample_indices = np.arange(length)[:: 1 + length // 2_000]
    np.testing.assert_array_equal(
        matrix.access(sample_indices), symbols[sample_indices]
    )
    for symbol in {int(symbols[0]), int(symbols.max()), 1}:
        positions = np.flatnonzero(symbols == symbol)
        np.testing.assert_array_equal(
            matrix.rank(symbol, sample_indices + 1),
            np.searchsorted(positions, sample_indices + 1),
        )
        np.testing.assert_array_equal(
            matrix.select(symbol, np.arange(len(positions))[-500:]), positions[-500:]
        )


def test_sharded_store_lookups_match_flat_array(
    spark, tokenizer_path, encode, tmp_path
):
    session, rng = spark.newSession(), Random(0)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    texts = [generate_text(rng, rng.randrange(200)) for _ in range(150)]
    write_token_store(
        make_documents_df(session, texts).repartition(5),
        str(tmp_path),
        tokenizer_path,
        shard_tokens=2_000,
    )
    store = TokenStore(spark, str(tmp_path))
    encoded = [[*encode(text), 2] for text in texts]
    corpus = [
        (doc_id, offset, token)
        for doc_id, ids in enumerate(encoded)
        for offset, token in enumerate(ids)
    ]
    shards = [
        pq.read_metadata(path) for path in (tmp_path / "shards").glob("*.parquet")
    ]
    assert len(shards) > 12
    assert {
        (shard.num_rows, shard.row_group(0).column(0).compression) for shard in shards
    } == {(1, "ZSTD")}

    starts = [pos for pos, (_, offset, _) in enumerate(corpus) if offset == 0]
    expected = [
        (doc_id, starts[doc_id], len(ids), np.array(ids, "<u4").tobytes())
        for doc_id, ids in enumerate(encoded)
    ]
    assert collect_sorted_tuples(store.documents()) == expected
    positions = [0, 1_999, 20_000, len(corpus) - 1]
    assert collect_sorted_tuples(store.tokens_at([-1, *positions, len(corpus)])) == [
        (pos, corpus[pos][2]) for pos in positions
    ]
    (query_token,) = encode(" the")
    matches = [
        (pos, doc_id, offset)
        for pos, (doc_id, offset, token) in enumerate(corpus)
        if token == query_token
    ]
    assert collect_sorted_tuples(store.occurrences(query_token)) == matches
    assert collect_sorted_tuples(store.counts([2, query_token, 99_999])) == [
        (2, len(texts)),
        (query_token, len(matches)),
        (99_999, 0),
    ]


def test_edge_case_documents_are_stored_in_doc_id_order(
    spark, tokenizer_path, encode, tmp_path
):
    stored_df = write_token_store(
        make_edge_case_documents(spark), str(tmp_path / "odd"), tokenizer_path
    ).documents()
    rows = stored_df.orderBy("start").collect()
    assert [row.doc_id for row in rows] == [
        None,
        -(2**62),
        -(2**62),
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        7,
    ]
    expected = [
        (row[0], np.array([*encode(row[1]), 2], "<u4").tobytes())
        for row in EDGE_CASE_ROWS
    ]
    assert Counter((row.doc_id, bytes(row.ids)) for row in rows) == Counter(expected)
    empty_store = write_token_store(
        make_edge_case_documents(spark).limit(0),
        str(tmp_path / "empty"),
        tokenizer_path,
    )
    assert (
        empty_store.documents().collect() == empty_store.occurrences(2).collect() == []
    )


def test_supplied_corpus_round_trips(spark, small_data, encode):
    expected, start = [], 0
    for row in (
        pq.read_table(f"{small_data}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array([*encode(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert collect_sorted_tuples(token_shards(spark, small_data)) == expected
