from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hazeloom.llm.batches import annotate, bounded_sample, align_slices_to_groups
from hazeloom.llm.tokens import WordEncoder, tokenizer_file
from hazeloom.llm.words import character_counts, distinct, hash_ngrams, words
from hazeloom.operators.sampling import draw
from tests.llm.corpus import CONFLICTING_COLUMNS, WORD, make_edge_case_documents

TEXT_FRAGMENTS = [
    *" \n\t\r.,'aAs1é  \x00\x85日",
    "  ",
    "\n\n",
    "abcdefgh",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    max_size=6,
)
thorough_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


@thorough_settings
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    text_array = pa.array(["skipped", *texts], pa.string())[1:]
    expected = [WORD.findall(text or "") for text in texts]
    hashed = words(text_array)
    assert hashed.sizes.tolist() == list(map(len, expected))
    all_words = [word for doc_words in expected for word in doc_words]
    assert (
        len(set(all_words))
        == len(set(hashed.values))
        == len(set(zip(all_words, hashed.values)))
    )
    trigrams = [
        set(zip(doc_words, doc_words[1:], doc_words[2:])) or set(doc_words[:1])
        for doc_words in expected
    ]
    assert distinct(hash_ngrams(hashed, 3, pad=True)).sizes.tolist() == list(
        map(len, trigrams)
    )
    assert character_counts(text_array).sum(axis=1).tolist() == [
        len(text or "") for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_caching_preserves_token_ids(name):
    tokenizer_json = Path(tokenizer_file(name)).read_text(encoding="utf-8")
    encoder = WordEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @thorough_settings
    @given(TEXTS)
    def assert_token_ids_match(texts):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))
        ] == expected

    assert_token_ids_match()


@thorough_settings
@given(st.lists(st.integers(0, 5), max_size=30).map(sorted), st.integers(1, 7))
def test_groups_are_not_split_across_batches(keys, batch_size):
    slices = [
        pa.record_batch({"key": keys[start : start + batch_size]})
        for start in range(0, len(keys), batch_size)
    ]
    batches = [
        batch["key"].to_pylist() for batch in align_slices_to_groups(slices, ["key"])
    ]
    assert [key for batch in batches for key in batch] == keys
    assert all(batches) and sum(len(set(batch)) for batch in batches) == len(set(keys))


def test_bounded_sample_selects_rows_with_lowest_random_draws(spark):
    df = spark.range(50_000)
    assert (
        bounded_sample(df, "id", 300).collect()
        == df.orderBy(draw("id", "sample")).limit(300).collect()
    )
    assert bounded_sample(df.limit(7), "id", 300).count() == 7


def test_annotate_passes_columns_through_and_overwrites_on_name_conflict(spark):
    df = annotate(
        make_edge_case_documents(spark),
        ["text"],
        lambda texts: [words(texts).sizes],
        "spans long",
        CONFLICTING_COLUMNS,
    )
    assert df.columns == [
        *(name for name in CONFLICTING_COLUMNS if name != "SPANS"),
        "spans",
    ]
    assert {row[:-1] for row in df.collect()} == {
        ("other",) * (len(CONFLICTING_COLUMNS) - 1)
    }
