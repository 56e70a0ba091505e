"""The email address and low-quality text in this corpus are synthetic."""

from functools import partial
from random import Random

import numpy as np
import pytest

import corpus_pipeline
from hazeloom.llm.personal_data import tagger_for_corpus
from hazeloom.llm.span_tagger import TaggerSettings
from hazeloom.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from hazeloom.sources.inline import create_small_df
from hazeloom.sources.parquet import table_path
from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import make_documents_df, make_edge_case_documents, generate_text


@pytest.fixture(autouse=True)
def brief_training(monkeypatch):
    """Shorten tagger training; its accuracy is tested separately."""
    train_fast_tagger = partial(
        tagger_for_corpus, max_examples=500, settings=TaggerSettings(steps=40)
    )
    monkeypatch.setattr(corpus_pipeline, "tagger_for_corpus", train_fast_tagger)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a test corpus and return its directory and texts.

    Every fifth document is low quality, 2 and 3 are exact and near duplicates of 1,
    4 contains a benchmark item, and 6 contains an email address.
    """
    rng = Random(0)
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    benchmark_item = generate_text(rng, 30)
    texts = [generate_text(rng, rng.randrange(80, 200)) for _ in range(200)]
    texts[::5] = [text.replace(" ", "$$$ ") for text in texts[::5]]
    texts[2:5] = texts[1], f"{texts[1]} And more.", f"{texts[4]} {benchmark_item}"
    texts[6] += " Write to kim@mail.example.com today."
    make_documents_df(spark, texts).write.parquet(table_path(data_dir, DOCUMENTS))
    for table, rows in (
        (LABELS, [(i, int(i % 5 > 0), 0) for i in range(100, 200)]),
        (BENCHMARK, [(1, benchmark_item)]),
    ):
        create_small_df(spark, rows, table.ddl).write.parquet(
            table_path(data_dir, table)
        )
    return data_dir, texts


def test_pipeline_applies_every_stage(spark, corpus, encode, tmp_path):
    data_dir, texts = corpus
    result_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    clean_ids = {i for i in range(200) if i % 5}
    ids_by_stage = [
        clean_ids,
        clean_ids - {2, 3},
        clean_ids - {2, 3, 4},
        clean_ids - {2, 3, 4},
    ]
    for (name, _), ids in zip(corpus_pipeline.STAGES, ids_by_stage):
        stage_df = spark.read.parquet(str(tmp_path / name))
        assert stage_df.dtypes == make_documents_df(spark, []).dtypes
        assert collect_sorted_tuples(
            stage_df.where("n_chars = length(text)"), "doc_id"
        ) == [(i,) for i in sorted(ids)]
    expected = {
        i: [*encode(texts[i].replace("kim@mail.example.com", "[EMAIL]")), 0]
        for i in sorted(ids_by_stage[-1])
    }
    assert collect_sorted_tuples(result_df, "doc_id", "ids") == [
        (i, np.array(ids, "<u4").tobytes()) for i, ids in expected.items()
    ]


@pytest.mark.parametrize(
    ("stage", "lost_ids"),
    list(
        zip(
            dict(corpus_pipeline.STAGES).values(),
            [{1, 2, 3}, {None}, set(), set(), set()],
        )
    ),
    ids=dict(corpus_pipeline.STAGES),
)
def test_stage_handles_edge_cases_and_empty_input(spark, corpus, stage, lost_ids):
    documents = make_edge_case_documents(spark).where(
        "doc_id IS NULL OR doc_id IN (1, 2, 3, 4, 7)"
    )
    result_df = stage(spark, documents, corpus[0])
    assert {row.doc_id for row in result_df.collect()} == {
        None,
        1,
        2,
        3,
        4,
        7,
    } - lost_ids
    empty_df = stage(spark, documents.limit(0), corpus[0])
    assert (empty_df.dtypes, empty_df.collect()) == (result_df.dtypes, [])
