"""The low-quality and toxic texts in these tests are synthetic."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hazeloom.llm.logistic import calibrate, sigmoid
from hazeloom.llm.quality_classifier import CoTrainingSettings, co_train
from hazeloom.llm.quality_rules import (
    RuleSettings,
    apply_rules,
    jensen_shannon,
    learn_references,
)
from hazeloom.llm.queries import quality_rules
from hazeloom.llm.tables import DOCUMENTS, LABELS
from hazeloom.sources.inline import create_small_df
from hazeloom.sources.parquet import read_table
from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    RARE_WORDS,
    WORD,
    collect_column_by_doc_id,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_reference_metrics(doc_id, text):
    words = WORD.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_base_metrics_match_reference_on_edge_cases(spark):
    rng = Random(0)
    noise = [
        "".join(rng.choices(["a", "B", "b", "#", "é", " ", " ", "\n", "\r\n"], k=size))
        for size in range(200)
    ]
    boundary_texts = [
        " ".join(RARE_WORDS[:15] * 2 + RARE_WORDS[100:stop]) for stop in (129, 130)
    ]
    documents = make_edge_case_documents(spark).union(
        with_conflicting_columns(make_documents_df(spark, noise + boundary_texts))
    )
    expected = [
        compute_reference_metrics(*row[:2])
        for row in [*EDGE_CASE_ROWS, *enumerate(noise + boundary_texts)]
    ]
    assert Counter(
        collect_sorted_tuples(apply_rules(documents), *BASE_COLUMNS)
    ) == Counter(expected)


def test_only_base_rules_apply_without_reference_distribution(spark):
    results = apply_rules(make_edge_case_documents(spark)).collect()
    assert all(
        row.kept != row.base_failed and row.word_distance is None for row in results
    )
    assert apply_rules(make_edge_case_documents(spark).limit(0)).collect() == []


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon(np.array([[1, 0], [0, 1], [0.5, 0.5]]), np.array([1, 0]))
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_rules_reject_language_outliers_and_keep_short_clean_texts(spark):
    rng = Random(0)
    to_greek = str.maketrans("tofanis", "τοφανισ")
    english_df = make_documents_df(spark, [generate_text(rng, 200) for _ in range(40)])
    greek_df = make_documents_df(
        spark, [generate_text(rng, 200).translate(to_greek) for _ in range(40)]
    )
    references = learn_references(
        english_df.union(greek_df.withColumn("lang", F.lit("el")))
    )
    cases = [
        *[("en", generate_text(rng, 50), True) for _ in range(100)],
        ("en", generate_text(rng, 49), False),
        ("en", generate_text(rng, 300).upper(), False),
        ("en", " ".join(rng.sample(RARE_WORDS, 300)), False),
        ("en", " ".join(str(rng.random()) for _ in range(300)), False),
        ("el", generate_text(rng, 300), False),
        ("el", generate_text(rng, 300).translate(to_greek), True),
        (None, generate_text(rng, 300).translate(to_greek), True),
        ("unheard of", generate_text(rng, 300), True),
    ]
    rows = [(doc_id, *case[:2]) for doc_id, case in enumerate(cases)]
    documents = create_small_df(spark, rows, "doc_id long, lang string, text string")
    assert collect_column_by_doc_id(apply_rules(documents, references), "kept") == [
        kept for *_, kept in cases
    ]


@pytest.mark.parametrize(
    "broadcast_bytes", [10_000_000, -1], ids=["broadcast", "salted"]
)
def test_references_still_apply_beyond_max_languages(spark, broadcast_bytes):
    rng = Random(0)
    to_greek = str.maketrans("tofanis", "τοφανισ")
    to_cyrillic = str.maketrans("tofanis", "тофанис")
    cases = [("en", {})] * 8 + [("el", to_greek)] * 7 + [("ru", to_cyrillic)] * 6
    cases += [(None, to_cyrillic), ("too few", to_greek), (None, {})]
    rows = [
        (doc_id, lang, generate_text(rng, 300).translate(char_map))
        for doc_id, (lang, char_map) in enumerate(cases)
    ]
    rows += [rows[-1], (98, "ru", None), (99, None, None)]
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    documents = create_small_df(session, rows, "doc_id long, lang string, text string")
    results = sorted(
        apply_rules(documents, settings=RuleSettings(max_languages=2)).collect()
    )
    assert [row.kept for row in results] == [text is not None for *_, text in rows]
    assert results == sorted(apply_rules(documents).collect())


def test_rules_agree_with_supplied_labels(spark, medium_data):
    results = quality_rules(spark, medium_data).toPandas()
    rows = pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
    assert sorted(results[list(BASE_COLUMNS)].itertuples(False)) == sorted(
        compute_reference_metrics(r["doc_id"], r["text"]) for r in rows
    )
    labelled = results[~results["base_failed"]].merge(
        pq.read_table(f"{medium_data}/labels.parquet").to_pandas()
    )
    assert labelled.groupby("quality")["kept"].mean().tolist() == pytest.approx(
        [0, 1], abs=0.02
    )


def test_calibration_corrects_overconfident_scores():
    rng = np.random.default_rng(0)
    features = np.column_stack([np.ones(20_000), rng.normal(size=20_000)])
    labels = rng.random(20_000) < sigmoid(features @ [-1, 2])
    assert calibrate(np.array([0.0, 6.0]), features, labels) == pytest.approx(
        [-1, 2], abs=0.1
    )


def test_classifier_is_accurate_on_held_out_labels(spark, medium_data):
    documents, labels = (
        read_table(spark, medium_data, table) for table in (DOCUMENTS, LABELS)
    )
    model = co_train(documents, labels.where("doc_id % 4 > 0"))
    assert min(model.received) > 0
    scored = (
        model.score(documents).join(labels.where("doc_id % 4 = 0"), "doc_id").toPandas()
    )
    accuracy = (
        (scored[["quality_score", "metadata_score"]] > 0.5)
        .eq(scored["quality"] == 1, axis=0)
        .mean()
    )
    assert accuracy["quality_score"] > 0.95
    assert accuracy["metadata_score"] > scored["quality"].mean()
    assert scored.query("quality == 1 and toxic == 0")["kept"].mean() > 0.93


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic documents and labels for the first third of them.

    Every fifth document is low quality (uppercase with exclamation marks), and every seventh contains an insult.
    """
    rng, texts = Random(0), []
    for i in range(1_200):
        insult = rng.choice(["nitwit", "dullard", "clodpole"]) if i % 7 == 0 else ""
        text = f"{generate_text(rng, rng.randrange(20, 150))} {insult} {generate_text(rng, 20)}"
        texts.append(text.upper().replace(" ", "!! ") if i % 5 == 0 else text)
    labels = create_small_df(
        spark, [(i, int(i % 5 > 0), int(i % 7 == 0)) for i in range(400)], LABELS.ddl
    )
    return make_documents_df(spark, texts), labels


def test_classifier_rejects_low_quality_and_toxic_text_regardless_of_partitioning(
    planted,
):
    documents, labels = planted
    settings = CoTrainingSettings(max_labels=350, rounds=2)
    first, second = (
        co_train(df, labels, settings).score(df)
        for df in (documents, documents.repartition(3))
    )
    assert collect_column_by_doc_id(first, "kept") == [
        i % 5 > 0 and i % 7 > 0 for i in range(1_200)
    ]
    assert collect_column_by_doc_id(first, "quality_score") == pytest.approx(
        collect_column_by_doc_id(second, "quality_score"), abs=1e-9
    )


def test_classifier_generalizes_to_unlabelled_insult_variants(spark):
    rng = Random(0)
    insults = [
        f"clodpol{suffix}" if i % 5 == 0 else ""
        for i, suffix in enumerate(rng.sample(RARE_WORDS, 400))
    ]
    documents = make_documents_df(
        spark,
        [
            f"{generate_text(rng, 60)} {insult} {generate_text(rng, 20)}"
            for insult in insults
        ],
    )
    labels = create_small_df(
        spark, [(i, 1, int(i % 5 == 0)) for i in range(200)], LABELS.ddl
    )
    model = co_train(documents, labels, CoTrainingSettings(rounds=1))
    assert collect_column_by_doc_id(model.score(documents), "kept") == [
        not insult for insult in insults
    ]


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(7, 1, None), (7, 1, 0), (4, None, None), (None, 0, 1), (99, 0, 1)],
        [(i, i % 2, 0) for i in range(8)],
    ],
    ids=["none", "one class", "few"],
)
def test_classifier_handles_edge_case_documents_and_labels(spark, labels):
    documents = make_edge_case_documents(spark)
    model = co_train(documents, create_small_df(spark, labels, LABELS.ddl))
    scored = model.score(documents).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert all(0 <= score <= 1 for row in scored for score in row[2:])
    rejected_ids = {row.doc_id for row in scored if not row.kept}
    assert rejected_ids >= {1, 2, 3} if len(labels) == 8 else rejected_ids == {1, 2, 3}
