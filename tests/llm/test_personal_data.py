"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import itertools
import re
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeloom.llm import queries
from hazeloom.llm.lstm_crf import (
    Weights,
    viterbi_decode,
    candidate_tag_mask,
    compute_emissions,
    leads,
    loss_and_gradients,
)
from hazeloom.llm.personal_data import (
    find_personal_data,
    tagger_for_corpus,
    train_tagger_from_labels,
)
from hazeloom.llm.pii_examples import generate_synthetic_examples
from hazeloom.llm.pii_patterns import BASE_KINDS, KINDS, base_spans
from hazeloom.llm.ragged import Ragged
from hazeloom.llm.span_tagger import TaggerSettings
from hazeloom.llm.spans import SPANS
from hazeloom.llm.tables import DOCUMENTS
from hazeloom.sources.inline import create_small_df
from hazeloom.sources.parquet import read_table
from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_column_by_doc_id,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)

TEXT_FRAGMENTS = [
    *"a_@.+- (é1",
    "@b.c",
    "0255.",
    "256",
    "1.2.",
    "+1555",
    "4111111111111111",
]


def find_reference_pii_spans(text):
    def extract_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def passes_luhn(digits):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, medium_data):
    return tagger_for_corpus(read_table(spark, medium_data, DOCUMENTS))


@settings(max_examples=1_000, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14))
def test_base_spans_match_reference_regexes(fragments):
    assert [
        span[:3] for span in base_spans("".join(fragments))
    ] == find_reference_pii_spans("".join(fragments))


@pytest.mark.parametrize("length", [1, 2, 5, 8])
def test_emissions_and_margins_match_reference_lstm(length):
    rng = np.random.default_rng(length)
    weights = Weights(
        *(
            rng.normal(size=shape)
            for shape in [(2, 4), (2, 6, 5), (2, 3, 2), (3, 1), (3, 3)]
        )
    )
    symbols = rng.integers(0, 4, (length, 3))
    expected = np.tile(weights.bias, (length, 1, 3))
    for window, direction in itertools.product(range(3), range(2)):
        hidden = cell = np.zeros(2)
        for t in sorted(range(length), reverse=bool(direction)):
            preactivations = (
                weights.gates[direction]
                @ [*weights.embedding[:, symbols[t, window]], *hidden, 1]
            ).reshape(3, 2)
            forget_gate, output_gate = 1 / (1 + np.exp(-2 * preactivations[:2]))
            cell = forget_gate * cell + (1 - forget_gate) * np.tanh(preactivations[2])
            hidden = output_gate * np.tanh(cell)
            expected[t, :, window] += weights.emission[direction] @ hidden
    assert compute_emissions(weights, symbols) == pytest.approx(expected)
    assert leads(weights, symbols) == pytest.approx(
        expected[:, 1:].max(axis=1) - expected[:, 0]
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = Weights(
        *(
            rng.normal(size=shape) / 2
            for shape in [(2, 4), (2, 6, 5), (2, 3, 2), (3, 1), (3, 3)]
        )
    )
    symbols = rng.integers(0, 4, (6, 3))
    tags = rng.integers(0, 3, (6, 3))
    for param, gradient in zip(weights, loss_and_gradients(weights, symbols, tags)[1]):
        for index in np.ndindex(param.shape):
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                param[index] += step
                losses.append(loss_and_gradients(weights, symbols, tags)[0])
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-4
            )


@pytest.mark.parametrize("seed", range(40))
def test_viterbi_decode_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    transitions = rng.normal(size=(3, 3))
    emissions = [rng.normal(size=(size, 3)) * 2 + [2, 0, 0] for size in (3, 6, 1)]
    transitions[0, 0] += seed % 3

    def find_best_path(scores):
        def score_path(tags):
            return (
                scores[range(len(tags)), tags].sum()
                + transitions[[0, *tags], [*tags, 0]].sum()
            )

        return max(itertools.product(range(3), repeat=len(scores)), key=score_path)

    assert viterbi_decode(Ragged.of_rows(emissions), transitions).tolist() == [
        tag for scores in emissions for tag in find_best_path(scores)
    ]
    for scores in emissions:
        assert candidate_tag_mask(
            scores[:, 1:].max(axis=1) - scores[:, 0], transitions
        )[np.array(find_best_path(scores)) > 0].all()


def test_tagger_has_high_recall_and_precision_on_held_out_examples(spark, tagger):
    rng = Random(3)
    examples = generate_synthetic_examples(
        [generate_text(rng, 25) for _ in range(200)], 1_500, seed=99
    )
    predictions = collect_column_by_doc_id(
        find_personal_data(
            make_documents_df(spark, [text for text, _ in examples]), tagger
        ),
        "spans",
    )
    actual = {
        (doc_id, *span[:3]): span.base
        for doc_id, spans in enumerate(predictions)
        for span in spans
    }
    expected = {
        (doc_id, *span[:3])
        for doc_id, (_, spans) in enumerate(examples)
        for span in spans
    }
    for kind in KINDS:
        assert (
            np.mean([span in actual for span in expected if span[1] == kind]) > 0.9
        ), kind
    assert (
        np.mean([span in expected for span, is_base in actual.items() if not is_base])
        > 0.95
    )


def test_spans_are_not_split_at_window_boundaries(tagger):
    texts = [
        f"{'na ' * 300} call (555) 123-4567 now"[shift:]
        for shift in range(tagger.core + 10)
    ]
    for tagger_variant in (tagger, replace(tagger, core=5)):
        for text, spans in zip(texts, tagger_variant.tag(pa.array(texts)), strict=True):
            assert [(span.kind, text[span.start : span.end]) for span in spans] == [
                ("phone", "(555) 123-4567")
            ]


def test_tagger_separates_adjacent_numbers_merged_by_regexes(spark, tagger):
    texts = [
        "Né à +1 (569) 555-6633 4111111111111111 and kim@mail.example.com too",
        f"{LONG_TEXT} or 078-05-1120",
    ]
    redacted = collect_column_by_doc_id(
        find_personal_data(make_documents_df(spark, texts), tagger, redact=True), "text"
    )
    assert redacted == [
        "Né à [PHONE] [CARD] and [EMAIL] too",
        f"{LONG_TEXT} or [NATIONAL_ID]",
    ]


def test_edge_case_rows_without_pii_are_unchanged(spark, tagger):
    rows = find_personal_data(
        make_edge_case_documents(spark), tagger, redact=True
    ).collect()
    assert Counter((row.doc_id, row.text, *row.spans) for row in rows) == Counter(
        row[:2] for row in EDGE_CASE_ROWS
    )
    assert (
        find_personal_data(make_edge_case_documents(spark).limit(0), tagger).collect()
        == []
    )


def test_learns_custom_entity_type_from_labelled_spans(spark):
    rng, rows = Random(0), []
    for _ in range(300):
        prefix = generate_text(rng, rng.randrange(30)) + " "
        span = {
            "kind": "badge",
            "start": len(prefix),
            "end": len(prefix) + 6,
            "base": False,
        }
        rows.append(
            (f"{prefix}#{rng.randrange(10**5):05} {generate_text(rng, 9)}", [span])
        )
    labelled_df = create_small_df(spark, [*rows, (None, None)], f"text string, {SPANS}")
    custom_tagger = train_tagger_from_labels(
        labelled_df, settings=TaggerSettings(steps=60)
    )
    assert collect_column_by_doc_id(
        find_personal_data(
            make_documents_df(spark, ["Ask #40417 of it"]), custom_tagger, redact=True
        ),
        "text",
    ) == ["Ask [BADGE] of it"]


def test_sample_corpus_report_matches_reference_without_false_positives(
    spark, medium_data, tagger, monkeypatch
):
    monkeypatch.setattr(queries, "tagger_for_corpus", lambda documents: tagger)
    texts = (
        pq.read_table(f"{medium_data}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    for text, (_, *counts, digest, spans) in zip(
        texts,
        collect_sorted_tuples(queries.personal_data(spark, medium_data)),
        strict=True,
    ):
        reference_spans = [
            ":".join(map(str, span)) for span in find_reference_pii_spans(text)
        ]
        assert counts == [
            sum(span.startswith(kind) for span in reference_spans)
            for kind in BASE_KINDS
        ]
        assert digest == hashlib.sha256(",".join(reference_spans).encode()).hexdigest()
        assert set(reference_spans) <= set(spans.split(","))
        assert not spans or re.search("[0-9]", text)
