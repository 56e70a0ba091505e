"""Detect and redact personal data (PII) with regex patterns supplemented by a character-level BiLSTM-CRF."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeloom.llm.batches import bounded_sample
from hazeloom.llm.pii_examples import generate_synthetic_examples
from hazeloom.llm.pii_patterns import (
    BASE_KINDS,
    KINDS,
    PREFILTER_PATTERN,
    base_spans,
    is_plausible,
)
from hazeloom.llm.span_tagger import SpanTagger, TaggerSettings, train_tagger
from hazeloom.llm.spans import Span, scan, search_with_prefilter

# Size of the context window around a value in a training example.
EXAMPLE_CHARS = 120
_SEPARATORS = string.whitespace + ".,;:!?\"'"


def train_tagger_from_labels(
    labelled_docs: DataFrame,
    max_examples: int = 8_000,
    settings: TaggerSettings = TaggerSettings(),
) -> SpanTagger:
    """Train a tagger on rows of ``text`` and ``spans(kind, start, end)``.

    Samples at most ``max_examples`` spans and uses the context window around each as a training example.
    """
    offset = F.greatest(F.col("span.start") - EXAMPLE_CHARS // 2, F.lit(0))
    stop = F.col("span.start") + EXAMPLE_CHARS
    context_windows = labelled_docs.select(
        "text", "spans", F.explode("spans").alias("span")
    ).select(
        F.substring("text", offset + 1, stop - offset).alias("text"),
        offset.alias("first"),
        F.filter("spans", lambda span: (span.end > offset) & (span.start < stop)).alias(
            "spans"
        ),
    )
    examples = [
        (
            text,
            [
                Span(s.kind, max(s.start - offset, 0), min(s.end - offset, len(text)))
                for s in spans
            ],
        )
        for text, offset, spans in bounded_sample(
            context_windows.dropna(), "text", max_examples
        ).collect()
    ]
    return train_tagger(
        examples,
        sorted({span.kind for _, spans in examples for span in spans}),
        settings,
    )


def tagger_for_corpus(
    documents: DataFrame,
    max_examples: int = 8_000,
    settings: TaggerSettings = TaggerSettings(),
) -> SpanTagger:
    """Train a tagger on an unlabelled corpus by injecting synthetic labelled values into ``max_examples`` snippets."""
    text_hash = F.xxhash64("text")
    start = F.pmod(
        text_hash, F.greatest(F.length("text") - EXAMPLE_CHARS // 2, F.lit(1))
    )
    snippets = documents.select(
        text_hash.alias("draw"),
        F.substring("text", start + 1, EXAMPLE_CHARS).alias("snippet"),
    )
    sample = bounded_sample(
        snippets, "draw", max_examples, population=documents.count()
    )
    sampled_snippets = [row.snippet for row in sample.collect() if row.snippet]
    return train_tagger(
        generate_synthetic_examples(sampled_snippets, max_examples, settings.seed),
        KINDS,
        settings,
    )


def find_personal_data(
    documents: DataFrame,
    tagger: SpanTagger,
    carry: Sequence[str] = ("doc_id",),
    redact: bool = False,
) -> DataFrame:
    """Add a ``spans`` column with each row's PII, sorted by kind (in ``KINDS`` order) and then by start offset.

    The tagger scans the full text. Base spans (regex matches for email and IP addresses, card and phone
    numbers) are always kept. A predicted span is added if it passes validation for its kind and does not
    duplicate a base span. With ``redact``, ``text`` is returned with every span replaced by a placeholder.

    A null or empty text has no spans and is unchanged. Duplicate rows are preserved, and empty input returns
    no rows. Only the ``carry`` columns are passed through, except those replaced by an output column. This
    does not trigger a shuffle.
    """
    kind_order = list(dict.fromkeys([*KINDS, *tagger.kinds]))

    def detect_spans(texts: pa.Array) -> list[list[Span]]:
        spans_by_row = search_with_prefilter(texts, PREFILTER_PATTERN, base_spans)
        for row, predicted in enumerate(tagger.tag(texts)):
            if predicted:
                spans = spans_by_row[row] + _select_additional_spans(
                    texts[row].as_py(), predicted, spans_by_row[row]
                )
                spans_by_row[row] = sorted(
                    spans,
                    key=lambda span: (
                        kind_order.index(span.kind),
                        span.start,
                        span.end,
                    ),
                )
        return spans_by_row

    return scan(documents, detect_spans, carry, redact)


def _select_additional_spans(
    text: str, predicted: Sequence[Span], base: Sequence[Span]
) -> list[Span]:
    """Return the valid predicted spans, except those fully covered by base spans or overlapping one of their kind."""
    covered = np.zeros((len(BASE_KINDS), len(text)), bool)
    for span in base:
        covered[BASE_KINDS.index(span.kind), span.start : span.end] = True
    additional_spans = []
    for span in {_snap_to_word_boundaries(span, text) for span in predicted}:
        overlap = covered[:, span.start : span.end]
        is_duplicate = overlap.any(axis=0).all() or (
            span.kind in BASE_KINDS and overlap[BASE_KINDS.index(span.kind)].any()
        )
        if not is_duplicate and is_plausible(span.kind, text[span.start : span.end]):
            additional_spans.append(span)
    return additional_spans


def _snap_to_word_boundaries(span: Span, text: str, max_extension: int = 32) -> Span:
    """Trim separators from both ends of the span, then extend any end that falls inside a word."""
    start, end = span.start, span.end
    while start < end and text[start] in _SEPARATORS:
        start += 1
    while start < end and text[end - 1] in _SEPARATORS:
        end -= 1
    while (
        max(span.start - max_extension, 0) < start < end
        and text[start - 1 : start + 1].isalnum()
    ):
        start -= 1
    while (
        start < end < min(span.end + max_extension, len(text)) and text[end].isalnum()
    ):
        end += 1
    return Span(span.kind, start, end)
