"""Detection and redaction of text spans."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hazeloom.llm.batches import Columns, annotate

SPANS = "spans array<struct<kind: string, start: long, end: long, base: boolean>>"


class Span(NamedTuple):
    """The code point range ``[start, end)``. ``base`` marks a span that is a plain pattern match."""

    kind: str
    start: int
    end: int
    base: bool = False


def scan(
    documents: DataFrame,
    find_spans: Callable[[pa.Array], list[list[Span]]],
    passthrough_cols: Sequence[str],
    redact: bool,
) -> DataFrame:
    """Add a ``spans`` column computed by ``find_spans`` and, if ``redact`` is set, the redacted ``text``."""

    def scan_batch(texts: pa.Array) -> Columns:
        spans_by_row = find_spans(texts)
        if not redact:
            return [spans_by_row]
        redacted = [
            redact_spans(texts[row].as_py(), spans) if spans else None
            for row, spans in enumerate(spans_by_row)
        ]
        return [spans_by_row, pc.coalesce(pa.array(redacted, texts.type), texts)]

    return annotate(
        documents,
        ["text"],
        scan_batch,
        f"{SPANS}, text string" if redact else SPANS,
        passthrough_cols,
    )


def search_with_prefilter(
    texts: pa.Array, prefilter: str, search: Callable[[str], list[Span]]
) -> list[list[Span]]:
    """Run ``search`` only on texts matching ``prefilter``, a cheap RE2 pattern that must have no false negatives."""
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, prefilter).fill_null(False).to_numpy(False)
    ):
        spans_by_row[row] = search(texts[row].as_py())
    return spans_by_row


def redact_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with ``[KIND]``. Overlapping spans are merged and take the kind of the first."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
