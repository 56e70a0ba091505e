"""Synthetic text and edge-case rows that every corpus operator must handle."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeloom.llm.tables import DOCUMENTS
from hazeloom.sources.inline import create_small_df

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COMMON_WORDS = "the of and to in a is that for it".split()
_SYLLABLES = "ba ke li mo nu ra se ti vo zu lé an or el un is ga do".split()
RARE_WORDS = ["".join(parts) for parts in itertools.product(_SYLLABLES, repeat=3)]
# Names that collide with operators' output or intermediate columns, plus some that need escaping.
CONFLICTING_COLUMNS = (
    "kept",
    "SPANS",
    "pool",
    "group",
    "root",
    "draw",
    "place",
    "row",
    "text_key",
    "host",
    "_0",
    "a.b",
    "c`d",
)


def generate_text(rng: Random, num_words: int) -> str:
    words = [
        rng.choice(COMMON_WORDS if rng.random() < 0.35 else RARE_WORDS)
        for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, num_words, 11)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).rstrip()


LONG_TEXT = generate_text(Random(1), 60_000)
PLAIN_TEXT = generate_text(Random(2), 80)
# Covers nulls in every column, blank texts, very long texts, a duplicate row, a duplicate ID and a null ID.
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \t\n\x0b\x0c\r", "en", None, 6),
    (4, LONG_TEXT, "en", "a", len(LONG_TEXT)),
    (5, "7" * 50_000, None, "a", -1),
    (6, "Élan 日本語 \U0001f32b\x00 x ", "xx", "b", None),
    (7, PLAIN_TEXT, "en", "b", len(PLAIN_TEXT)),
    (7, PLAIN_TEXT, "en", "b", len(PLAIN_TEXT)),
    (-(2**62), "one text", "en", "b", 8),
    (-(2**62), "and another", "en", "b", 11),
    (None, PLAIN_TEXT, "en", "b", len(PLAIN_TEXT)),
]


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    rows = [
        (doc_id, text, "en", f"source{doc_id % 3}", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return create_small_df(spark, rows, DOCUMENTS.ddl)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("other").alias(name) for name in CONFLICTING_COLUMNS])


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(
        create_small_df(spark, EDGE_CASE_ROWS, DOCUMENTS.ddl)
    )


def collect_column_by_doc_id(df: DataFrame, column_name: str) -> list:
    return [
        row[column_name]
        for row in sorted(
            df.select("doc_id", column_name).collect(), key=lambda row: row.doc_id
        )
    ]
