"""Queries that run each corpus operator on a full table, summarizing texts, spans and token ids as digests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeloom.execution import scratch_path
from hazeloom.llm import pii_patterns, secret_scan
from hazeloom.llm.decontamination import find_leaks, flag_leaks
from hazeloom.llm.html_extraction import extract_main_text
from hazeloom.llm.near_duplicates import find_near_duplicates
from hazeloom.llm.packing import pack_documents
from hazeloom.llm.personal_data import find_personal_data, tagger_for_corpus
from hazeloom.llm.quality_classifier import co_train
from hazeloom.llm.quality_rules import apply_rules
from hazeloom.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from hazeloom.llm.token_store import write_token_store
from hazeloom.llm.tokens import tokenizer_file
from hazeloom.sources.parquet import read_table

TOKENIZER = "byte_bpe_50k.json"


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return the position of each chunk."""
    chunks = pack_documents(
        read_table(spark, folder, DOCUMENTS), tokenizer_file(TOKENIZER)
    )
    return chunks.select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Co-train classifiers on the labels and return each document's scores and ``kept`` flag."""
    documents = read_table(spark, folder, DOCUMENTS)
    return co_train(documents, read_table(spark, folder, LABELS)).score(documents)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate component and whether it is the retained representative."""
    return find_near_duplicates(read_table(spark, folder, DOCUMENTS))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, distances from its language reference and ``kept`` flag."""
    return apply_rules(read_table(spark, folder, DOCUMENTS))


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as wavelet-matrix shards, then read them back and summarize each document."""
    documents = read_table(spark, folder, DOCUMENTS)
    store = write_token_store(
        documents, scratch_path(spark, "tokens"), tokenizer_file(TOKENIZER)
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PII detected in each document."""
    documents = read_table(spark, folder, DOCUMENTS)
    return _build_span_report(
        find_personal_data(documents, tagger_for_corpus(documents)),
        pii_patterns.BASE_KINDS,
    )


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, folder, PAGES)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that quote or paraphrase a benchmark item, and identify the item."""
    documents = read_table(spark, folder, DOCUMENTS)
    return flag_leaks(
        documents, find_leaks(documents, read_table(spark, folder, BENCHMARK))
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Report the secrets detected in each document."""
    return _build_span_report(
        secret_scan.find_secrets(read_table(spark, folder, DOCUMENTS)),
        secret_scan.BASE_KINDS,
    )


def _build_span_report(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span.base)
    digest = F.sha2(serialize_spans(base_spans), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_spans, base_kinds),
        digest,
        serialize_spans(F.col("spans")).alias("spans"),
    )
