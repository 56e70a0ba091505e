"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the directory containing the other
tables. All stages except the last return the ``documents`` schema. Extra input columns are ignored, and
empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeloom.execution import scratch_path, scratch_scope
from hazeloom.llm.decontamination import drop_leaks, find_leaks
from hazeloom.llm.near_duplicates import drop_near_duplicates
from hazeloom.llm.packing import pack_documents
from hazeloom.llm.personal_data import find_personal_data, tagger_for_corpus
from hazeloom.llm.quality_classifier import co_train
from hazeloom.llm.queries import TOKENIZER
from hazeloom.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from hazeloom.llm.tokens import tokenizer_file
from hazeloom.session import build_session
from hazeloom.sources.parquet import read_table, write_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality or toxic, including those with null or empty text."""
    model = co_train(docs, read_table(spark, sf_dir, LABELS))
    return model.score(docs, carry=COLUMNS).where("kept").select(COLUMNS)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Rows with a null id are dropped."""
    return drop_near_duplicates(docs.select(COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote or paraphrase a benchmark item. Rows with null or empty text are kept."""
    return drop_leaks(
        docs.select(COLUMNS), find_leaks(docs, read_table(spark, sf_dir, BENCHMARK))
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for redacted rows. Other rows are unchanged."""
    redacted_df = find_personal_data(
        docs, tagger_for_corpus(docs), carry=COLUMNS, redact=True
    )
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its chunks, with their token ids, into sequences of 2,048 tokens."""
    chunks_df = pack_documents(docs, tokenizer_file(TOKENIZER))
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result under ``output`` or in shared scratch space."""
    output = output or scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "folder", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder, which gets one table for each stage"
    )
    args = parser.parse_args()
    run(build_session(), args.folder, args.output)


if __name__ == "__main__":
    main()
