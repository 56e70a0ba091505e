"""Detect each file's licence from its own notices or the nearest ancestor folder's licence file, in pure Spark SQL."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeloom.llm.batches import materialize_and_clean_shuffle
from hazeloom.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from hazeloom.operators.skew import salted_join

# SPDX value for licence terms that are present but were not recognised.
UNRECOGNISED = "NOASSERTION"
LICENSE_FILE = r"(?i)^(un)?(licen[sc]e|copying)([-_][\w.-]+)?(\.(txt|md|rst|lesser))?$"
# A line or paragraph anywhere in a file is a candidate header if it contains one of these keywords.
LEGAL_WORDS = (
    "licen",
    "right",
    "permission",
    "redistribut",
    "public domain",
    "creative commons",
)
# Paragraph delimiter: a line containing only whitespace or comment markers.
_extract_headers = r"\n[\t\r\x20#*/;%!-]*\n"


def scan_licenses(
    files_df: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Detect the ``license`` of each row in ``files_df(doc_id, path, text)``.

    ``own_license`` comes from the template most similar to any of the file's headers, or to the full text of a
    licence file. "All rights reserved" is used only if no other licence matches. A file without its own licence
    inherits from the nearest folder with a licence file, recorded in ``inherited_from``. Multiple licence files
    in one folder all apply, and an unrecognised one still overrides those in parent folders.
    ``differs_from_folder`` flags files whose own licence is not among their folder's licences.

    A file with null or empty text has no licence of its own, and one with a null path inherits none. Duplicate
    rows are preserved, empty input gives empty output, and extra columns are ignored. Similarity ties go to the
    licence whose name sorts last.
    """
    path_parts = F.filter(F.split("path", r"[/\\]"), lambda part: ~part.isin("", "."))
    annotated_df = files_df.select(
        "doc_id",
        "path",
        "text",
        F.xxhash64("doc_id", "path", "text").alias("file"),
        F.array_join(
            F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))), "/"
        ).alias("folder"),
        F.coalesce(
            F.try_element_at(path_parts, F.lit(-1)).rlike(LICENSE_FILE), F.lit(False)
        ).alias("is_license_file"),
    )
    matches_df = materialize_and_clean_shuffle(
        _match_templates(_headers(annotated_df), templates, min_similarity)
    )
    scanned_df = materialize_and_clean_shuffle(
        annotated_df.drop("text").join(matches_df, "file", "left")
    )
    folder_licenses_df = materialize_and_clean_shuffle(
        _nearest_licensed_folders(scanned_df)
    )
    inherits_license = F.col("own_license").isNull()
    differs_from_folder = ~F.array_contains("folder_licenses", F.col("own_license"))
    return salted_join(
        scanned_df, folder_licenses_df, ["folder"], ["file"], "left"
    ).select(
        "doc_id",
        "path",
        F.coalesce("own_license", F.array_join("folder_licenses", " AND ")).alias(
            "license"
        ),
        "own_license",
        "similarity",
        F.when(inherits_license, F.col("ancestor")).alias("inherited_from"),
        F.coalesce(differs_from_folder, F.lit(False)).alias("differs_from_folder"),
    )


def _headers(files_df: DataFrame) -> DataFrame:
    def has_legal_keyword(col_name: str) -> Column:
        return F.greatest(*[F.col(col_name).contains(word) for word in LEGAL_WORDS])

    full_text = F.array(F.when(F.col("is_license_file"), F.col("text")))
    passages = F.concat(
        F.split("text", "\n"), F.split("text", _extract_headers), full_text
    )
    return (
        files_df.withColumn("text", F.lower("text"))
        .where(has_legal_keyword("text"))
        .select("file", F.explode(passages).alias("text"))
        .where(has_legal_keyword("text"))
        .withColumn("passage", F.xxhash64("text"))
    )


def _term_frequencies(passages_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Compute term frequencies, 1 + log(count), for words and version numbers. Duplicate passages count once.

    Normalises "licence" to "license" and "2.0" to "2", and drops years.
    """
    normalized_text = F.regexp_replace(
        F.replace("text", F.lit("licenc"), F.lit("licens")), r"\.0\b|[0-9]{4,}", " "
    )
    terms = F.regexp_extract_all(
        normalized_text, F.lit(r"[a-z]+|[0-9]+(?:\.[0-9]+)?"), 0
    )
    tokens_df = (
        passages_df.select(*key_cols, F.posexplode(terms).alias("place", "term"))
        .repartition(key_cols[0])
        .distinct()
    )
    return tokens_df.groupBy(*key_cols, "term").agg(
        (1 + F.log(F.count("*"))).alias("tf")
    )


def _match_templates(
    headers_df: DataFrame, templates: Mapping[str, Sequence[str]], min_similarity: float
) -> DataFrame:
    """Find each file's best template by cosine similarity, using an inverted index to score only shared terms.

    IDF is computed over the templates, since its purpose is to distinguish them. Out-of-vocabulary terms are
    weighted as if they appeared in one template. The templates are defined in code, so their size is known and
    they are safe to broadcast.
    """
    template_structs = [
        F.struct(F.lit(name).alias("license"), F.lit(text.lower()).alias("text"))
        for name, texts in templates.items()
        for text in (*texts, f"SPDX-License-Identifier: {name}")
    ]
    templates_df = headers_df.sparkSession.range(1).select(
        F.posexplode(F.array(*template_structs)).alias("template", "wording")
    )
    postings_df = materialize_and_clean_shuffle(
        _term_frequencies(
            templates_df.select("template", "wording.*"), ["template", "license"]
        )
        .withColumn(
            "idf",
            F.log1p(
                len(template_structs) / F.count("*").over(Window.partitionBy("term"))
            ),
        )
        .withColumn(
            "template_weight", _l2_normalize(F.col("tf") * F.col("idf"), ["template"])
        )
    )
    idf = F.coalesce("idf", F.lit(math.log1p(len(template_structs))))
    header_weights_df = (
        _term_frequencies(headers_df, ["file", "passage"])
        .join(F.broadcast(postings_df.select("term", "idf").distinct()), "term", "left")
        .select(
            "file",
            "passage",
            "term",
            _l2_normalize(F.col("tf") * idf, ["file", "passage"]).alias("weight"),
        )
    )
    ranking_key = F.struct(
        F.col("license") != ALL_RIGHTS_RESERVED, "similarity", "license"
    )
    return (
        header_weights_df.join(F.broadcast(postings_df), "term")
        .groupBy("file", "passage", "template", "license")
        .agg(
            F.round(F.sum(F.col("weight") * F.col("template_weight")), 6).alias(
                "similarity"
            )
        )
        .where(F.col("similarity") >= min_similarity)
        .groupBy("file")
        .agg(F.max(ranking_key).alias("best"))
        .select("file", F.col("best.license").alias("own_license"), "best.similarity")
    )


def _l2_normalize(weight: Column, partition_cols: Sequence[str]) -> Column:
    return weight / F.sqrt(F.sum(weight**2).over(Window.partitionBy(*partition_cols)))


def _nearest_licensed_folders(scanned_df: DataFrame) -> DataFrame:
    """For each folder with files, return the deepest ``ancestor`` (including itself) that has a licence file."""
    recognised = F.sort_array(F.collect_set("own_license"))
    licenses = (
        F.when(F.size(recognised) > 0, recognised)
        .otherwise(F.lit([UNRECOGNISED]))
        .alias("folder_licenses")
    )
    licensed_folders_df = (
        scanned_df.where("is_license_file")
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(licenses)
    )
    path_parts = F.split("folder", "/")
    depths = F.sequence(F.lit(0), F.size(path_parts))
    prefixes = F.transform(
        depths, lambda depth: F.array_join(F.slice(path_parts, 1, depth), "/")
    )
    ancestors_df = (
        scanned_df.select("folder")
        .dropna()
        .distinct()
        .withColumn("ancestor", F.explode(prefixes))
    )
    return (
        salted_join(ancestors_df, licensed_folders_df, ["ancestor"], ["folder"])
        .groupBy("folder")
        .agg(
            F.max_by(
                F.struct("ancestor", "folder_licenses"), F.length("ancestor")
            ).alias("nearest")
        )
        .select("folder", "nearest.*")
    )
