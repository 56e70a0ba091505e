"""Quality rules that reject documents whose character or common-word distribution is atypical for their language."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazeloom.functions.hashing import GOLDEN_GAMMA
from hazeloom.llm.batches import (
    Columns,
    annotate,
    column,
    map_slices,
    materialize_and_clean_shuffle,
)
from hazeloom.llm.ragged import Ragged, ranges
from hazeloom.llm.words import (
    CHARACTER_CLASSES,
    character_counts,
    distinct,
    hash_ngrams,
    lookup_vocabulary_indices,
    words,
)
from hazeloom.operators.keyed import union_all
from hazeloom.operators.ranking import top_per_key, with_row_number
from hazeloom.operators.skew import salted_join

RULE_RESULTS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, char_distance double, word_distance double"
)
# Character class proportions are quantized to this many steps so their median is an exact aggregate.
_SHARE_STEPS = 2000
# Sentinel "class" value for the word-count rows in the counts table.
_WORD = -1
_SPACE, _SYMBOL = (list(CHARACTER_CLASSES).index(name) for name in ("space", "symbol"))


@dataclass(frozen=True)
class RuleSettings:
    """Thresholds for the quality rules. Distances are base-2 Jensen-Shannon distances, from 0 to 1.

    A language gets a reference if it has ``min_reference_documents`` documents of at least ``min_words`` words.
    References for the ``max_languages`` largest languages are sent to every task and the rest are joined, so
    ``max_languages`` does not affect the results.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.22
    max_word_distance: float = 0.32
    common_words: int = 32
    min_reference_documents: int = 5
    max_languages: int = 512


@dataclass(frozen=True)
class LanguageReference:
    """Reference character class and word distributions for a language.

    ``word_shares`` follows the sorted ``vocabulary`` and ends with an out-of-vocabulary bucket.
    """

    char_shares: np.ndarray
    vocabulary: np.ndarray
    word_shares: np.ndarray


def learn_references(
    documents: DataFrame, settings: RuleSettings = RuleSettings()
) -> dict[str, LanguageReference]:
    """Compute reference distributions for each ``lang`` from its documents with at least ``min_words`` words.

    The character distribution uses the median proportion of each class, which is robust to junk in the corpus.
    All references are collected to the driver. With very many languages, let ``apply_rules`` learn them instead.
    """
    return _collect_references(
        _build_reference_table(documents, settings).orderBy(F.desc("size"), "lang")
    )


def _build_reference_table(documents: DataFrame, settings: RuleSettings) -> DataFrame:
    """Return the document count (``size``) and JSON ``reference`` of each ``lang`` with enough documents."""

    def count_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            lowercase_words = words(batch["text"], lower=True)
            char_counts = character_counts(batch["text"])
            quantized_shares = np.rint(
                _normalize_counts(char_counts) * _SHARE_STEPS
            ).astype(np.int64)
            for language, rows in _group_by_language(
                batch["lang"], lowercase_words.sizes >= settings.min_words
            ):
                values_by_class = [
                    lowercase_words.take(rows).values.view(np.int64),
                    *quantized_shares[rows].T,
                ]
                values, counts = zip(
                    *(
                        np.unique(values, return_counts=True)
                        for values in values_by_class
                    )
                )
                values = Ragged.of_rows(values)
                languages = pa.repeat(language, len(values.values))
                yield [
                    languages,
                    values.owners + _WORD,
                    values.values,
                    np.concatenate(counts),
                ]

    with_language = documents.select(F.col("lang").cast("string"), "text").where(
        F.col("lang").isNotNull()
    )
    partial_counts = map_slices(
        with_language, count_frequencies, "lang string, class int, value long, n long"
    )
    counts = materialize_and_clean_shuffle(
        partial_counts.groupBy("lang", "class", "value").agg(F.sum("n").alias("n"))
    )
    word_counts = counts.where(F.col("class") == _WORD)
    common_words = (
        top_per_key(
            word_counts, ["lang"], [F.desc("n"), "value"], settings.common_words
        )
        .groupBy("lang")
        .agg(F.collect_list(F.array("value", "n")).alias("common"))
    )
    language_stats = (
        counts.where(F.col("class") != _WORD)
        .groupBy("lang", "class")
        .agg(
            F.percentile("value", 0.5, F.col("n")).alias("share"),
            F.sum("n").alias("documents"),
        )
        .groupBy("lang")
        .agg(
            F.collect_list(F.struct("class", "share")).alias("classes"),
            F.max("documents").alias("size"),
        )
        .where(F.col("size") >= settings.min_reference_documents)
        .join(common_words, "lang")
        .join(word_counts.groupBy("lang").agg(F.sum("n").alias("words")), "lang")
    )
    return language_stats.select(
        "lang",
        "size",
        F.to_json(F.struct("classes", "common", "words")).alias("reference"),
    )


def apply_rules(
    documents: DataFrame,
    references: Mapping[str, LanguageReference] | None = None,
    settings: RuleSettings = RuleSettings(),
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute quality metrics and flags for every row. If omitted, ``references`` are learned from ``documents``.

    ``base_failed`` flags texts with too few words, or with too many words in repeated trigrams. Other texts are
    ``kept`` unless their character class or common-word distribution is too far from the language's reference.
    Sampling noise puts short texts far from any distribution, so distances are null below ``min_words``, and
    each threshold is widened by the expected divergence of a sample of the text's length.

    A null text has no words. A text whose ``lang`` is null or has no reference is compared with the best-matching
    reference. If there are no references, distances are null and only the base rules apply. Duplicate rows get
    the same results, and empty input gives empty output. Only the ``carry`` columns are passed through, except
    those replaced by a result column.
    """
    result_cols = StructType.fromDDL(RULE_RESULTS_SCHEMA).names
    passthrough_cols = [name for name in carry if name.lower() not in result_cols]
    aliases = [f"carried_{i}" for i in range(len(passthrough_cols))]
    input_df = documents.select(
        *map(column, passthrough_cols), "text", F.col("lang").cast("string")
    ).toDF(*aliases, "text", "lang")
    prepared_df = input_df.withColumn("reference", F.lit(None).cast("string"))
    if references is None:
        reference_df = materialize_and_clean_shuffle(
            _build_reference_table(documents, settings)
        )
        references = _collect_references(
            reference_df.orderBy(F.desc("size"), "lang").limit(settings.max_languages)
        )
        if reference_df.count() > len(references):
            is_collected = F.coalesce(
                F.col("lang").isin(list(references)), F.lit(False)
            )
            prepared_df = prepared_df.where(is_collected).unionByName(
                _join_references(input_df.where(~is_collected), reference_df, settings)
            )

    def evaluate_batch(
        texts: pa.Array, languages: pa.Array, joined_references: pa.Array
    ) -> Columns:
        cased_words = words(texts)
        char_counts = character_counts(texts)
        n_repeat_words = _count_repeated_trigram_words(cased_words)
        is_long_enough = cased_words.sizes >= max(settings.min_words, 1)
        base_failed = ~is_long_enough | (
            100 * n_repeat_words > settings.max_repeat_percent * cased_words.sizes
        )
        lowercase_words = words(texts, lower=True)
        metrics = np.full((len(texts), 3), np.nan)
        is_joined = joined_references.is_valid().to_numpy(False)
        for reference_json, rows in _group_by_language(
            joined_references, is_long_enough & is_joined
        ):
            metrics[rows] = _compute_distances(
                char_counts[rows],
                lowercase_words.take(rows),
                _deserialize_reference(reference_json),
                settings,
            )
        for language, rows in _group_by_language(
            languages, is_long_enough & ~is_joined & bool(references)
        ):
            candidates = (
                [references[language]]
                if language in references
                else references.values()
            )
            _, metrics[rows] = _find_best_reference(
                char_counts[rows], lowercase_words.take(rows), candidates, settings
            )
        threshold_ratio, *distances = metrics.T
        return [
            cased_words.sizes,
            char_counts.sum(axis=1) - char_counts[:, _SPACE],
            char_counts[:, _SYMBOL],
            _count_duplicate_lines(texts),
            n_repeat_words,
            base_failed,
            ~base_failed & ~(threshold_ratio > 1),
            *[pa.array(distance, mask=np.isnan(distance)) for distance in distances],
        ]

    return annotate(
        prepared_df,
        ["text", "lang", "reference"],
        evaluate_batch,
        RULE_RESULTS_SCHEMA,
        aliases,
    ).toDF(*passthrough_cols, *result_cols)


def jensen_shannon(distributions: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return each row's Jensen-Shannon distance from ``reference`` (the square root of the divergence in bits)."""

    def entropy(p: np.ndarray) -> np.ndarray:
        return -(p * np.log2(np.where(p > 0, p, 1))).sum(axis=-1)

    return np.sqrt(
        np.maximum(
            entropy((distributions + reference) / 2)
            - (entropy(distributions) + entropy(reference)) / 2,
            0,
        )
    )


def _join_references(
    documents: DataFrame, reference_df: DataFrame, settings: RuleSettings
) -> DataFrame:
    """Join each row to its language's ``reference``, falling back to the best match for its text."""
    reference_df = with_row_number(reference_df, [F.desc("size"), "lang"])
    keyed_df = documents.withColumn("text_key", F.unhex(F.sha2("text", 256)))
    joined_df = salted_join(
        keyed_df,
        reference_df.select("lang", "reference"),
        ["lang"],
        documents.columns,
        "left",
    )
    unmatched_df = materialize_and_clean_shuffle(
        joined_df.where(F.col("reference").isNull()).select("text_key", "text")
    )
    block_size = max(settings.max_languages, 1)
    block_matches = union_all(
        _match_reference_block(
            unmatched_df,
            reference_df.where(F.col("place").between(start, start + block_size - 1)),
            settings,
        )
        for start in range(1, reference_df.count() + 1, block_size)
    )
    best_matches = block_matches.groupBy("text_key").agg(
        F.min(F.struct("excess", "place"))["place"].alias("place")
    )
    fallback_df = salted_join(
        best_matches,
        reference_df.select("place", F.col("reference").alias("suited")),
        ["place"],
        ["text_key"],
    )
    with_fallback = salted_join(
        joined_df, fallback_df, ["text_key"], documents.columns, "left"
    )
    return with_fallback.select(
        *documents.columns, F.coalesce("reference", "suited").alias("reference")
    )


def _match_reference_block(
    texts: DataFrame, reference_block: DataFrame, settings: RuleSettings
) -> DataFrame:
    """Find the best reference in a block for each ``text_key``.

    ``place`` is the reference's rank and ``excess`` is the larger of its distance-to-threshold ratios.
    """
    ranks, serialized_references = zip(
        *sorted(reference_block.select("place", "reference").collect())
    )
    candidates = list(map(_deserialize_reference, serialized_references))

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            lowercase_words = words(batch["text"], lower=True)
            rows = np.flatnonzero(lowercase_words.sizes >= max(settings.min_words, 1))
            if len(rows):
                best_indices, metrics = _find_best_reference(
                    character_counts(batch["text"])[rows],
                    lowercase_words.take(rows),
                    candidates,
                    settings,
                )
                yield [
                    batch["text_key"].take(rows),
                    metrics[:, 0],
                    np.array(ranks)[best_indices],
                ]

    return materialize_and_clean_shuffle(
        map_slices(texts, match_batches, "text_key binary, excess double, place long")
    )


def _collect_references(reference_df: DataFrame) -> dict[str, LanguageReference]:
    return {
        row.lang: _deserialize_reference(row.reference)
        for row in reference_df.collect()
    }


def _deserialize_reference(reference: str) -> LanguageReference:
    fields = json.loads(reference)
    hashes, counts = np.array(fields["common"], np.int64).T
    order = np.argsort(hashes.view(np.uint64))
    return LanguageReference(
        _normalize_counts(
            np.array(
                [
                    entry["share"]
                    for entry in sorted(
                        fields["classes"], key=lambda entry: entry["class"]
                    )
                ]
            )
        ),
        hashes.view(np.uint64)[order],
        np.append(counts[order], fields["words"] - counts.sum()) / fields["words"],
    )


def _find_best_reference(
    char_counts: np.ndarray,
    word_hashes: Ragged,
    candidates: Iterable[LanguageReference],
    settings: RuleSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and distance metrics of each text's best-matching candidate. Ties go to the first."""
    metrics = np.array(
        [
            _compute_distances(char_counts, word_hashes, candidate, settings)
            for candidate in candidates
        ]
    )
    best_indices = metrics[:, :, 0].argmin(axis=0)
    return best_indices, metrics[best_indices, np.arange(len(word_hashes))]


def _compute_distances(
    char_counts: np.ndarray,
    word_hashes: Ragged,
    reference: LanguageReference,
    settings: RuleSettings,
) -> np.ndarray:
    """Return each text's maximum distance-to-threshold ratio, character distance and word distance."""
    n_bins = len(reference.word_shares)
    flat_indices = word_hashes.owners * n_bins + lookup_vocabulary_indices(
        reference.vocabulary, word_hashes.values
    )
    histograms = np.bincount(flat_indices, minlength=len(word_hashes) * n_bins).reshape(
        -1, n_bins
    )
    distances, ratios = [], []
    for counts, reference_shares, threshold in (
        (char_counts, reference.char_shares, settings.max_char_distance),
        (histograms, reference.word_shares, settings.max_word_distance),
    ):
        expected_divergence = (len(reference_shares) - 1) / (
            8 * math.log(2) * counts.sum(axis=1)
        )
        distances.append(jensen_shannon(_normalize_counts(counts), reference_shares))
        ratios.append(distances[-1] / np.sqrt(threshold**2 + expected_divergence))
    return np.column_stack([np.maximum(*ratios), *distances])


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)


def _group_by_language(
    languages: pa.Array, mask: np.ndarray
) -> Iterator[tuple[str | None, np.ndarray]]:
    encoded = languages.dictionary_encode(null_encoding="encode")
    codes = encoded.indices.to_numpy()
    for code in np.unique(codes[mask]):
        yield encoded.dictionary[code].as_py(), np.flatnonzero(mask & (codes == code))


def _count_repeated_trigram_words(word_hashes: Ragged) -> np.ndarray:
    """Count the words covered by a trigram that occurs more than once in the same text."""
    trigrams = hash_ngrams(word_hashes, 3)
    keys = trigrams.values + trigrams.owners.view(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    trigram_starts = ranges(word_hashes.bounds[:-1], trigrams.sizes)[
        order[np.concatenate([duplicates, duplicates + 1])]
    ]
    is_covered = np.zeros(len(word_hashes.values), bool)
    is_covered[trigram_starts[:, None] + np.arange(3)] = True
    return word_hashes.count(is_covered)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines that duplicate an earlier line of the same text."""
    line_lists = pc.split_pattern(texts.fill_null(""), "\n")
    flat_lines = line_lists.flatten()
    line_ids = Ragged.of_sizes(
        flat_lines.dictionary_encode().indices.to_numpy(),
        pc.list_value_length(line_lists).to_numpy(),
    )
    non_blank_ids = line_ids.keep(
        pc.match_substring_regex(flat_lines, r"[^\x20\x09-\x0D]").to_numpy(False)
    )
    return non_blank_ids.sizes - distinct(non_blank_ids).sizes
