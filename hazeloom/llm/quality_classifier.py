"""Document quality classifier trained with co-training (Blum and Mitchell, 1998).

One classifier uses text features and the other uses only page metadata. In each round, both score every unlabelled
document, and each is trained on the other's high-confidence predictions. Their calibrated scores are then combined
as independent evidence. This is done for each labelled defect: low quality and toxicity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeloom.llm.batches import (
    Columns,
    annotate,
    bounded_sample,
    map_slices,
    materialize_and_clean_shuffle,
)
from hazeloom.llm.logistic import calibrate, fit_l1_logistic, sigmoid
from hazeloom.llm.quality_views import (
    extract_content_features,
    extract_metadata_features,
    word_forms,
)
from hazeloom.llm.ragged import Ragged
from hazeloom.llm.words import distinct

DEFECTS = ("poor", "toxic")
VIEWS = ("content", "metadata")
INPUTS = ("text", "lang", "source", "n_chars")
SCORES_SCHEMA = "kept boolean, quality_score double, content_score double, metadata_score double, toxicity_score double"
MIN_EVIDENCE = 10_000


@dataclass(frozen=True)
class CoTrainingSettings:
    """Co-training hyperparameters.

    Fitting and calibration use at most ``max_labels`` labelled documents, sampled by a hash of their id.
    Each round adds at most ``round_documents`` unlabelled documents, sampled from those where exactly one view
    reaches ``confidence``. Together these limits bound driver memory. ``telling_words`` is the maximum number of
    discriminative words per defect, and ``penalties`` are the L1 penalties of the two views.
    """

    max_labels: int = 10_000
    calibration_percent: int = 25
    rounds: int = 3
    round_documents: int = 1_000
    confidence: float = 0.97
    pseudo_label_weight: float = 0.25
    telling_words: int = 256
    penalties: tuple[float, float] = (0.2, 2.0)
    threshold: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """A trained two-view quality classifier.

    ``coefficients[view]`` has one column of calibrated weights per defect. ``priors`` holds each defect's
    prior log-odds.
    """

    vocabulary: np.ndarray
    coefficients: Sequence[np.ndarray]
    priors: np.ndarray
    threshold: float = 0.5
    # Number of pseudo-labels each view was trained on.
    received: tuple[int, ...] = (0, 0)

    def score(
        self, documents: DataFrame, carry: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Predict each row's probability of being high quality (overall and per view) and of being toxic.

        A row is ``kept`` unless a defect's probability exceeds the threshold. Null or whitespace-only text gets
        a quality score of 0 and is rejected. Null metadata is treated as a regular value. Duplicate rows get the
        same scores, and empty input gives empty output. Only the ``carry`` columns are passed through, except
        those replaced by a result column.
        """

        def score_batch(texts: pa.Array, *metadata: pa.Array) -> Columns:
            content_logits, metadata_logits = _logits(
                self.coefficients, _views(self.vocabulary, texts, *metadata)
            )
            p_poor, p_toxic = sigmoid(content_logits + metadata_logits - self.priors).T
            p_poor[[not text.tobytes().strip() for text in Ragged.of_binary(texts)]] = 1
            is_kept = np.maximum(p_poor, p_toxic) <= self.threshold
            return [
                is_kept,
                1 - p_poor,
                sigmoid(-content_logits[:, 0]),
                sigmoid(-metadata_logits[:, 0]),
                p_toxic,
            ]

        return annotate(documents, INPUTS, score_batch, SCORES_SCHEMA, carry)


def co_train(
    documents: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> QualityModel:
    """Train a model on ``labels(doc_id, quality, toxic)``, where each label is 0, 1 or null (unknown).

    Conflicting labels resolve to the worse one, and labels with no matching document are ignored. A defect without
    both positive and negative examples cannot be learned and is predicted absent for every document.
    """
    resolved_labels = (
        labels.groupBy("doc_id")
        .agg(
            (1 - F.min("quality")).cast("double").alias("poor"),
            F.max("toxic").cast("double").alias("toxic"),
        )
        .where(F.col("doc_id").isNotNull() & F.coalesce(*DEFECTS).isNotNull())
    )
    sampled_labels = materialize_and_clean_shuffle(
        bounded_sample(resolved_labels, "doc_id", settings.max_labels)
    )
    examples = documents.select("doc_id", *INPUTS).join(
        F.broadcast(sampled_labels), "doc_id", "left"
    )
    is_labelled = F.coalesce(*DEFECTS).isNotNull()
    examples = examples.withColumn("draw", F.xxhash64("doc_id", *INPUTS))
    is_held_out = F.pmod("draw", F.lit(100)) < settings.calibration_percent
    vocabulary = _select_discriminative_words(
        examples.where(is_labelled & ~is_held_out), settings.telling_words
    )

    def featurize(*inputs: pa.Array) -> Columns:
        return [[row.tobytes() for row in view] for view in _views(vocabulary, *inputs)]

    features = materialize_and_clean_shuffle(
        annotate(
            examples,
            INPUTS,
            featurize,
            "content binary, metadata binary",
            ["draw", *DEFECTS],
        )
    )
    labelled = (
        features.where(is_labelled)
        .distinct()
        .orderBy("draw")
        .limit(settings.max_labels)
    )
    trainer = _Trainer(
        labelled.withColumn("held_out", is_held_out).toArrow(), vocabulary, settings
    )
    for round_index in range(settings.rounds if any(trainer.learnable) else 0):
        trainer.exchange(
            _sample_pseudo_label_candidates(
                features.where(~is_labelled),
                trainer.coefficients,
                round_index,
                settings,
            )
        )
    return QualityModel(
        vocabulary,
        trainer.coefficients,
        trainer.priors,
        settings.threshold,
        trainer.received,
    )


class _Trainer:
    """Fits both views on a bounded sample. Rows are shared, but each view has its own labels (NaN if missing)."""

    def __init__(
        self, labelled: pa.Table, vocabulary: np.ndarray, settings: CoTrainingSettings
    ):
        self._settings = settings
        blank = pa.array([""])
        self._widths = [
            view.shape[1]
            for view in _views(vocabulary, blank, blank, blank, pa.array([0]))
        ]
        views = _read_views(labelled, self._widths)
        labels = np.column_stack([labelled[defect].to_numpy() for defect in DEFECTS])
        is_held_out = labelled["held_out"].to_numpy()
        self._held_views = [view[is_held_out] for view in views]
        self._held_labels = labels[is_held_out]
        self._views = [view[~is_held_out] for view in views]
        self._labels = [labels[~is_held_out]] * len(VIEWS)
        self._given = np.count_nonzero(~is_held_out)
        n_pos, n_neg = ((labels[~is_held_out] == value).sum(axis=0) for value in (1, 0))
        self.learnable = (n_pos > 0) & (n_neg > 0)
        self.priors = np.where(self.learnable, np.log((n_pos + 1) / (n_neg + 1)), -20.0)
        self._fit()

    @property
    def received(self) -> tuple[int, ...]:
        return tuple(
            int(np.isfinite(labels[self._given :]).sum()) for labels in self._labels
        )

    def exchange(self, unlabelled: pa.Table) -> None:
        """Add each view's confident predictions as pseudo-labels for the other view, then refit.

        A prediction is skipped if the other view confidently disagrees.
        """
        views = _read_views(unlabelled, self._widths)
        predictions = _confident_predictions(
            self.coefficients, views, self._settings.confidence
        )
        for student, teacher in ((0, 1), (1, 0)):
            is_accepted = (predictions[teacher] != 0) & (
                predictions[student] != -predictions[teacher]
            )
            self._views[student] = np.vstack([self._views[student], views[student]])
            self._labels[student] = np.vstack(
                [
                    self._labels[student],
                    np.where(is_accepted, predictions[teacher] > 0, np.nan),
                ]
            )
        self._fit()

    def _fit(self) -> None:
        self.coefficients = [
            np.column_stack(
                [self._fit_one(view, defect) for defect in range(len(DEFECTS))]
            )
            for view in range(len(VIEWS))
        ]

    def _fit_one(self, view: int, defect: int) -> np.ndarray:
        if not self.learnable[defect]:
            return np.eye(self._widths[view])[0] * self.priors[defect]
        labels = self._labels[view][:, defect]
        held_out_labels = self._held_labels[:, defect]
        train_indices = np.flatnonzero(np.isfinite(labels))
        calibration_mask = np.isfinite(held_out_labels)
        # Cap the total pseudo-label weight at a fixed fraction of the number of ground-truth rows.
        is_pseudo_label = train_indices >= self._given
        pseudo_label_weight = self._settings.pseudo_label_weight * min(
            1, self._given / max(is_pseudo_label.sum(), 1)
        )
        sample_weights = np.where(is_pseudo_label, pseudo_label_weight, 1.0)
        features = self._views[view][train_indices].astype(float)
        coefficients = fit_l1_logistic(
            features,
            labels[train_indices],
            sample_weights,
            self._settings.penalties[view],
        )
        return calibrate(
            coefficients,
            self._held_views[view][calibration_mask],
            held_out_labels[calibration_mask],
        )


def _views(
    vocabulary: np.ndarray, texts: pa.Array, *metadata: pa.Array
) -> list[np.ndarray]:
    return [
        extract_content_features(texts, vocabulary),
        extract_metadata_features(texts, *metadata),
    ]


def _read_views(
    batch: pa.Table | pa.RecordBatch, widths: Sequence[int]
) -> list[np.ndarray]:
    columns = (pa.chunked_array(batch[name]).combine_chunks() for name in VIEWS)
    return [
        Ragged.of_binary(view, "<f2").values.reshape(-1, width)
        for view, width in zip(columns, widths)
    ]


def _logits(
    coefficients: Sequence[np.ndarray], views: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the defect log-odds, indexed by view, row and defect."""
    return np.array(
        [view.astype(float) @ weights for view, weights in zip(views, coefficients)]
    )


def _confident_predictions(
    coefficients: Sequence[np.ndarray], views: Sequence[np.ndarray], confidence: float
) -> np.ndarray:
    """Return 1 where a view confidently predicts a defect, -1 where it confidently predicts none, and 0 otherwise."""
    logits = _logits(coefficients, views)
    return np.sign(logits) * (np.abs(logits) >= math.log(confidence / (1 - confidence)))


def _sample_pseudo_label_candidates(
    unlabelled: DataFrame,
    coefficients: Sequence[np.ndarray],
    round_index: int,
    settings: CoTrainingSettings,
) -> pa.Table:
    """Score all unlabelled rows and sample this round's candidates from those where exactly one view is confident."""

    def filter_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            views = _read_views(batch, [len(weights) for weights in coefficients])
            content_confident, metadata_confident = (
                _confident_predictions(coefficients, views, settings.confidence) != 0
            )
            yield batch.filter(
                (content_confident != metadata_confident).any(axis=1)
            ).columns

    candidates = map_slices(
        unlabelled.select("draw", *VIEWS),
        filter_candidates,
        "draw long, content binary, metadata binary",
    )
    return bounded_sample(
        materialize_and_clean_shuffle(candidates),
        F.xxhash64("draw", F.lit(round_index)),
        settings.round_documents,
    ).toArrow()


def _select_discriminative_words(
    training_df: DataFrame, max_per_defect: int
) -> np.ndarray:
    """Return the sorted hashes of the words and stems most associated with a defect, by likelihood-ratio test.

    In a large vocabulary some words correlate by chance, so the ratio must exceed ``MIN_EVIDENCE``.
    """

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        for batch in batches:
            unique_forms = distinct(word_forms(batch["text"]))
            hashes, hash_indices = np.unique(unique_forms.values, return_inverse=True)
            class_masks = [
                batch[defect].to_numpy(False) == value
                for defect in DEFECTS
                for value in (1, 0)
            ]
            row_indices = unique_forms.owners
            yield [
                hashes.view(np.int64),
                *[
                    np.bincount(hash_indices[mask[row_indices]], None, len(hashes))
                    for mask in class_masks
                ],
            ]
            yield [[None], *[[mask.sum()] for mask in class_masks]]

    def log_likelihood(positives: Column, negatives: Column) -> Column:
        """Return the binomial log-likelihood of the counts at their maximum-likelihood rate."""
        return sum(
            F.when(n > 0, n * F.log(n / (positives + negatives))).otherwise(0.0)
            for n in (positives, negatives)
        )

    count_cols = [
        f"{prefix}_{defect}" for defect in DEFECTS for prefix in ("with", "without")
    ]
    schema = ", ".join(f"{name} long" for name in ["word", *count_cols])
    partial_counts = map_slices(
        training_df.select("text", *DEFECTS).distinct(),
        count_document_frequencies,
        schema,
    )
    counts = materialize_and_clean_shuffle(
        partial_counts.groupBy("word").agg(
            *[F.sum(name).alias(name) for name in count_cols]
        )
    )
    # The row with a null word holds the document count of each class.
    class_sizes = counts.where(F.col("word").isNull()).first()
    selected_hashes = []
    for defect in DEFECTS if class_sizes else ():
        pos_freq = F.col(f"with_{defect}")
        neg_freq = F.col(f"without_{defect}")
        n_pos = F.lit(class_sizes[f"with_{defect}"])
        n_neg = F.lit(class_sizes[f"without_{defect}"])
        log_ratio = (
            log_likelihood(pos_freq, neg_freq)
            + log_likelihood(n_pos - pos_freq, n_neg - neg_freq)
            - log_likelihood(n_pos, n_neg)
        )
        significant_words = counts.where(
            (pos_freq * n_neg > neg_freq * n_pos) & (log_ratio > math.log(MIN_EVIDENCE))
        )
        selected_hashes += [
            row.word
            for row in significant_words.orderBy(log_ratio.desc(), "word")
            .limit(max_per_defect)
            .collect()
        ]
    return np.unique(np.array(selected_hashes, np.int64).view(np.uint64))
