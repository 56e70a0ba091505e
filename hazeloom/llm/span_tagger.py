"""Character-level span tagging with a BiLSTM-CRF trained on labelled spans.

Each text is scored in overlapping windows, and each character takes its scores from the window whose core
contains it. Tags follow the Viterbi path of the whole text, so a span can cross any number of windows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from hazeloom.llm.lstm_crf import (
    Weights,
    viterbi_decode,
    candidate_tag_mask,
    compute_emissions,
    leads,
    loss_and_gradients,
)
from hazeloom.llm.ragged import Ragged, ranges
from hazeloom.llm.spans import Span
from hazeloom.llm.words import CHARACTER_CLASSES

Example = tuple[str, Sequence[Span]]

# Each character is encoded as its UTF-8 lead byte. All digits map to zero, so only a number's format matters.
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_DIGITS_AS_ZERO = bytes.maketrans(b"123456789", b"0" * 9)
# This is never a UTF-8 lead byte, so it is safe to use as padding around texts.
PADDING = 0x80
_PADDING_SCORE_MARGIN = -1e3
_WINDOW_BATCH_SIZE = 384


@dataclass(frozen=True)
class TaggerSettings:
    """Tagger hyperparameters. ``width`` is the embedding size and ``units`` is the hidden size per direction."""

    width: int = 8
    units: int = 16
    steps: int = 450
    batch_windows: int = 48
    training_window: int = 80
    learning_rate: float = 0.03
    max_transition: float = 1.5
    seed: int = 11


@dataclass(frozen=True)
class SpanTagger:
    """A BIO tagger: tag 0 is outside, and tags ``2k + 1`` and ``2k + 2`` begin and continue a ``kinds[k]`` span."""

    kinds: Sequence[str]
    weights: Weights
    core: int = 448
    margin: int = 28

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        stream, starts, sizes = _encode_and_pad(texts, self.core, self.margin)
        n_windows = -(-sizes // self.core)
        offsets = ranges(0, n_windows) * self.core
        core_starts = np.repeat(starts, n_windows) + offsets
        remaining = np.repeat(sizes, n_windows) - offsets
        positions, scores = self._contested_scores(stream, core_starts, remaining)
        spans_by_row: list[list[Span]] = [[] for _ in sizes]
        after_gap = np.diff(positions, prepend=-2) > 1
        tags = viterbi_decode(
            Ragged(scores, np.append(np.flatnonzero(after_gap), len(positions))),
            self.weights.transitions,
        )
        kind_ids = (tags - 1) // 2
        run_starts = np.flatnonzero(
            after_gap | (tags % 2 == 1) | (np.diff(kind_ids, prepend=-1) != 0)
        )
        for run_start, length in zip(
            run_starts, np.diff(run_starts, append=len(tags)).tolist()
        ):
            if tags[run_start]:
                row = np.searchsorted(starts, positions[run_start], side="right") - 1
                start = int(positions[run_start] - starts[row])
                spans_by_row[row].append(
                    Span(self.kinds[kind_ids[run_start]], start, start + length)
                )
        return spans_by_row

    def _contested_scores(
        self, stream: np.ndarray, core_starts: np.ndarray, remaining: np.ndarray
    ) -> list[np.ndarray]:
        """Return candidate span positions and their emission scores. All others are provably tagged outside.

        The first pass stores only one value per character, and the few windows with candidates are then rescored.
        """
        is_text = np.arange(self.core) < remaining[:, None]
        score_margins = np.empty(is_text.shape, np.float32)
        for windows, symbols in self._windows(
            stream, core_starts, np.arange(len(core_starts))
        ):
            score_margins[windows] = leads(self.weights, symbols)[self.margin :][
                : self.core
            ].T
        score_margins[~is_text] = _PADDING_SCORE_MARGIN
        is_candidate = (
            candidate_tag_mask(score_margins.ravel(), self.weights.transitions).reshape(
                is_text.shape
            )
            & is_text
        )
        results = [
            (np.zeros(0, int), np.zeros((0, len(self.weights.bias)), np.float32))
        ]
        for windows, symbols in self._windows(
            stream, core_starts, np.flatnonzero(is_candidate.any(axis=1))
        ):
            window, step = np.nonzero(is_candidate[windows])
            scores = compute_emissions(self.weights, symbols)[
                self.margin + step, :, window
            ]
            results.append((core_starts[windows[window]] + step, scores))
        return [np.concatenate(parts) for parts in zip(*results)]

    def _windows(
        self, stream: np.ndarray, core_starts: np.ndarray, indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of window indices with their symbols, including margins, in shape (step, window)."""
        for batch_start in range(0, len(indices), _WINDOW_BATCH_SIZE):
            windows = indices[batch_start : batch_start + _WINDOW_BATCH_SIZE]
            symbols = sliding_window_view(stream, self.core + 2 * self.margin)[
                core_starts[windows] - self.margin
            ]
            yield windows, np.ascontiguousarray(symbols.T)


def train_tagger(
    examples: Sequence[Example],
    kinds: Sequence[str],
    settings: TaggerSettings = TaggerSettings(),
) -> SpanTagger:
    """Train a tagger with Adam on random windows of the examples, oversampling windows centred on a span."""
    rng = np.random.default_rng(settings.seed)
    window_size = settings.training_window
    stream, starts, sizes = _encode_and_pad(
        pa.array([text for text, _ in examples], pa.string()), 1, window_size
    )
    tags = np.zeros(len(stream), np.int16)
    for start, (_, spans) in zip(starts, examples):
        for span in spans:
            tags[start + span.start : start + span.end] = 2 * kinds.index(span.kind) + 2
            tags[start + span.start] -= 1
    if not tags.any():
        raise ValueError("a tagger needs examples with at least one span")
    span_positions = np.flatnonzero(tags)
    all_positions = ranges(starts, sizes)

    weights = _init_weights(rng, 2 * len(kinds) + 1, settings)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, settings.steps + 1):
        centres = np.concatenate(
            [
                rng.choice(pool, settings.batch_windows // 2)
                for pool in (span_positions, all_positions)
            ]
        )
        positions = centres + np.arange(window_size)[:, None] - window_size // 2
        _, gradients = loss_and_gradients(weights, stream[positions], tags[positions])
        grad_norm = (
            np.sqrt(sum(np.square(gradient).sum() for gradient in gradients)) + 1e-9
        )
        learning_rate = settings.learning_rate * min(
            1, step / 10, 2.5 * (1.01 - step / settings.steps)
        )
        for param, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient / grad_norm - first_moment)
            second_moment += 0.02 * (np.square(gradient / grad_norm) - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-5)
        np.clip(
            weights.transitions,
            -settings.max_transition,
            settings.max_transition,
            out=weights.transitions,
        )
    return SpanTagger(tuple(kinds), weights)


def _encode_and_pad(
    texts: pa.Array, core_size: int, margin: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode texts as one symbol stream, padding each to a multiple of ``core_size`` with a margin on both sides.

    Returns the stream, the start offset of each text and the unpadded text lengths.
    """
    raw = Ragged.of_binary(texts)
    lead_bytes = np.frombuffer(
        raw.values.tobytes().translate(_DIGITS_AS_ZERO, _UTF8_CONTINUATION_BYTES),
        np.uint8,
    )
    symbols = Ragged.of_sizes(
        lead_bytes, raw.sizes - raw.count(raw.values & 0xC0 == 0x80)
    )
    padded_sizes = -(-symbols.sizes // core_size) * core_size + margin
    starts = np.cumsum(padded_sizes) - padded_sizes + margin
    stream = np.full(margin + padded_sizes.sum(), PADDING, np.uint8)
    for start, text in zip(starts.tolist(), symbols):
        stream[start : start + len(text)] = text
    return stream, starts, symbols.sizes


def _init_weights(
    rng: np.random.Generator, n_tags: int, settings: TaggerSettings
) -> Weights:
    """Initialize the weights. Letters start with similar embeddings, so the model generalizes to unseen ones."""
    embedding_size = settings.width
    hidden_size = settings.units
    embedding = rng.normal(size=(embedding_size, 256))
    for class_names in (("lower", "accented", "other_script"), ("upper",), ("space",)):
        class_bytes = [byte for name in class_names for byte in CHARACTER_CLASSES[name]]
        embedding[:, class_bytes] = (
            rng.normal(size=(embedding_size, 1)) + 0.05 * embedding[:, class_bytes]
        )
    gates = (
        rng.normal(size=(2, 3 * hidden_size, embedding_size + hidden_size + 1))
        * 0.6
        / np.sqrt(embedding_size + hidden_size)
    )
    gates[:, :hidden_size, -1] = np.linspace(0, 1.2, hidden_size)
    emission = rng.normal(size=(2, n_tags, hidden_size)) * 0.2
    bias = 2 * np.eye(n_tags, 1)
    return Weights(
        *(
            param.astype(np.float32)
            for param in (embedding, gates, emission, bias, np.zeros((n_tags, n_tags)))
        )
    )
