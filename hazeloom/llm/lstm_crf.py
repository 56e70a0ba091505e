"""A small bidirectional LSTM with a linear-chain CRF: emission scores, gradients and Viterbi decoding.

Input symbols have shape (step, window), and both directions are computed in the same vectorized operations.
The input gate is one minus the forget gate, which is cheaper and performs equally well (Greff et al., 2017).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hazeloom.llm.ragged import Ragged


class Weights(NamedTuple):
    embedding: np.ndarray  # (embed_dim, symbol)
    gates: (
        np.ndarray
    )  # (direction, 3 * units, embed_dim + units + 1): forget gate, output gate, cell candidate
    emission: np.ndarray  # (direction, tag, units)
    bias: np.ndarray  # (tag, 1)
    transitions: np.ndarray  # (from tag, to tag)


class _StepState(NamedTuple):
    inputs: np.ndarray
    gates: np.ndarray
    old_cell: np.ndarray
    squashed_cell: np.ndarray
    hidden: np.ndarray


def compute_emissions(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Return the emission scores with shape (step, tag, window)."""
    return _collect_emissions(
        weights, _run_bilstm(weights, symbols, remember=False), symbols.shape
    )


def leads(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Return the score margin of the best nonzero tag over tag 0, with shape (step, window)."""
    emission, bias = weights.emission, weights.bias
    relative = weights._replace(
        emission=emission[:, 1:] - emission[:, :1], bias=bias[1:] - bias[:1]
    )
    margins = np.empty(symbols.shape, bias.dtype)
    for t, t_rev, scores in _iter_emissions(
        relative, _run_bilstm(weights, symbols, remember=False), symbols.shape
    ):
        margins[t], margins[t_rev] = np.maximum.reduce(scores, axis=1)
    return margins


def loss_and_gradients(
    weights: Weights, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Compute the negative log-likelihood of the tag sequences and its gradients by backpropagation through time."""
    steps = list(_run_bilstm(weights, symbols, remember=True))
    loss, d_scores, d_transitions = _crf_gradients(
        _collect_emissions(weights, steps, symbols.shape), weights.transitions, tags
    )
    d_output = _stack_bidirectional(d_scores)
    d_hidden_from_output = np.matmul(
        weights.emission.transpose(0, 2, 1), d_output
    ).transpose(0, 2, 1, 3)
    embed_dim = len(weights.embedding)
    gates_transposed = weights.gates.transpose(0, 2, 1)
    d_gates = np.zeros_like(weights.gates)
    d_emission = np.zeros_like(weights.emission)
    d_embedded = np.empty((embed_dim, len(steps), 2, symbols.shape[1]), d_scores.dtype)
    d_hidden = d_cell = 0
    for t, step in reversed(list(enumerate(steps))):
        forget_gate, output_gate, candidate = step.gates
        d_hidden = d_hidden + d_hidden_from_output[t]
        d_cell = d_cell + d_hidden * output_gate * (1 - step.squashed_cell**2)
        d_preact = 2 * step.gates * (1 - step.gates)
        d_preact[0] *= d_cell * (step.old_cell - candidate)
        d_preact[1] *= d_hidden * step.squashed_cell
        d_preact[2] = d_cell * (1 - forget_gate) * (1 - candidate**2)
        d_preact = d_preact.reshape(-1, *step.hidden.shape[1:]).transpose(1, 0, 2)
        d_gates += d_preact @ step.inputs.transpose(1, 2, 0)
        d_emission += d_output[t] @ step.hidden.transpose(1, 2, 0)
        d_inputs = (gates_transposed @ d_preact).transpose(1, 0, 2)
        d_embedded[:, t], d_hidden, d_cell = (
            d_inputs[:embed_dim],
            d_inputs[embed_dim:-1],
            d_cell * forget_gate,
        )
    symbol_ids = _stack_bidirectional(symbols).ravel().astype(np.intp)
    d_embedding = np.array(
        [
            np.bincount(symbol_ids, row.ravel(), weights.embedding.shape[1])
            for row in d_embedded
        ]
    )
    return loss, Weights(
        d_embedding,
        d_gates,
        d_emission,
        d_scores.sum(axis=(0, 2))[:, None],
        d_transitions,
    )


def candidate_tag_mask(margins: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where the Viterbi path may have a nonzero tag.

    ``margins`` holds the score margin of the best nonzero tag over tag 0 at each position. A run of nonzero
    tags is on the Viterbi path only if it scores at least as high as tag 0 would over the same positions.
    """
    slack = float(transitions.max() - transitions[0, 0])
    cumulative_gain, suffix_max, prefix_min = _empty_aligned(
        (3, len(margins) + 1), np.dtype(float)
    )
    cumulative_gain[0], cumulative_gain[1:] = 0, margins + slack
    np.cumsum(cumulative_gain, out=cumulative_gain)
    np.maximum.accumulate(cumulative_gain[::-1], out=suffix_max[::-1])
    np.minimum.accumulate(cumulative_gain, out=prefix_min)
    suffix_max += slack
    return suffix_max[1:] >= prefix_min[:-1]


def viterbi_decode(scores: Ragged, transitions: np.ndarray) -> np.ndarray:
    """Run batched Viterbi decoding on rows of (position, tag) scores, assuming tag 0 before and after each row."""
    order = np.argsort(-scores.sizes)
    starts = scores.bounds[order]
    sizes = scores.sizes[order]
    active_counts = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)))
    best_scores = transitions[0] + scores.values[starts]
    backpointers = np.zeros(scores.values.shape, np.int8)
    for t, count in enumerate(active_counts[1:], 1):
        path_scores = best_scores[:count, :, None] + transitions
        backpointers[starts[:count] + t] = path_scores.argmax(axis=1)
        best_scores[:count] = (
            path_scores.max(axis=1) + scores.values[starts[:count] + t]
        )
    current_tags = (best_scores + transitions[:, 0]).argmax(axis=1)
    tags = np.zeros(len(scores.values), np.int8)
    for t, count in reversed(list(enumerate(active_counts))):
        tags[starts[:count] + t] = current_tags[:count]
        current_tags[:count] = backpointers[starts[:count] + t, current_tags[:count]]
    return tags


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def _empty_aligned(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialized, cache-line-aligned array. NumPy's default alignment slows wide SIMD instructions."""
    return np.frombuffer(
        pa.allocate_buffer(math.prod(shape) * dtype.itemsize), dtype
    ).reshape(shape)


def _run_bilstm(
    weights: Weights, symbols: np.ndarray, remember: bool
) -> Iterator[_StepState]:
    """Yield the state at each time step. Unless ``remember`` is set, buffers are reused to stay in the CPU cache."""
    embed_dim = len(weights.embedding)
    units = weights.emission.shape[2]
    dtype = weights.gates.dtype
    shape = (2, symbols.shape[1])
    half = np.array(0.5, dtype)
    hidden = cell = np.zeros((units, *shape), dtype)
    for t, step_symbols in enumerate(_stack_bidirectional(symbols)):
        prev_hidden, prev_cell = hidden, cell
        if remember or t == 0:
            inputs = _empty_aligned((embed_dim + units + 1, *shape), dtype)
            gates, (cell, cell_tanh, hidden) = _empty_aligned(
                (2, 3, units, *shape), dtype
            )
            embedded, recurrent, inputs[-1] = (
                inputs[:embed_dim],
                inputs[embed_dim:-1],
                1,
            )
            inputs_by_direction = inputs.transpose(1, 0, 2)
            preact = gates.reshape(-1, *shape).transpose(1, 0, 2)
            sigmoid_gates, (forget_gate, output_gate, candidate) = gates[:2], gates
        weights.embedding.take(step_symbols, axis=1, out=embedded, mode="wrap")
        np.copyto(recurrent, prev_hidden)
        np.matmul(weights.gates, inputs_by_direction, out=preact)
        np.tanh(gates, out=gates)
        sigmoid_gates *= half
        sigmoid_gates += half
        np.subtract(prev_cell, candidate, out=cell)
        cell *= forget_gate
        cell += candidate
        np.multiply(output_gate, np.tanh(cell, out=cell_tanh), out=hidden)
        yield _StepState(inputs, gates, prev_cell, cell_tanh, hidden)


def _iter_emissions(
    weights: Weights, steps: Iterable[_StepState], shape: tuple[int, int]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the scores of two positions per step once the directions meet. The next step overwrites the buffer."""
    seq_len, num_windows = shape
    *partial_scores, bias, scores = _empty_aligned(
        ((seq_len + 1) // 2 + 2, 2, len(weights.bias), num_windows), weights.bias.dtype
    )
    bias[:] = weights.bias
    for t, step in enumerate(steps):
        t_rev = seq_len - 1 - t
        hidden = step.hidden.transpose(1, 0, 2)
        if t <= t_rev:
            np.matmul(weights.emission, hidden, out=partial_scores[t][::-1])
        if t >= t_rev:
            np.matmul(weights.emission, hidden, out=scores)
            scores += partial_scores[t_rev]
            scores += bias
            yield t, t_rev, scores


def _collect_emissions(
    weights: Weights, steps: Iterable[_StepState], shape: tuple[int, int]
) -> np.ndarray:
    emissions = np.empty((shape[0], len(weights.bias), shape[1]), weights.bias.dtype)
    for t, t_rev, scores in _iter_emissions(weights, steps, shape):
        emissions[t], emissions[t_rev] = scores
    return emissions


def _crf_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its emission and transition gradients with the scaled forward-backward algorithm.

    Each gradient is the expected count minus the observed count.
    """
    scores = scores - scores.max(axis=1, keepdims=True)
    likelihoods = np.exp(np.maximum(scores, -30))
    exp_trans = np.exp(transitions)
    forward = np.empty_like(scores)
    backward = np.ones_like(scores)
    scales = np.empty_like(scores[:, :1])
    for t in range(len(scores)):
        unscaled = likelihoods[t] * (exp_trans.T @ forward[t - 1] if t else 1)
        scales[t] = unscaled.sum(axis=0)
        forward[t] = unscaled / scales[t]
    d_exp_trans = np.zeros_like(transitions)
    for t in range(len(scores) - 1, 0, -1):
        weighted_backward = likelihoods[t] * backward[t] / scales[t]
        backward[t - 1] = exp_trans @ weighted_backward
        d_exp_trans += forward[t - 1] @ weighted_backward.T
    observed = tags[:, None] == np.arange(len(exp_trans))[:, None]
    trans_counts = np.bincount(
        (tags[:-1] * len(exp_trans) + tags[1:]).ravel(), minlength=exp_trans.size
    ).reshape(exp_trans.shape)
    loss = (
        np.log(scales).sum()
        - scores[observed].sum()
        - (trans_counts * transitions).sum()
    )
    return (
        float(loss),
        forward * backward - observed,
        d_exp_trans * exp_trans - trans_counts,
    )
