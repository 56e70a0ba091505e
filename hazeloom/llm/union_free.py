"""Inference and alignment of union-free regular expressions over the tokens inside one element type.

An expression is a sequence of groups. A group is a sequence of tokens that may repeat as a whole, and any token
may be optional. Each token appears at most once, so an expression is never longer than its alphabet.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from difflib import SequenceMatcher
from typing import NamedTuple


class Token(NamedTuple):
    label: str
    optional: bool = False


class Group(NamedTuple):
    tokens: tuple[Token, ...]
    repeated: bool = False


Expression = tuple[Group, ...]


def fold(labels: Sequence[str]) -> Expression:
    """Infer an expression from one token stream, collapsing segments with recurring tokens into repeated groups."""
    groups = []
    for start, stop in _segment_labels(labels, []):
        segment = list(labels[start:stop])
        unique_labels = list(dict.fromkeys(segment))
        is_irregular = segment != unique_labels * (len(segment) // len(unique_labels))
        groups.append(
            Group(
                tuple(Token(label, is_irregular) for label in unique_labels),
                len(segment) > 1,
            )
        )
    return tuple(groups)


@functools.lru_cache(maxsize=1 << 12)
def align(wrapper: Expression, sample: Expression) -> Expression:
    """Generalize ``wrapper`` so that it also matches everything ``sample`` matches.

    A mismatched token is treated as a repetition if it occurs elsewhere in the other expression, and as optional
    otherwise.
    """
    sequences = [
        [token for group in expr for token in group.tokens]
        for expr in (wrapper, sample)
    ]
    matcher = SequenceMatcher(
        None, *([token.label for token in seq] for seq in sequences), autojunk=False
    )
    merged: list[Token] = []
    index_maps: list[list[int]] = [[], []]
    for *starts, length in matcher.get_matching_blocks():
        for seq, index_map, start in zip(sequences, index_maps, starts):
            for token in seq[len(index_map) : start]:
                index_map.append(len(merged))
                merged.append(Token(token.label, optional=True))
        for wrapper_token, sample_token in zip(
            *(seq[start : start + length] for seq, start in zip(sequences, starts))
        ):
            for index_map in index_maps:
                index_map.append(len(merged))
            merged.append(
                Token(
                    wrapper_token.label, wrapper_token.optional or sample_token.optional
                )
            )

    repeats = []
    for expr, index_map in zip((wrapper, sample), index_maps):
        offset = 0
        for group in expr:
            if group.repeated:
                repeats.append(
                    (index_map[offset], index_map[offset + len(group.tokens) - 1] + 1)
                )
            offset += len(group.tokens)
    groups = []
    for start, stop in _segment_labels([token.label for token in merged], repeats):
        tokens, inner_repeats = merged[start:stop], {
            repeat for repeat in repeats if start <= repeat[0] < stop
        }
        labels = dict.fromkeys(token.label for token in tokens)
        if len(labels) < len(tokens) or inner_repeats - {(start, stop)}:
            tokens = [Token(label, optional=True) for label in labels]
        groups.append(Group(tuple(tokens), bool(inner_repeats) or stop - start > 1))
    return tuple(groups)


def written(expression: Expression) -> str:
    """Serialize an expression to a string such as ``<h1> <figure>? ( <h2>? <p>? )+``."""
    parts = []
    for group in expression:
        tokens = " ".join(
            f"<{token.label}>{'?' * token.optional}" for token in group.tokens
        )
        parts.append(f"( {tokens} )+" if group.repeated else tokens)
    return " ".join(parts)


@functools.lru_cache(maxsize=1 << 12)
def from_written(text: str) -> Expression:
    groups, tokens, in_repeat = [], [], False
    for part in text.split():
        if part.startswith("<"):
            tokens.append(Token(part[1 : part.rindex(">")], part.endswith("?")))
        in_repeat = part == "(" or (in_repeat and part != ")+")
        if not in_repeat:
            groups.append(Group(tuple(tokens), part == ")+"))
            tokens = []
    return tuple(groups)


def _segment_labels(
    labels: Sequence[str], repeats: Sequence[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Partition labels into the smallest segments that neither separate equal labels nor split a repeated range."""
    label_ends = {label: index + 1 for index, label in enumerate(labels)}
    min_stops = [label_ends[label] for label in labels]
    for start, stop in repeats:
        min_stops[start] = max(min_stops[start], stop)
    segments, start, stop = [], 0, 0
    for index, min_stop in enumerate(min_stops, 1):
        stop = max(stop, min_stop)
        if stop == index:
            segments.append((start, stop))
            start = stop
    return segments
