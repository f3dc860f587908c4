"""Vocabulary-independent features of each line of text and its neighboring lines."""

from collections.abc import Iterator
from itertools import islice
from operator import eq
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np

from ledgerloom.llm.batches import lengths_to_offsets

# Each line gets one feature for the fraction of its bytes in each group, plus one for all remaining bytes.
BYTE_GROUPS = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " \t\r\n",
    ".,;:?",
    "!",
    "|",
    "#*$%&<>",
    "\"'()-",
    "=_/\\{}[]",
)

_NUM_WORD_FEATURES = 7
NUM_FEATURES = len(BYTE_GROUPS) + 1 + _NUM_WORD_FEATURES

# Lines per batch. Bounds working memory for texts with very many short lines.
_LINES_AT_ONCE = 1 << 15

_BYTE_TO_GROUP = np.array(
    [
        next(
            (i for i, group in enumerate(BYTE_GROUPS) if chr(byte) in group),
            len(BYTE_GROUPS),
        )
        for byte in range(256)
    ],
    np.uint8,
)


class LineFeatures(NamedTuple):
    """Per-line ``features`` and ``sizes`` for a batch of texts, with the number of lines per text in ``counts``."""

    features: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray

    def in_context(self) -> np.ndarray:
        """Return the design matrix: intercept, line features, deltas to each neighbor and missing-neighbor count."""
        return np.column_stack(
            [self.alone(), *self._surroundings(self.features, self.features)]
        )

    def weighted(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``in_context() @ weights`` without materializing the wide design matrix."""
        line_scores, *neighbor_scores = (
            weights[1:-1].reshape(3, NUM_FEATURES) @ self.features.T
        )
        prev_deltas, next_deltas, missing_neighbors = self._surroundings(
            *neighbor_scores
        )
        return (
            weights[0]
            + line_scores
            + prev_deltas
            + next_deltas
            + weights[-1] * missing_neighbors
        )

    def alone(self) -> np.ndarray:
        return np.column_stack([np.ones(len(self.sizes)), self.features])

    def mean_by_size(self, values: np.ndarray) -> np.ndarray:
        """Return the mean of the per-line ``values`` for each text, weighted by line size."""
        starts = lengths_to_offsets(self.counts)[:-1]
        return np.add.reduceat(values * self.sizes, starts) / np.add.reduceat(
            self.sizes, starts
        )

    def _surroundings(
        self, values_for_prev: np.ndarray, values_for_next: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        offsets = lengths_to_offsets(self.counts)
        first_lines = offsets[:-1]
        last_lines = offsets[1:] - 1
        prev_deltas = np.roll(values_for_prev, 1, axis=0) - values_for_prev
        next_deltas = np.roll(values_for_next, -1, axis=0) - values_for_next
        prev_deltas[first_lines] = next_deltas[last_lines] = 0
        return prev_deltas, next_deltas, np.bincount(np.append(first_lines, last_lines))


def extract_line_features(texts: list[str]) -> LineFeatures:
    """Split each text on ``\\n`` and compute the features of each line.

    An empty text has one empty line. A line's size is its number of code points plus one for the line ending.
    """
    counts = np.array([text.count("\n") + 1 for text in texts], int)
    features = np.empty((counts.sum(), NUM_FEATURES))
    sizes = np.empty(counts.sum(), int)
    flagged_lines = _iter_lines_with_repeat_flag(texts)
    for start in range(0, len(sizes), _LINES_AT_ONCE):
        lines, repeat_flags = zip(*islice(flagged_lines, _LINES_AT_ONCE))
        batch_slice = slice(start, start + len(lines))
        features[batch_slice] = np.hstack(
            [
                np.sqrt(_byte_group_fractions(lines)),
                list(map(_word_features, lines, repeat_flags)),
            ]
        )
        sizes[batch_slice] = [len(line) + 1 for line in lines]
    return LineFeatures(features, sizes, counts)


def _iter_lines_with_repeat_flag(texts: list[str]) -> Iterator[tuple[str, bool]]:
    """Yield each line with a flag for whether it duplicates an earlier line of the same text."""
    for text in texts:
        seen = set()
        for line in text.split("\n"):
            yield line, line in seen
            seen.add(line)


def _word_features(line: str, is_repeat: bool) -> tuple[float, ...]:
    words = line.split()
    if not words:
        return (0.0,) * _NUM_WORD_FEATURES
    return (
        len(words) / (len(words) + 20),
        min(len(line) / len(words), 20) / 20,
        1 - len(set(words)) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        words[0][0].isupper(),
        words[-1][-1] in '.?"”。',
        is_repeat,
    )


def _byte_group_fractions(lines: tuple[str, ...]) -> np.ndarray:
    data = np.frombuffer("\n".join([*lines, ""]).encode(), np.uint8)
    sizes = np.diff(np.flatnonzero(data == ord("\n")), prepend=-1)
    num_groups = len(BYTE_GROUPS) + 1
    bin_indices = np.repeat(np.arange(len(sizes)) * num_groups, sizes)
    bin_indices += _BYTE_TO_GROUP[data]
    return (
        np.bincount(bin_indices, minlength=len(sizes) * num_groups).reshape(
            -1, num_groups
        )
        / sizes[:, None]
    )
