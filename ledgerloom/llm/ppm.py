"""Byte-level prediction by partial matching (PPM) with escape method C, full exclusion and static counts.

Each byte is coded in the longest context in which it was observed. Every longer known context costs an escape
and excludes its own bytes from the lower orders. An n-gram packs a context and its next byte into one integer.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ledgerloom.llm.batches import flatten_to_bytes

MAX_ORDER = 6

# Pads the context at the start of a text. This byte never occurs in valid UTF-8.
START_BYTE = 0xFF


@dataclass(frozen=True)
class Costs:
    """Lookup table from sorted ``keys`` to code lengths in ``bits``. A final sentinel key keeps searches in bounds."""

    keys: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, probabilities: np.ndarray) -> "Costs":
        return cls(
            np.append(keys, np.iinfo(np.int64).max),
            np.append(-np.log2(probabilities), 0),
        )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys that were found and their code lengths, with 0 for missing keys."""
        indices = self.keys.searchsorted(keys)
        found = self.keys[indices] == keys
        return found, self.bits[indices] * found


@dataclass(frozen=True)
class ContextTree:
    """Code lengths of observed n-grams and of context escapes, indexed by context depth starting at 0."""

    symbols: list[Costs]
    escapes: list[Costs]

    @classmethod
    def of(cls, ngrams: np.ndarray, counts: np.ndarray, order: int) -> "ContextTree":
        """Build the tree from highest-order n-gram counts, summing them to get the lower-order counts.

        After an escape, the shorter context's probabilities are renormalized over the non-excluded bytes.
        The factor is the same for all of those bytes, so it is folded into the escape cost.
        """
        symbols: list[Costs] = []
        escapes: list[Costs] = []
        for depth in range(order + 1):
            unique_ngrams, ngram_indices = np.unique(
                _last_bytes(ngrams, depth + 1), return_inverse=True
            )
            ngram_counts = np.bincount(ngram_indices, counts)
            contexts, context_indices, distinct_counts = np.unique(
                unique_ngrams >> 8, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_indices, ngram_counts) + distinct_counts
            backoff_probs = (
                np.exp2(-symbols[-1].find(_last_bytes(unique_ngrams, depth))[1])
                if depth
                else np.full(len(unique_ngrams), 1 / 256)
            )
            symbols.append(
                Costs.of(unique_ngrams, ngram_counts / totals[context_indices])
            )
            escapes.append(
                Costs.of(
                    contexts,
                    distinct_counts
                    / totals
                    / (1 - np.bincount(context_indices, backoff_probs)),
                )
            )
        return cls(symbols, escapes)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of the last byte of each n-gram."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth in reversed(range(len(self.symbols))):
            suffixes = _last_bytes(ngrams[pending], depth + 1)
            found, cost = self.symbols[depth].find(suffixes)
            bits[pending] += cost
            pending = pending[~found]
            bits[pending] += self.escapes[depth].find(suffixes[~found] >> 8)[1]
        bits[pending] += 8
        return bits


def extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram of ``order + 1`` bytes ending at each byte position, along with the text offsets."""
    data, offsets = flatten_to_bytes(texts)
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    ngrams = _last_bytes(np.ndarray(len(data), ">i8", padded, strides=1), order + 1)
    for position in range(order):
        indices = offsets[:-1][np.diff(offsets) > position] + position
        ngrams[indices] |= int.from_bytes(
            bytes([START_BYTE] * (order - position))
        ) << 8 * (position + 1)
    return ngrams, offsets


def text_code_lengths(
    texts: pa.Array, trees: list[ContextTree], order: int
) -> np.ndarray:
    """Return the total code length in bits of each text under each tree, looking up each distinct n-gram once."""
    ngrams, offsets = extract_ngrams(texts, order)
    encoded = pa.array(ngrams).dictionary_encode()
    unique_ngrams = encoded.dictionary.to_numpy()
    ngram_indices = encoded.indices.to_numpy().astype(np.intp)
    sort_order = np.argsort(unique_ngrams)
    is_nonempty = np.diff(offsets) > 0
    costs = np.empty(len(unique_ngrams))
    bits = np.zeros((len(texts), len(trees)))
    for tree_index, tree in enumerate(trees):
        costs[sort_order] = tree.code_lengths(unique_ngrams[sort_order])
        bits[is_nonempty, tree_index] = np.add.reduceat(
            costs[ngram_indices], offsets[:-1][is_nonempty]
        )
    return bits


def _last_bytes(ngrams: np.ndarray, num_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * num_bytes) - 1)
