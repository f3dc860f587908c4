"""Vectorized byte-pair encoding (BPE) merges for batches of words stored as flat symbol arrays."""

import heapq
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np

from ledgerloom.llm.batches import lengths_to_offsets

# Placeholder for a symbol that was merged into the preceding one.
MERGED = -1

# The vectorized path takes one pass per merge, so its cost is quadratic in word length. Words longer than this
# are split at boundaries that no piece can span; segments that are still too long use an equivalent heap-based merge.
LONG_WORD_THRESHOLD = 512


@dataclass(frozen=True)
class MergeTable:
    """BPE merge lookup table: the sorted symbol ``pairs``, the ``pieces`` they merge into, and each piece's rank.

    The last symbol in ``ranks`` is a sentinel for "no piece". It has the lowest priority and never merges.
    ``neighbours`` holds the character pairs that are adjacent in at least one piece.
    """

    pairs: np.ndarray
    pieces: np.ndarray
    ranks: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def of(cls, ids: dict[str, int], scores: list[float]) -> "MergeTable":
        """Build the table. Two pieces merge if their concatenation is also a piece; higher scores merge first."""
        merges = sorted(
            (ids[piece[:split]] << 32 | ids[piece[split:]], piece_id)
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        )
        pairs, pieces = zip(*merges, (np.iinfo(np.int64).max, len(scores)))
        _, ranks = np.unique(-np.array([*scores, -np.inf]), return_inverse=True)
        adjacent_pairs = [
            ids[a] << 32 | ids[b]
            for piece in ids
            for a, b in pairwise(piece)
            if a in ids and b in ids
        ]
        return cls(
            np.array(pairs),
            np.array(pieces, np.int32),
            ranks,
            np.unique(adjacent_pairs),
        )

    @property
    def nothing(self) -> int:
        return len(self.ranks) - 1

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the piece that each pair merges into, or the ``nothing`` sentinel if there is none."""
        pairs = np.int64(left) << 32 | right
        indices = self.pairs.searchsorted(pairs)
        return np.where(
            self.pairs[indices] == pairs, self.pieces[indices], self.nothing
        )

    def may_span(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each character pair occurs in at least one piece."""
        pairs = np.int64(left) << 32 | right
        return (
            self.neighbours.take(self.neighbours.searchsorted(pairs), mode="clip")
            == pairs
        )


def merge_words(
    symbols: np.ndarray, lengths: np.ndarray, table: MergeTable
) -> np.ndarray:
    """Apply merges within each word until none remain. Each piece is stored at the position of its first symbol."""
    result = np.empty_like(symbols)
    offsets = lengths_to_offsets(lengths)
    if lengths.max(initial=0) > LONG_WORD_THRESHOLD:
        is_boundary = np.pad(~table.may_span(symbols[:-1], symbols[1:]), 1)
        is_boundary[offsets] = True
        offsets = np.flatnonzero(is_boundary)
        lengths = np.diff(offsets)
    is_short = lengths <= LONG_WORD_THRESHOLD
    in_short_word = np.repeat(is_short, lengths)
    result[in_short_word] = _merge_vectorized(
        symbols[in_short_word], lengths[is_short], table
    )
    for word_index in np.flatnonzero(~is_short):
        span = slice(offsets[word_index], offsets[word_index + 1])
        result[span] = _merge_with_heap(symbols[span], table)
    return result


def _merge_vectorized(
    symbols: np.ndarray, lengths: np.ndarray, table: MergeTable
) -> np.ndarray:
    """Merge the leftmost best-ranked pair of every word in each pass, dropping consumed symbols and finished words."""
    result = np.full(len(symbols) + 1, MERGED, symbols.dtype)
    # Terminate each word with a sentinel that never merges. Sentinels map to the extra slot at the end of the result.
    ends = lengths_to_offsets(lengths)[1:]
    output_positions = np.insert(
        np.arange(len(symbols), dtype=np.int32), ends, len(symbols)
    )
    symbols = np.insert(symbols, ends, table.nothing)
    lengths = lengths + 1
    candidates = table.join(symbols, np.roll(symbols, -1))
    shifted_ranks = table.ranks << 32
    while len(lengths):
        rank_position_keys = shifted_ranks[candidates] | np.arange(len(symbols))
        best_positions = (
            np.minimum.reduceat(rank_position_keys, lengths_to_offsets(lengths)[:-1])
            & 0xFFFFFFFF
        )
        has_merge = candidates[best_positions] != table.nothing
        is_active = np.repeat(has_merge, lengths)
        finished = np.flatnonzero(~is_active)
        result[output_positions[finished]] = symbols[finished]
        merge_positions = best_positions[has_merge]
        symbols[merge_positions] = candidates[merge_positions]
        is_active[merge_positions + 1] = False
        merge_positions -= lengths_to_offsets(np.where(has_merge, 1, lengths))[:-1][
            has_merge
        ]
        active = np.flatnonzero(is_active)
        symbols = symbols[active]
        candidates = candidates[active]
        output_positions = output_positions[active]
        lengths = lengths[has_merge] - 1
        for left in (merge_positions - 1, merge_positions):
            candidates[left] = table.join(symbols[left], symbols[left + 1])
    return result[:-1]


def _merge_with_heap(word: np.ndarray, table: MergeTable) -> list[int]:
    symbols = [*word.tolist(), table.nothing]
    candidates = table.join(word, np.append(word[1:], table.nothing)).tolist()
    prev_pos = list(range(-1, len(word)))
    next_pos = list(range(1, len(word) + 2))
    # Cache lookups: words this long mostly repeat a few pairs, and scalar lookups in the table's arrays are slow.
    ranks = table.ranks.tolist()
    cached_join = cache(lambda left, right: int(table.join(left, right)))
    heap = [
        ranks[piece] << 32 | pos
        for pos, piece in enumerate(candidates)
        if piece != table.nothing
    ]
    heapq.heapify(heap)
    while heap:
        rank, pos = divmod(heapq.heappop(heap), 1 << 32)
        if symbols[pos] == MERGED or ranks[candidates[pos]] != rank:
            continue
        symbols[pos], symbols[next_pos[pos]] = candidates[pos], MERGED
        next_pos[pos] = next_pos[next_pos[pos]]
        prev_pos[next_pos[pos]] = pos
        for left in (prev_pos[pos], pos) if pos else (pos,):
            candidates[left] = cached_join(symbols[left], symbols[next_pos[left]])
            if candidates[left] != table.nothing:
                heapq.heappush(heap, ranks[candidates[left]] << 32 | left)
    return symbols[:-1]
