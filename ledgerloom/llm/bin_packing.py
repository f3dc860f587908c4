"""Best-fit decreasing bin packing for a single partition, and a lower bound on the optimal bin count."""

from bisect import bisect_left, insort

import numpy as np

from ledgerloom.llm.batches import lengths_to_offsets

# Number of rounding functions to try. For larger k they are close to the identity.
_ROUNDINGS = 32


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign items, longest first, to the tightest-fitting bin. A bin's ID is the index of its first item."""
    order = np.argsort(-lengths, kind="stable")
    bin_ids = np.empty(len(lengths), np.int64)
    open_bins: list[tuple[int, int]] = []
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_index = bisect_left(open_bins, (length, 0))
        remaining, bin_id = (
            open_bins.pop(best_fit_index)
            if best_fit_index < len(open_bins)
            else (capacity, item)
        )
        bin_ids[item] = bin_id
        if remaining > length:
            insort(open_bins, (remaining - length, bin_id))
    return bin_ids


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins in any packing (Fekete and Schepers, 2001).

    A dual feasible function transforms sizes so that any items that fit in a bin still do, so the sum of the
    transformed sizes bounds the bin count. Two families are composed: one drops items below a threshold and assigns
    a full bin to items that leave less free space than the threshold; the other rounds sizes to multiples of 1/k of a bin.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    thresholds = np.append(sizes[2 * sizes <= capacity], [0, (capacity + 1) // 2])
    small_end = np.searchsorted(sizes, thresholds)
    large_start = np.searchsorted(sizes, capacity - thresholds, "right")
    full_bin_counts = len(lengths) - lengths_to_offsets(counts)[large_start]

    def compute_bound(transformed_sizes: np.ndarray, transformed_capacity: int) -> int:
        prefix_sums = lengths_to_offsets(transformed_sizes * counts)
        return int(
            (
                full_bin_counts
                - (prefix_sums[small_end] - prefix_sums[large_start])
                // transformed_capacity
            ).max()
        )

    def round_sizes(k: int) -> np.ndarray:
        quotient, remainder = np.divmod((k + 1) * sizes, capacity)
        return np.where(remainder == 0, k * sizes, quotient * capacity)

    return max(
        compute_bound(sizes, capacity),
        *(compute_bound(round_sizes(k), k * capacity) for k in range(1, _ROUNDINGS + 1))
    )
