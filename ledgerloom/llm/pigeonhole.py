"""Hamming search over 64-bit fingerprints using the generalised pigeonhole principle (Qin et al., ICDE 2018).

Split the bits into parts and give each part a threshold of at least -1, such that the sum of (threshold + 1)
over all parts equals the maximum distance + 1. Any two fingerprints within that distance are then within the
threshold in at least one part. A fingerprint can therefore skip a part where it has many candidates, at the
cost of a larger search radius in another.
"""

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np

FINGERPRINT_BITS = 64

# Maximum bit width of the histograms used to estimate candidate counts.
CHUNK_BITS = 11

# Each probe shuffles one row, which costs about as much as verifying this many candidates.
PROBE_COST = 16


@dataclass(frozen=True)
class Part:
    """A subset of the fingerprint ``bits``, split into ``chunks``.

    ``shares[c][v, d]`` is the fraction of all fingerprints at Hamming distance d from value v in chunk c.
    """

    bits: np.ndarray
    chunks: list[np.ndarray]
    shares: list[np.ndarray]

    def shares_by_distance(self, bit_matrix: np.ndarray) -> np.ndarray:
        """Estimate each row's Hamming distance distribution within this part, assuming independent chunks."""
        joint, *marginals = (
            fractions[chunk_values(bit_matrix, chunk)]
            for chunk, fractions in zip(self.chunks, self.shares)
        )
        for marginal in marginals:
            joint = np.column_stack(
                [
                    (joint[:, : d + 1] * marginal[:, d::-1]).sum(1)
                    for d in range(joint.shape[1])
                ]
            )
        return joint


def to_bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        fingerprints.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def chunk_values(bit_matrix: np.ndarray, chunk: np.ndarray) -> np.ndarray:
    return bit_matrix[:, chunk] @ (1 << np.arange(len(chunk)))


def split_into_chunks(bits: np.ndarray) -> list[np.ndarray]:
    return np.array_split(bits, -(-len(bits) // CHUNK_BITS))


def to_bit_mask(bits: np.ndarray | tuple[int, ...]) -> np.uint64:
    return np.uint64(sum(1 << int(bit) for bit in bits))


def enumerate_flip_masks(bits: np.ndarray, num_flips: int) -> np.ndarray:
    """Return every mask with exactly ``num_flips`` of the given bit positions set."""
    return np.array(
        [to_bit_mask(flipped_bits) for flipped_bits in combinations(bits, num_flips)],
        np.uint64,
    )


def fractions_by_distance(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """For each chunk value, return the fraction of the histogram at each Hamming distance from 0 to ``max_distance``."""
    values = np.arange(len(histogram), dtype=np.uint64)
    bits = np.arange(len(histogram).bit_length() - 1)
    counts = [
        histogram[values[:, None] ^ enumerate_flip_masks(bits, d)].sum(axis=1)
        for d in range(max_distance + 1)
    ]
    return np.column_stack(counts) / max(histogram.sum(), 1)


def choose_partition_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the cheapest number of parts for uniformly distributed fingerprints. Larger datasets need wider parts."""

    def estimate_cost(num_parts: int) -> float:
        width = FINGERPRINT_BITS // num_parts
        fractions = np.array(
            [[comb(width, d) / 2**width for d in range(max_distance + 1)]]
        )
        return allocate_thresholds(
            [estimate_search_costs(width, num_fingerprints * fractions)] * num_parts
        )[1][0]

    return min(range(1, min(max_distance + 1, FINGERPRINT_BITS) + 1), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, num_fingerprints: int, num_parts: int
) -> list[np.ndarray]:
    """Split the bit positions into evenly sized parts, keeping correlated bits together.

    ``cooccurrence[i, j]`` is the number of fingerprints with both bits i and j set. The grouping concentrates
    skew in a few parts, which the affected fingerprints can skip.
    """
    means = np.diag(cooccurrence) / max(num_fingerprints, 1)
    stddevs = np.sqrt(means * (1 - means)) + 1e-9
    correlation = np.abs(
        cooccurrence / max(num_fingerprints, 1) - np.outer(means, means)
    ) / np.outer(stddevs, stddevs)
    np.fill_diagonal(correlation, 0)
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for size in map(len, np.array_split(unassigned, num_parts)):
        group: list[int] = []
        while len(group) < size:
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(np.array(group))
    return groups


def estimate_search_costs(width: int, candidate_counts: np.ndarray) -> np.ndarray:
    """Estimate a part's search cost at thresholds -1, 0, 1, ... from the candidate count at each distance."""
    probe_counts = np.array(
        [comb(width, d) for d in range(candidate_counts.shape[1])], float
    )
    return np.pad(
        np.cumsum(candidate_counts + PROBE_COST * probe_counts, axis=1),
        ((0, 0), (1, 0)),
    )


def allocate_thresholds(costs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint's cheapest per-part thresholds and their total cost, using dynamic programming.

    ``costs[p][f, u]`` is the cost for fingerprint f of allocating u budget units (threshold u - 1) to part p.
    The last column corresponds to the full budget.
    """
    num_rows, num_choices = costs[0].shape
    min_costs, allocations = costs[0], [np.tile(np.arange(num_choices), (num_rows, 1))]
    for cost in costs[1:]:
        options = [
            min_costs[:, units::-1] + cost[:, : units + 1]
            for units in range(num_choices)
        ]
        allocations.append(
            np.column_stack([option.argmin(axis=1) for option in options])
        )
        min_costs = np.column_stack([option.min(axis=1) for option in options])
    remaining_budget = np.full(num_rows, num_choices - 1)
    thresholds = []
    for allocation in reversed(allocations):
        units = allocation[np.arange(num_rows), remaining_budget]
        thresholds.insert(0, units - 1)
        remaining_budget -= units
    return np.column_stack(thresholds), min_costs[:, -1]


def choose_thresholds(
    fingerprints: np.ndarray, parts: list[Part], total_count: int
) -> np.ndarray:
    """Choose each fingerprint's per-part thresholds from its estimated candidates among ``total_count`` fingerprints."""
    bit_matrix = to_bit_matrix(fingerprints)
    return allocate_thresholds(
        [
            estimate_search_costs(
                len(part.bits), total_count * part.shares_by_distance(bit_matrix)
            )
            for part in parts
        ]
    )[0]
