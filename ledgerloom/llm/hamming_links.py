"""Link fingerprints within a Hamming distance without comparing or enumerating all pairs.

Each fingerprint is a member of one bucket per bit partition and probes the buckets within its threshold for
that partition. Spark shuffles the entries by bucket, and each task checks a bucket's probes against its members.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import pigeonhole
from ledgerloom.llm.batches import lengths_to_offsets
from ledgerloom.llm.pigeonhole import (
    FINGERPRINT_BITS,
    Part,
    to_bit_matrix,
    choose_thresholds,
    chunk_values,
    enumerate_flip_masks,
    to_bit_mask,
)
from ledgerloom.operators.joins import skewed_lookup
from ledgerloom.storage.scratch import materialize

# A bucket with more entries than this is treated as oversized.
BUCKET_LIMIT = 4096

_ENTRY_SCHEMA = "bucket long, fingerprint long, is_member boolean, is_probe boolean"
_BATCH_ROWS = 1 << 18


def link_fingerprints(
    fingerprints: DataFrame, distance: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within ``distance`` bits.

    ``fingerprints`` must be a materialized column of distinct values. Oversized buckets lose no links: their
    fingerprints fall back to a meet-in-the-middle search over all 64 bits, where the distance alone bounds
    the bucket size.
    """
    num_fingerprints = fingerprints.count()
    parts = plan_bit_partitions(fingerprints, num_fingerprints, distance)
    entries = _expand_to_bucket_entries(
        fingerprints,
        lambda values: _pigeonhole_entries(values, parts, num_fingerprints),
    )
    entries = materialize(entries, "hamming-entries")
    bucket_sizes = entries.groupBy("bucket").agg(
        F.count("*").alias("entries"), F.bool_or("is_probe").alias("is_probed")
    )
    oversized_buckets = materialize(
        bucket_sizes.where(F.col("entries") > bucket_limit).drop("entries"),
        "crowded-buckets",
    )
    if not oversized_buckets.isEmpty():
        flagged_entries = skewed_lookup(entries, oversized_buckets, "bucket")
        fallback_fingerprints = (
            flagged_entries.where("is_probed").select("fingerprint").distinct()
        )
        fallback_entries = _expand_to_bucket_entries(
            fallback_fingerprints,
            lambda values: _meet_in_middle_entries(values, distance),
        )
        entries = (
            flagged_entries.where("is_probed IS NULL")
            .drop("is_probed")
            .unionByName(fallback_entries)
        )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_buckets(batches):
            yield pa.record_batch(
                list(_to_star_edges(*_find_close_pairs(batch, distance))), ["a", "b"]
            )

    return (
        entries.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(verify_candidates, "a long, b long")
    )


def plan_bit_partitions(
    fingerprints: DataFrame, num_fingerprints: int, distance: int
) -> list[Part]:
    """Group the bits by correlation and build a value histogram over all fingerprints for each group's chunks."""

    def count_bit_pairs(bits: np.ndarray) -> np.ndarray:
        float_bits = bits.astype(float)
        return (float_bits.T @ float_bits).astype(np.int64).ravel()

    cooccurrence = _sum_counters(
        fingerprints, count_bit_pairs, FINGERPRINT_BITS * FINGERPRINT_BITS
    ).reshape(FINGERPRINT_BITS, FINGERPRINT_BITS)
    groups = pigeonhole.group_correlated_bits(
        cooccurrence,
        num_fingerprints,
        pigeonhole.choose_partition_count(num_fingerprints, distance),
    )
    chunks_by_group = [pigeonhole.split_into_chunks(group) for group in groups]
    chunks = [chunk for group in chunks_by_group for chunk in group]

    def count_chunk_values(bits: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(chunk_values(bits, chunk), minlength=1 << len(chunk))
                for chunk in chunks
            ]
        )

    offsets = lengths_to_offsets([1 << len(chunk) for chunk in chunks])
    histograms = iter(
        np.split(
            _sum_counters(fingerprints, count_chunk_values, offsets[-1]), offsets[1:-1]
        )
    )
    return [
        Part(
            group,
            group_chunks,
            [
                pigeonhole.fractions_by_distance(next(histograms), distance)
                for _ in group_chunks
            ],
        )
        for group, group_chunks in zip(groups, chunks_by_group)
    ]


def _sum_counters(
    fingerprints: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    num_counters: int,
) -> np.ndarray:
    """Sum ``num_counters`` counters over all fingerprints. ``count_fn`` computes them from a batch's bit matrix."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (
                count_fn(to_bit_matrix(_fingerprints_as_uint64(batch)))
                for batch in batches
            ),
            np.zeros(num_counters, np.int64),
        )
        yield pa.record_batch(
            [np.flatnonzero(sums), sums[sums != 0]], ["counter", "value"]
        )

    partial_sums = fingerprints.mapInArrow(sum_partition, "counter long, value long")
    totals = (
        partial_sums.groupBy("counter").agg(F.sum("value").alias("value")).toArrow()
    )
    return np.bincount(
        totals["counter"].to_numpy(), totals["value"].to_numpy(), num_counters
    )


def _fingerprints_as_uint64(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _expand_to_bucket_entries(
    fingerprints: DataFrame,
    entries_fn: Callable[[np.ndarray], Iterator[pa.RecordBatch]],
) -> DataFrame:
    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from entries_fn(_fingerprints_as_uint64(batch))

    return fingerprints.mapInArrow(expand_batches, _ENTRY_SCHEMA)


def _pigeonhole_entries(
    values: np.ndarray, parts: list[Part], num_fingerprints: int
) -> Iterator[pa.RecordBatch]:
    for part, thresholds in zip(
        parts, choose_thresholds(values, parts, num_fingerprints).T
    ):
        yield from _bucket_entries(
            values[thresholds < 0], part.bits, 0, is_member=True, is_probe=False
        )
        for num_flips in range(thresholds.max(initial=0) + 1):
            yield from _bucket_entries(
                values[thresholds >= num_flips],
                part.bits,
                num_flips,
                num_flips == 0,
                is_probe=True,
            )


def _meet_in_middle_entries(
    values: np.ndarray, distance: int
) -> Iterator[pa.RecordBatch]:
    for num_flips in range((distance + 1) // 2 + 1):
        yield from _bucket_entries(
            values,
            np.arange(FINGERPRINT_BITS),
            num_flips,
            num_flips <= distance // 2,
            is_probe=True,
        )


def _bucket_entries(
    values: np.ndarray,
    bits: np.ndarray,
    num_flips: int,
    is_member: bool,
    is_probe: bool,
) -> Iterator[pa.RecordBatch]:
    """For each value, yield an entry for every bucket that differs from its own in exactly ``num_flips`` of ``bits``."""
    masks = enumerate_flip_masks(bits, num_flips)
    values_per_batch = _BATCH_ROWS // max(len(masks), 1) + 1
    for start in range(0, len(values), values_per_batch):
        batch_values = values[start : start + values_per_batch]
        buckets = ((batch_values & to_bit_mask(bits))[:, None] ^ masks).ravel()
        yield pa.record_batch(
            {
                "bucket": buckets.view(np.int64),
                "fingerprint": np.repeat(batch_values, len(masks)).view(np.int64),
                "is_member": np.full(len(buckets), is_member),
                "is_probe": np.full(len(buckets), is_probe),
            }
        )


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Re-split batches that are sorted by bucket so that no bucket spans two batches."""
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        buckets = rows["bucket"].to_numpy()
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        yield rows[:last_bucket_start]
        carryover = [rows[last_bucket_start:]]
    yield from carryover


def _find_close_pairs(
    entries: pa.RecordBatch, distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unequal (probe, member) pairs within ``distance`` bits. All probes scan their buckets in lockstep."""
    buckets = entries["bucket"].to_numpy()
    values = _fingerprints_as_uint64(entries)
    is_member, is_probe = (
        entries[column].to_numpy(zero_copy_only=False)
        for column in ("is_member", "is_probe")
    )
    members = values[is_member]
    probes = values[is_probe]
    cursors, ends = (
        np.searchsorted(buckets[is_member], buckets[is_probe], side)
        for side in ("left", "right")
    )
    pairs = [np.empty((2, 0), np.uint64)]
    while (is_active := cursors < ends).any():
        probes = probes[is_active]
        cursors = cursors[is_active]
        ends = ends[is_active]
        hamming_distances = np.bitwise_count(probes ^ members[cursors])
        is_close = (hamming_distances > 0) & (hamming_distances <= distance)
        pairs.append(np.stack([probes[is_close], members[cursors[is_close]]]))
        cursors += 1
    return tuple(np.hstack(pairs).view(np.int64))


def _to_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the pairs to one edge from each non-root value to the minimum value of its connected component."""
    values, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right, roots = (
        indices[: len(left)],
        indices[len(left) :],
        np.arange(len(values)),
    )
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    is_leaf = roots != np.arange(len(values))
    return values[is_leaf], values[roots[is_leaf]]
