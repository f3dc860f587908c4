"""Test SimHash fingerprints against a reference implementation and near-duplicate groups against all-pairs comparison."""

import re
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from ledgerloom.llm import bloom, pigeonhole
from ledgerloom.llm.hamming_links import link_fingerprints, plan_bit_partitions
from ledgerloom.llm.queries import read_table, simhash_groups
from ledgerloom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.comparison import values
from tests.llm.made_up import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_prose


def plain_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_reference_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> list[int]:
    component_ids = dict(zip(nodes, nodes))
    unresolved_edges = True
    while unresolved_edges:
        unresolved_edges = [
            (a, b) for a, b in edges if component_ids[a] != component_ids[b]
        ]
        for a, b in unresolved_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return list(component_ids.values())


def find_close_pairs(
    nodes: list[int], fingerprints: np.ndarray, max_distance: int
) -> list[tuple[int, int]]:
    is_close = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    return [(nodes[a], nodes[b]) for a, b in np.argwhere(np.triu(is_close, 1))]


@pytest.fixture(scope="module")
def clustered() -> np.ndarray:
    """Generate fingerprints from random walks that flip a few bits per step. A third of the walks share a 24-bit prefix."""
    rng = Random(0)
    fingerprints = {0, 1, 2**63, 2**64 - 1}
    for walk in range(300):
        value = rng.getrandbits(64) >> (24 if walk % 3 == 0 else 0)
        for _ in range(10):
            value ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(40 if walk % 3 == 0 else 64), rng.randint(1, 4)
                )
            )
            fingerprints.add(value)
    return np.array(sorted(fingerprints), np.uint64)


def stored(spark, fingerprints: np.ndarray):
    return spark.createDataFrame(
        pa.table({"fingerprint": fingerprints.view(np.int64)})
    ).coalesce(2)


@pytest.mark.parametrize(
    ("distance", "bucket_limit"),
    [(0, 4096), (1, 3), (2, 4096), (2, 3), (3, 9), (5, 4096)],
)
def test_connected_components_match_all_pairs_comparison(
    spark, configure, clustered, distance, bucket_limit
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 700})
    nodes = clustered.view(np.int64).tolist()
    edges = (
        link_fingerprints(stored(spark, clustered), distance, bucket_limit)
        .distinct()
        .collect()
    )
    assert compute_reference_components(nodes, edges) == compute_reference_components(
        nodes, find_close_pairs(nodes, clustered, distance)
    )


def test_fingerprints_with_shared_prefix_skip_skewed_bit_partition(spark, clustered):
    partitions = plan_bit_partitions(
        stored(spark, clustered), len(clustered), distance=2
    )
    assert min(partitions[0].bits) >= 40
    thresholds = pigeonhole.choose_thresholds(
        clustered, partitions, 100 * len(clustered)
    )
    assert set(thresholds.sum(axis=1)) == {2 - len(partitions) + 1}
    assert (
        set(thresholds[clustered < 2**40, 0]) == {-1}
        and np.median(thresholds[:, 0]) == 0
    )


def test_threshold_allocation_minimizes_cost():
    costs = list(np.random.default_rng(0).random((3, 50, 5)).cumsum(axis=2))
    thresholds, min_costs = pigeonhole.allocate_thresholds(costs)
    valid_allocations = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    total_costs = np.array(
        [
            sum(cost[:, units] for cost, units in zip(costs, allocation))
            for allocation in valid_allocations
        ]
    )
    np.testing.assert_allclose(min_costs, total_costs.min(axis=0))
    assert [tuple(row + 1) for row in thresholds] == [
        valid_allocations[best_index] for best_index in total_costs.argmin(axis=0)
    ]


def test_larger_corpus_uses_fewer_bit_partitions():
    assert [
        pigeonhole.choose_partition_count(corpus_size, 2)
        for corpus_size in (10**6, 10**11)
    ] == [3, 2]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (60, LONG_TEXT.upper() + " and more"),
        (None, generate_prose(7)),
    ]
    docs_df = documents(spark, rows, "fingerprint", "key", "_key", "row", "stays")
    components = [1, 1, 1, 4, 5, 6, 7, 7, 7, None, 1, -(2**63), 6, 7]
    fingerprints = (
        np.array([plain_simhash(text) for _, text in rows], np.uint64)
        .view(np.int64)
        .tolist()
    )
    actual = values(
        find_near_duplicate_groups(docs_df), "doc_id", "fingerprint", "component_id"
    )
    assert sorted(actual, key=str) == sorted(
        zip((doc_id for doc_id, _ in rows), fingerprints, components), key=str
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in (None, -(2**63), 1, 4, 5, 6, 7, 7)
    ]
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_keeps_one_document_per_group_with_saturated_bloom_filters(spark, monkeypatch):
    monkeypatch.setattr(bloom, "KEYS_PER_BLOCK", 170)
    docs_df = spark.range(3000).selectExpr(
        "id % 2500 AS doc_id", "string(IF(id % 2500 < 1000, 0, id % 500)) AS text"
    )
    assert values(drop_near_duplicates(docs_df)) == [
        (0, "0"),
        *((1000 + n, str(n)) for n in range(1, 500)),
    ]


def test_sample_groups_match_reference_implementation(spark, sample, as_if_large):
    doc_ids, texts = map(
        list, zip(*values(read_table(spark, sample, "documents"), "doc_id", "text"))
    )
    fingerprints = np.array(list(map(plain_simhash, texts)), np.uint64)
    components = compute_reference_components(
        doc_ids, find_close_pairs(doc_ids, fingerprints, 2)
    )
    actual = values(
        simhash_groups(spark, sample), "doc_id", "fingerprint", "component_id"
    )
    assert actual == list(zip(doc_ids, map("{:016x}".format, fingerprints), components))
