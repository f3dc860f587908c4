"""Near-duplicate detection: documents are grouped transitively by the Hamming distance of their SimHash fingerprints."""

from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerloom.llm.batches import apply_scalar_udf
from ledgerloom.llm.bloom import split_by_membership
from ledgerloom.llm.columns import document_key, unique_column_name, to_valid_utf8
from ledgerloom.llm.hamming_links import link_fingerprints
from ledgerloom.llm.pigeonhole import FINGERPRINT_BITS, to_bit_matrix
from ledgerloom.operators.graphs import connected_components
from ledgerloom.operators.joins import skewed_lookup
from ledgerloom.storage.scratch import materialize

SEED = 42

# Shingles per batch. Must fit the 16-bit counters used to count set bits.
_SHINGLE_BATCH_SIZE = 50_000


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return a signed 64-bit fingerprint with the bits that are set in over half of the shingles' XXH64 hashes.

    Shingles are word n-grams, split on ASCII whitespace and with A-Z lowercased; duplicates are counted.
    A text shorter than ``shingle_words`` is a single shingle, and a text without words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")

    def compute_fingerprint(data: bytes) -> int:
        words = data.lower().split()
        shingle_size = min(shingle_words, len(words))
        hashes = map(
            xxh64_intdigest,
            map(b" ".join, zip(*(words[i:] for i in range(shingle_size)))),
            repeat(SEED),
        )
        bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
        while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
            bit_counts += to_bit_matrix(batch).sum(axis=0, dtype=np.uint16)
        return (
            np.packbits(
                2 * bit_counts > len(words) - shingle_size + 1, bitorder="little"
            )
            .view("<i8")
            .item()
        )

    return apply_scalar_udf(
        compute_fingerprint, "long", to_valid_utf8(text).cast("binary")
    )


def find_near_duplicate_groups(
    docs_df: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return each row's ID, ``fingerprint``, ``component_id`` (the smallest ID in its group) and ``component_size``.

    Texts are hashed without truncation. Null and empty texts have fingerprint 0 and are linked like any other.
    Rows with a null or duplicate ID are grouped by their own text; a group with only null IDs has a null
    ``component_id``. Other input columns are dropped, and empty input gives empty output. Cost grows steeply
    with ``max_distance``.
    """
    assignments_df, _ = _assign_duplicate_groups(
        docs_df, doc_id, text, shingle_words, max_distance
    )
    return assignments_df.select(
        F.col("key.id").alias(doc_id),
        "fingerprint",
        F.col("first.id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep exactly one unchanged row per ``find_near_duplicate_groups`` group: the one with the smallest ID.

    Null IDs sort last, and a row hash breaks ties between equal IDs. Almost every row is kept or dropped without
    a shuffle: it is kept if it misses a Bloom filter of the duplicates, and otherwise dropped if it misses a second
    filter of the group representatives that pass the first. Only rows that pass both are shuffled for an exact join.
    """
    key_col = unique_column_name(docs_df, "key")
    assignments_df, groups_df = _assign_duplicate_groups(
        docs_df, doc_id, text, shingle_words, max_distance
    )
    key_counts_df = (
        assignments_df.where("component_size > 1").groupBy("key", "first").count()
    )
    duplicate_keys_df = materialize(
        key_counts_df.where("key <> first OR count > 1").select(
            F.col("key").alias(key_col)
        ),
        "surplus-documents",
    )
    retained_keys_df, _ = split_by_membership(
        groups_df.select(F.col("first").alias(key_col)), duplicate_keys_df, key_col
    )
    retained_keys_df = materialize(retained_keys_df, "spared-documents")
    bloom_hits_df, non_duplicates_df = split_by_membership(
        docs_df.withColumn(key_col, document_key(doc_id, text)),
        duplicate_keys_df,
        key_col,
    )
    ambiguous_df, _ = split_by_membership(bloom_hits_df, retained_keys_df, key_col)
    row = F.struct("*")
    deduplicated_df = ambiguous_df.groupBy(key_col).agg(
        F.min_by(row, F.xxhash64(row.cast("string"))).alias("row")
    )
    return non_duplicates_df.union(
        deduplicated_df.join(retained_keys_df, key_col, "semi").select("row.*")
    ).drop(key_col)


def _assign_duplicate_groups(
    docs_df: DataFrame, doc_id: str, text: str, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row group assignments and the groups.

    Each assignment has the row's ``key`` and ``fingerprint``, and its group's ``first`` key and ``component_size``.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"the distance must be from 0 to {FINGERPRINT_BITS - 1} bits, not {max_distance}"
        )
    fingerprints_df = docs_df.select(
        document_key(doc_id, text).alias("key"),
        simhash(text, shingle_words).alias("fingerprint"),
    )
    fingerprints_df = materialize(fingerprints_df, "fingerprints")
    # Deduplicate fingerprints so that any number of exact copies enters the search only once.
    sort_key = F.struct(F.col("key.id").isNull().alias("lacks_id"), "key")
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min(sort_key).alias("rank"), F.count("*").alias("rows")
    )
    distinct_df = materialize(distinct_df, "distinct-fingerprints")
    components_df = connected_components(
        link_fingerprints(distinct_df.select("fingerprint"), max_distance)
    )
    labeled_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labeled_df = materialize(
        labeled_df.withColumn("component", F.coalesce("component", "fingerprint")),
        "placed-fingerprints",
    )
    groups_df = labeled_df.groupBy("component").agg(
        F.min("rank")["key"].alias("first"), F.sum("rows").alias("component_size")
    )
    groups_df = materialize(groups_df, "groups")
    members_df = skewed_lookup(
        labeled_df.select("fingerprint", "component"), groups_df, "component"
    )
    return skewed_lookup(fingerprints_df, members_df, "fingerprint"), groups_df
