"""Bin-pack document pieces into as few training sequences as possible without splitting them further."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import lengths_to_offsets
from ledgerloom.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound
from ledgerloom.llm.columns import unique_column_name
from ledgerloom.storage.scratch import materialize

_PLACEMENT_SCHEMA = "item long, length long, sequence_id long, offset long, is_full boolean, partition long, gap long, saved long"


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    length_col: str = "length",
    partition_pieces: int = 20_000,
    max_exchanges: int = 3,
) -> DataFrame:
    """Pack pieces into sequences, adding ``sequence_id``, the ``offset`` within it and a ``certified`` flag.

    Packing uses only the lengths, distributed into partitions of about ``partition_pieces`` rows and packed
    with best-fit decreasing. A partition is certified if its sequence count meets a lower bound; full sequences
    are always certified. Partitions with an optimality gap reshuffle and repack their non-full sequences up to
    ``max_exchanges`` times, which never increases the sequence count.

    Duplicate rows are packed as separate pieces, and length ties are broken by input order. Pieces whose length
    is null, below 1 or above ``capacity`` get a null placement. Existing output columns are overwritten, and
    empty input returns an empty DataFrame.
    """
    item_col = unique_column_name(pieces, "item")
    indexed = pieces.drop("sequence_id", "offset", "certified").withColumn(
        item_col, F.monotonically_increasing_id()
    )
    materialized = materialize(indexed, "pieces")
    length = F.col(length_col).cast("long")
    full_pieces = materialized.where(length == capacity).withColumns(
        {
            "sequence_id": F.col(item_col),
            "offset": F.lit(0).cast("long"),
            "certified": F.lit(True),
        }
    )
    items = materialized.where(length.between(1, capacity - 1)).select(
        F.col(item_col).alias("item"), length.alias("length")
    )
    placements = _compute_placements(
        items, capacity, partition_pieces, max_exchanges
    ).withColumnRenamed("item", item_col)
    # Placements grow with the corpus but are narrow. A shuffle hash join avoids sorting the wide token ID rows.
    other_pieces = materialized.where(~length.eqNullSafe(capacity)).join(
        placements.hint("shuffle_hash"), item_col, "left"
    )
    return full_pieces.unionByName(other_pieces).drop(item_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and piece ``offsets`` for attention masking."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(
        sorted_pieces["ids"], F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    assigned = packed.where("sequence_id IS NOT NULL")
    return assigned.groupBy("sequence_id").agg(
        ids.alias("ids"), sorted_pieces["offset"].alias("offsets")
    )


def _compute_placements(
    items: DataFrame, capacity: int, partition_pieces: int, max_exchanges: int
) -> DataFrame:
    def repack(df: DataFrame, row_count: int) -> DataFrame:
        partitioned = df.withColumn(
            "partition", F.pmod("lot", F.lit(max(-(-row_count // partition_pieces), 1)))
        )
        grouped = partitioned.select(
            "item", "length", "sequence_id", "partition"
        ).groupBy("partition")
        return materialize(
            grouped.applyInArrow(
                lambda table: _repack_partition(table, capacity), _PLACEMENT_SCHEMA
            ),
            "packing",
        )

    # Assign round-robin in length order so that each partition has the same length distribution as the full dataset.
    round_robin_key = F.monotonically_increasing_id() + F.hash(F.spark_partition_id())
    singletons = items.sortWithinPartitions("length", "item").withColumns(
        {"sequence_id": F.col("item"), "lot": round_robin_key}
    )
    packed = repack(singletons, items.count())
    certified_dfs = []
    is_certified = (F.col("gap") == 0) | F.col("is_full")
    for iteration in range(max_exchanges):
        uncertified = packed.where(~is_certified)
        row_count, num_partitions, max_saved = uncertified.agg(
            F.count("*"), F.count_distinct("partition"), F.max("saved")
        ).first()
        if num_partitions < 2 or (iteration and not max_saved):
            break
        certified_dfs.append(packed.where(is_certified))
        packed = repack(
            uncertified.withColumn("lot", F.xxhash64("sequence_id", F.lit(iteration))),
            row_count,
        )
    placements = reduce(DataFrame.union, certified_dfs, packed)
    return placements.select(
        "item", "sequence_id", "offset", is_certified.alias("certified")
    )


def _repack_partition(partition: pa.Table, capacity: int) -> pa.Table:
    """Repack a partition's items, keeping the existing assignment if it uses fewer sequences."""
    partition = partition.sort_by([("length", "descending"), ("item", "ascending")])
    items, lengths, previous_ids = (
        partition[name].to_numpy() for name in ("item", "length", "sequence_id")
    )
    sequence_ids = min(
        items[best_fit_decreasing(lengths, capacity)],
        previous_ids,
        key=lambda ids: len(np.unique(ids)),
    )
    order = np.argsort(sequence_ids, kind="stable")
    _, counts = np.unique(sequence_ids, return_counts=True)
    item_offsets = lengths_to_offsets(lengths[order])
    sequence_offsets = item_offsets[lengths_to_offsets(counts)]
    return pa.table(
        {
            "item": items[order],
            "length": lengths[order],
            "sequence_id": sequence_ids[order],
            "offset": item_offsets[:-1] - np.repeat(sequence_offsets[:-1], counts),
            "is_full": np.repeat(np.diff(sequence_offsets) == capacity, counts),
            "partition": partition["partition"],
            "gap": np.full(
                len(items), len(counts) - bin_count_lower_bound(lengths, capacity)
            ),
            "saved": np.full(len(items), len(np.unique(previous_ids)) - len(counts)),
        }
    )
