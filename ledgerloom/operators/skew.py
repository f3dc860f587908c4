"""Detection of hot keys, which have too many rows for a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.partitions import get_shuffle_partitions

# Minimum row count for a hot key; smaller keys are not worth handling separately.
HOT_KEY_ROWS = 20_000

# Expected number of sampled rows for a key at that threshold.
_SAMPLED_ROWS = 40


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is within the session's auto-broadcast threshold."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def build_hot_key_condition(rows: DataFrame, *keys: str) -> Column | None:
    """Build a predicate matching the keys found by ``find_hot_key_hashes``, or return None if there are none."""
    hashes = find_hot_key_hashes(rows, *keys)
    return F.xxhash64(*keys).isin(hashes) if hashes else None


def find_hot_key_hashes(rows: DataFrame, *keys: str) -> list[int]:
    """Return the XXH64 hashes of the keys, including null, that would each fill a shuffle partition.

    There can't be more hot keys than partitions. Detection uses a sample of the key columns, so a
    caller's result must not depend on which keys are classified as hot.
    """
    if is_broadcastable(rows):
        return []
    key_hash = F.xxhash64(*keys)
    num_partitions = get_shuffle_partitions(rows)
    fraction = min(1.0, _SAMPLED_ROWS / HOT_KEY_ROWS)
    sample = rows.select(key_hash.alias("key_hash")).sample(fraction, seed=0)
    key_counts = dict(
        sample.rollup("key_hash")
        .count()
        .orderBy(F.desc("count"))
        .take(num_partitions + 1)
    )
    threshold = max(key_counts.pop(None, 0) / num_partitions, HOT_KEY_ROWS * fraction)
    return [
        hash_value for hash_value, count in key_counts.items() if count >= threshold
    ]
