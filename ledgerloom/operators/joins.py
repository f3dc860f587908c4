"""Skew-aware many-to-one joins that avoid sending a hot key to a single task. Null keys never match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.partitions import get_shuffle_partitions
from ledgerloom.operators.skew import build_hot_key_condition, is_broadcastable


def skewed_lookup(
    rows: DataFrame,
    table: DataFrame,
    *keys: str,
    how: str = "left",
    origin: DataFrame | None = None
) -> DataFrame:
    """Join materialized ``rows`` to a lookup ``table`` with one row per key, without shuffling hot keys.

    Rows with hot keys are broadcast-joined to the matching subset of the table. Detecting hot keys costs
    one scan of the key columns; if ``rows`` is derived, pass its stored source as ``origin`` to scan that
    instead. Detection is skipped if the whole table is small enough for Spark to broadcast.
    """
    is_hot = (
        None
        if is_broadcastable(table)
        else build_hot_key_condition(origin or rows, *keys)
    )
    if is_hot is None:
        return rows.join(table, list(keys), how)
    hot_joined = rows.where(is_hot).join(
        F.broadcast(table.where(is_hot)), list(keys), how
    )
    return rows.where(~is_hot).join(table, list(keys), how).union(hot_joined)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    *keys: str,
    how: str = "left",
    origin: DataFrame | None = None
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, referencing each side only once in the plan.

    Hot keys are detected as in ``skewed_lookup``, then salted. The salt comes from the partition id, so it is
    stable across task retries, and the table's row for each hot key is replicated once per shuffle partition.
    """
    is_hot = (
        None
        if is_broadcastable(table)
        else build_hot_key_condition(origin or rows, *keys)
    )
    if is_hot is None:
        joined = rows.join(table, list(keys), how)
    else:
        num_salts = F.when(is_hot, get_shuffle_partitions(rows)).otherwise(1)
        salted_table = table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        joined = rows.withColumn("_salt", F.spark_partition_id() % num_salts).join(
            salted_table, [*keys, "_salt"], how
        )
    return joined.select(*rows.columns, *joined.drop(*rows.columns, "_salt").columns)
