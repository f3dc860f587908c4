"""Deterministic stratified sampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.joins import lookup
from ledgerloom.operators.partitions import get_shuffle_partitions
from ledgerloom.storage.scratch import materialize

# Minimum buckets in a stratum per sampled row and per shuffle partition, so few are selected and each is small.
_BUCKET_FACTOR = 32


def stratified_sample(
    df: DataFrame, stratum_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows per stratum without replacement, adding ``stratum_rows`` and ``weight``.

    Uses systematic sampling: rows are ordered by a seeded content hash and selected at even intervals from a
    random start. Every row, including duplicates, has the same inclusion probability regardless of data layout.
    No full sort is needed: bucket counts identify the buckets that contain a sampled row, and only those are ranked.
    """
    if sample_size < 1:
        raise ValueError(f"the sample size must be positive, not {sample_size}")
    # xxhash64 skips null arguments, so hash each column's null flag as well.
    content_hash = F.xxhash64(F.lit(seed), *df.columns, *map(F.isnull, df.columns))
    bucket_bits = (
        _BUCKET_FACTOR * max(sample_size, get_shuffle_partitions(df))
    ).bit_length()
    hashed = df.withColumn("_hash", content_hash).withColumn(
        "_bucket",
        F.struct(
            F.col(stratum_col).alias("stratum"),
            F.shiftright("_hash", 64 - bucket_bits).alias("number"),
        ),
    )
    stratum_window = Window.partitionBy("_bucket.stratum")
    sampled_buckets = materialize(
        hashed.groupBy("_bucket")
        .agg(F.count("*").alias("_rows"))
        .withColumn("stratum_rows", F.sum("_rows").over(stratum_window))
        .withColumn(
            "_ahead",
            F.sum("_rows").over(stratum_window.orderBy("_bucket.number"))
            - F.col("_rows"),
        )
        .withColumn("_size", F.least("stratum_rows", F.lit(sample_size)))
        .withColumn(
            "_start", F.pmod(F.xxhash64(F.lit(seed), "_bucket.stratum"), "stratum_rows")
        )
        .where(_sample_count_in_range() > 0)
        .drop("_rows"),
        "sample-buckets",
    )
    bucket_window = Window.partitionBy("_bucket").orderBy("_hash", *df.columns)
    candidates = lookup(hashed, sampled_buckets, "_bucket", how="inner")
    weights = F.array_repeat(
        F.expr("stratum_rows / _size"), _sample_count_in_range().cast("int")
    )
    return (
        candidates.groupBy(*candidates.columns)
        .agg(F.count("*").alias("_rows"))
        .withColumn(
            "_ahead",
            F.col("_ahead") + F.sum("_rows").over(bucket_window) - F.col("_rows"),
        )
        .select(*df.columns, "stratum_rows", F.explode(weights).alias("weight"))
    )


def _sample_count_in_range() -> Column:
    """Count the sampled positions among the ``_rows`` rows that start at offset ``_ahead`` in the stratum."""
    return F.expr(
        "((_ahead + _rows) * _size + _start) DIV stratum_rows - (_ahead * _size + _start) DIV stratum_rows"
    )
