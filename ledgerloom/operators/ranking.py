"""First, last and top-N rows per group, with map-side reduction before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group sorted by ``order_by``, with a 1-based ``position``."""

    def take_top_n(candidates: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        position = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("position", position).where(
            F.col("position") <= limit
        )

    # Up to this threshold, Spark already applies the limit within each task before the shuffle.
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(
            df.withColumn("_task", F.spark_partition_id()), [*keys, "_task"]
        ).drop("_task", "position")
    return take_top_n(df, keys)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``. Uses an aggregation, so it also works on streams."""
    return _pick_row_per_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``. Uses an aggregation, so it also works on streams."""
    return _pick_row_per_key(df, keys, order_by, F.max_by)


def _pick_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [column for column in df.columns if column not in keys]
    aggregated = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return aggregated.select(*keys, "_row.*").select(*df.columns)
