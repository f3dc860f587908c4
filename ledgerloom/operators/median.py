"""Exact medians without sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.logic import all_not_null


def lower_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Compute the median of the decimal column ``value_col`` per group, taking the lower of two middle values.

    Rows are counted per value, and values are bucketed by their leading digits. The bucket counts identify
    the bucket that contains the median, and only its values are ranked. Each level covers half of the type's
    digits, so a window over ten-digit decimals sees about 100,000 rows at most, regardless of group size.
    Rows are weighted by the ``weight`` column, if given. Rows with a null key or value are ignored.
    """
    decimal_type = df.schema[value_col].dataType
    # A non-nullable bucket adds no null filter to the join below, so both sides reuse the same shuffle.
    bucket = F.zeroifnull(
        F.floor(value_col, decimal_type.scale - decimal_type.precision // 2)
    )
    value_counts = (
        df.where(all_not_null(*keys, value_col))
        .groupBy(*keys, value_col)
        .agg((F.sum(weight) if weight else F.count("*")).alias("_rows"))
        .withColumn("_band", bucket)
    )
    group_window = Window.partitionBy(*keys)
    median_buckets = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn("_total", F.sum("_rows").over(group_window))
        .withColumn("_reached", F.sum("_rows").over(group_window.orderBy("_band")))
        .withColumn("_wanted", F.expr("(_total + 1) DIV 2 - (_reached - _rows)"))
        .where("_wanted BETWEEN 1 AND _rows")
        .select(*keys, "_band", "_wanted")
    )
    return (
        value_counts.join(median_buckets, [*keys, "_band"])
        .withColumn(
            "_reached",
            F.sum("_rows").over(Window.partitionBy(*keys, "_band").orderBy(value_col)),
        )
        .where("_wanted BETWEEN _reached - _rows + 1 AND _reached")
        .select(*keys, F.col(value_col).alias(output_col))
    )
