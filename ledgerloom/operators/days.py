"""Date spines and expansion of date ranges into dense daily or monthly rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.times import month_start
from ledgerloom.period import Period


def date_spine(spark: SparkSession, period: Period) -> DataFrame:
    """Return one row per day of the period, in the column ``dt``."""
    day_offsets = spark.range(period.days, numPartitions=1)
    return day_offsets.select(
        F.date_add(F.lit(period.first_day), F.col("id").cast("int")).alias("dt")
    )


def expand_days(ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per day from ``dt`` through ``last_dt``, keeping the start as ``first_dt``.

    This replaces a range join to a date spine: the cost is proportional to the output, and there is no shuffle.
    """
    return ranges.withColumnRenamed("dt", "first_dt").withColumn(
        "dt", F.explode(F.sequence("first_dt", "last_dt"))
    )


def expand_months(ranges: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    """Explode each range into one row per ``month`` it overlaps, with a zero-based ``months_later`` offset."""
    max_offset = F.months_between(month_start(last_day), month_start(first_day)).cast(
        "int"
    )
    exploded = ranges.withColumn(
        "months_later", F.explode(F.sequence(F.lit(0), max_offset))
    )
    return exploded.withColumn(
        "month", F.add_months(month_start(first_day), "months_later")
    )
