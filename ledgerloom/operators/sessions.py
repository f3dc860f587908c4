"""Gap-based sessionization of events."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.joins import lookup


def with_session_start(
    events: DataFrame, key: str, time_col: str, gap: timedelta, output_col: str
) -> DataFrame:
    """Add each event's session start time. Events at most ``gap`` apart share a session.

    Events are grouped into time buckets of width ``gap``. A key's events in one bucket always share a session,
    so the window processes one row per key and bucket, regardless of how many events the key has.
    """
    seconds = (F.col(time_col) - F.expr("TIMESTAMP_NTZ '0001-01-01'")).cast("bigint")
    bucketed_events = events.withColumn(
        "_slot", F.floor(seconds / int(gap.total_seconds()))
    )
    key_window = Window.partitionBy(key).orderBy("_slot")
    is_within_gap = F.col("_earliest") - F.lag("_latest").over(key_window) <= gap
    session_starts = (
        bucketed_events.groupBy(key, "_slot")
        .agg(F.min(time_col).alias("_earliest"), F.max(time_col).alias("_latest"))
        .withColumn(
            "_opens_at", F.when(is_within_gap, None).otherwise(F.col("_earliest"))
        )
        .select(key, "_slot", F.max("_opens_at").over(key_window).alias(output_col))
    )
    return lookup(bucketed_events, session_starts, key, "_slot").drop("_slot")
