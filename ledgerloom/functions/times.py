"""Date and timestamp arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start: str, end: str) -> Column:
    """Return the exact number of seconds between two ``timestamp_ntz`` columns.

    ``timestampdiff`` would convert through the session time zone and be off by an hour at DST transitions.
    """
    return (F.col(end) - F.col(start)).cast("decimal(18,6)")


def month_start(day: Column | str) -> Column:
    """Truncate ``day`` to the first day of its month."""
    return F.trunc(day, "month")
