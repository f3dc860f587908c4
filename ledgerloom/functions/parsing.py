"""Strict string parsers that return null for malformed input instead of raising an error.

Spark's casts are too lenient on their own: they accept padding, time zone offsets and partial dates. A regex
validates the format first, and the cast then checks the value range and calendar validity.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{3})?"


def matches_fully(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def to_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.SSS]Z`` as a ``timestamp_ntz``, regardless of the session time zone."""
    return F.when(
        matches_fully(text, f"{_DATE_PATTERN}T{_TIME_PATTERN}Z"),
        text.try_cast("timestamp_ntz"),
    )


def to_date(text: Column) -> Column:
    """Parse a date in ``yyyy-MM-dd`` format."""
    return F.when(matches_fully(text, _DATE_PATTERN), text.try_cast("date"))


def to_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return F.when(matches_fully(text, "[+-]?[0-9]+"), text.try_cast("bigint"))
