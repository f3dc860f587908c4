"""Text helpers."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_one_of(column: str, values: Iterable[str]) -> Column:
    """Return whether the column exactly matches one of ``values``. Null input gives false rather than null."""
    text = F.col(column)
    return text.isNotNull() & text.isin(*values)


def ascii_lower(text: Column) -> Column:
    """Convert ASCII letters to lowercase, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: Column) -> Column:
    """Convert ASCII letters to uppercase, leaving all other characters unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def trim_to_null(column: str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    text = F.trim(column)
    return F.when(text != "", text)
