"""Helpers for combining boolean column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, as a balanced tree so that thousands of them don't nest deeply."""
    first, *rest = conditions
    return any_of([first, *rest[1::2]]) | any_of(rest[::2]) if rest else first


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(and_, map(F.isnotnull, columns))
