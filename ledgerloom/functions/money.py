"""Exact USD arithmetic. Sums use decimals, so results don't depend on row order or partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_amount_usd(invoices: DataFrame) -> DataFrame:
    """Add the exact, unrounded ``amount_usd``, which is null if the amount or FX rate is null."""
    return invoices.withColumn("amount_usd", F.expr("amount * fx_rate"))


def round_to_cents(value: Column) -> Column:
    """Round ``value`` to two decimal places, half away from zero."""
    return value.cast("decimal(18,2)")


def sum_where(column: str, condition: str) -> Column:
    """Sum ``column`` over the rows that match a SQL ``condition``.

    Unlike ``sum(when(...))``, a FILTER clause avoids rewriting the wide decimal buffer for non-matching rows.
    """
    return F.expr(f"sum(`{column}`) FILTER (WHERE {condition})")


def sum_usd(column: str = "amount_usd", where: str | None = None) -> Column:
    """Sum ``column`` and round the total to cents, returning 0 if there are no values to sum."""
    return round_to_cents(
        F.zeroifnull(sum_where(column, where) if where else F.sum(column))
    )


def multiply_by_count(unrounded_sum: Column, count: Column) -> Column:
    """Multiply an unrounded USD sum by a count.

    Both operands are cast to a lower precision first: Spark reduces the scale of a product whose
    precision exceeds 38 digits, which would round the amount twice.
    """
    return unrounded_sum.cast("decimal(24,8)") * count.cast("decimal(13,0)")


def balance_ratio(balance: Column, previous_balance: Column) -> Column:
    """Return the absolute ratio of two balances to two decimal places, or 0 if the previous one is 0 or null."""
    # Skip the slow decimal division when the balance is unchanged, as it is on most days.
    ratio = F.when(F.zeroifnull(previous_balance) == 0, 0).when(
        balance == previous_balance, 1
    )
    return ratio.otherwise(round_to_cents(F.abs(balance / previous_balance)))
