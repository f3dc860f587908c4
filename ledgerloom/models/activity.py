"""Sparse daily activity per organization.

An organization's values only change on its active days. Sums and running totals are therefore computed on
those few days, and dense daily rows are generated last so that they are never shuffled or sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerloom.functions.money import round_to_cents, multiply_by_count
from ledgerloom.models.organizations import creation_day
from ledgerloom.operators.partitions import get_shuffle_partitions
from ledgerloom.period import Period


def daily_window() -> WindowSpec:
    """Return a window partitioned by organization and ordered by ``dt``.

    Intended for rows already aggregated per day, so that the number of days bounds the partition size.
    """
    return Window.partitionBy("organization_id").orderBy("dt")


def cumulative_window() -> WindowSpec:
    return daily_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def prior_days_window() -> WindowSpec:
    return daily_window().rowsBetween(Window.unboundedPreceding, -1)


def span_end_date(period: Period) -> Column:
    """Return the day before the organization's next row, or the last day of the period if there is none."""
    return F.coalesce(
        F.date_sub(F.lead("dt").over(daily_window()), 1), F.lit(period.last_day)
    )


def get_organization_listings(dimension_df: DataFrame, period: Period) -> DataFrame:
    """Return ``listed`` = 1 for each dimension row that exists in the period, with ``dt`` as its first day in it."""
    creation_date = creation_day()
    return dimension_df.where(creation_date <= period.last_day).select(
        "organization_id",
        F.greatest(creation_date, F.lit(period.first_day)).alias("dt"),
        F.lit(1).alias("listed"),
    )


def with_leading_null_listings(listings_df: DataFrame, period: Period) -> DataFrame:
    """Add listings with a null ``organization_id`` to cover the days before the first organization is listed."""
    leading_gap_df = listings_df.agg(
        F.lit(period.first_day).alias("begins"), F.min("dt").alias("ends")
    )
    deltas_df = leading_gap_df.selectExpr(
        "stack(2, begins, 1, ends, -1) AS (dt, listed)"
    ).where("dt IS NOT NULL")
    return listings_df.unionByName(deltas_df, allowMissingColumns=True)


def aggregate_active_days(
    listings_df: DataFrame,
    dated_invoices_df: DataFrame,
    period: Period,
    aggregations: Mapping[str, Column],
    by: Sequence[str] = (),
    to_expand: bool = False,
) -> DataFrame:
    """Return one row per organization, ``by`` group and day ``dt`` with a listing or, once listed, invoices.

    ``aggregations`` maps output names to unrounded USD sums. Results are rounded to cents, with each invoice counted
    once per dimension row that its organization has as of that day. ``last_dt`` is the day before the next row.

    Set ``to_expand`` if the result will be expanded to dense daily rows. This keeps the full number of shuffle
    partitions, which adaptive query execution would otherwise coalesce because they look small.
    """
    period_invoices_df = dated_invoices_df.where(
        F.isnotnull("organization_id") & period.contains("dt")
    )
    # Pre-aggregate so that each organization has only a few rows per day, regardless of its invoice count.
    daily_totals_df = (
        period_invoices_df.unionByName(listings_df, allowMissingColumns=True)
        .groupBy("organization_id", "dt", *by)
        .agg(
            F.sum("listed").alias("listed"),
            *(total.alias(name) for name, total in aggregations.items())
        )
    )
    if to_expand:
        daily_totals_df = daily_totals_df.repartition(
            get_shuffle_partitions(daily_totals_df), "organization_id"
        )
    scaled_amounts = (
        round_to_cents(multiply_by_count(F.col(name), F.col("copies"))).alias(name)
        for name in aggregations
    )
    return (
        daily_totals_df.withColumns(
            {
                "copies": F.sum("listed").over(daily_window()),
                "last_dt": span_end_date(period),
            }
        )
        .where("copies > 0")
        .select("organization_id", "dt", "last_dt", *by, *scaled_amounts)
    )
