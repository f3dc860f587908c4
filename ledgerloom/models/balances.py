"""Running balances (paid minus refunded), in the compact form used by alerts and reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import balance_ratio, round_to_cents, sum_where
from ledgerloom.models.activity import (
    aggregate_active_days,
    prior_days_window,
    get_organization_listings,
    cumulative_window,
)
from ledgerloom.models.statuses import AFFECTS_BALANCE, IS_PAID, IS_REFUNDED
from ledgerloom.operators.days import expand_days
from ledgerloom.period import Period


def build_balance_steps(
    dimension_df: DataFrame,
    dated_invoices_df: DataFrame,
    period: Period,
    opening_balances_df: DataFrame | None = None,
    to_expand: bool = False,
) -> DataFrame:
    """Return each organization's balance history as contiguous, non-overlapping date ranges (steps).

    On ``dt``, ``paid_usd`` and ``refunded_usd`` change the balance from ``previous_balance_usd`` to
    ``balance_usd``, with the day-over-day ``ratio``. The balance is then constant through ``last_dt``.
    Unlike in the fact table, invoices with a null amount count as 0. ``opening_balances_df`` holds the
    ``opening_usd`` of organizations that carry a balance into the period.
    """
    listings_df = get_organization_listings(
        dimension_df.where("organization_id IS NOT NULL"), period
    )
    aggregations = {
        "paid_usd": F.zeroifnull(sum_where("amount_usd", IS_PAID)),
        "refunded_usd": F.zeroifnull(sum_where("amount_usd", IS_REFUNDED)),
    }
    return with_balances(
        aggregate_active_days(
            listings_df,
            dated_invoices_df.where(AFFECTS_BALANCE),
            period,
            aggregations,
            to_expand=to_expand,
        ),
        opening_balances_df,
    )


def with_balances(
    daily_totals_df: DataFrame, opening_balances_df: DataFrame | None = None
) -> DataFrame:
    """Add balance, previous balance and ratio, given one ``paid_usd`` and ``refunded_usd`` per organization and day."""
    net_amount = F.sum(F.expr("paid_usd - refunded_usd"))
    balance = net_amount.over(cumulative_window())
    previous_balance = net_amount.over(prior_days_window())
    if opening_balances_df is not None:
        daily_totals_df = daily_totals_df.join(
            opening_balances_df, "organization_id", "left"
        )
        opening_balance = F.zeroifnull("opening_usd")
        balance = opening_balance + balance
        previous_balance = F.coalesce(opening_balance + previous_balance, "opening_usd")
    return (
        daily_totals_df.withColumns(
            {
                "balance_usd": round_to_cents(balance),
                "previous_balance_usd": round_to_cents(previous_balance),
            }
        )
        .withColumn(
            "ratio", balance_ratio(F.col("balance_usd"), F.col("previous_balance_usd"))
        )
        .drop("opening_usd")
    )


def daily_balances(
    dimension_df: DataFrame,
    dated_invoices_df: DataFrame,
    period: Period,
    opening_balances_df: DataFrame | None = None,
) -> DataFrame:
    """Expand the balance steps to one row per organization and day."""
    return expand_days(
        build_balance_steps(
            dimension_df, dated_invoices_df, period, opening_balances_df, to_expand=True
        )
    ).selectExpr(
        "organization_id",
        "dt",
        "IF(dt = first_dt, paid_usd, 0) AS paid_usd",
        "IF(dt = first_dt, refunded_usd, 0) AS refunded_usd",
        "balance_usd",
        "IF(dt = first_dt, previous_balance_usd, balance_usd) AS previous_balance_usd",
        "CASE WHEN dt = first_dt THEN ratio WHEN balance_usd = 0 THEN 0 ELSE 1 END AS ratio",
    )


def find_busiest_organization(
    dimension_df: DataFrame, invoices_df: DataFrame, period: Period
) -> int | None:
    """Return the ID of the organization listed in the period with the most invoice rows; ties go to the smallest ID."""
    candidates_df = (
        get_organization_listings(dimension_df, period)
        .where("organization_id IS NOT NULL")
        .select("organization_id")
        .distinct()
    )
    invoice_counts_df = candidates_df.join(
        invoices_df.groupBy("organization_id").count(), "organization_id", "left"
    )
    top_row = invoice_counts_df.orderBy(
        F.desc_nulls_last("count"), "organization_id"
    ).first()
    return top_row.organization_id if top_row else None
