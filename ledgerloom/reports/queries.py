"""Reporting queries over the data in a source directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.models.books import Ledger
from ledgerloom.period import Period, today
from ledgerloom.reports import (
    collection,
    estimates,
    exchange_rates,
    links,
    positions,
    revenue,
)
from ledgerloom.storage.warehouse import Warehouse


def latest_organization_position(
    spark: SparkSession, source: str, period: Period | None = None
) -> DataFrame:
    """Return each organization's current balance, peak balance, last movement and time with a negative balance.

    One row per organization that exists during the period, including those without invoices.
    """
    return positions.get_latest_positions(Ledger(spark, source).steps(period))


def monthly_organization_statement(
    spark: SparkSession, source: str, period: Period | None = None
) -> DataFrame:
    """Build monthly statements with opening balance, payments, refunds and closing balance.

    One row per organization and month in which it exists. Opening plus paid minus refunded equals closing.
    """
    return positions.build_monthly_statements(Ledger(spark, source).steps(period))


def balance_intervals(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Store the daily balances as validity intervals, since balances are unchanged on most days.

    One row per organization and maximal run of consecutive days with the same balance. Both bounds are inclusive.
    """
    period = period or Period()
    intervals = positions.build_validity_intervals(
        Ledger(spark, source).steps(period), period
    )
    return Warehouse.at(spark, output).mart("balance_intervals").replace(intervals)


def trailing_window_totals(
    spark: SparkSession, source: str, period: Period | None = None
) -> DataFrame:
    """Compute trailing 7-day and 30-day payments and the refund share for every organization and day.

    The windows include the current day. The share is 30-day refunds divided by 30-day payments, or null if there
    are no payments.
    """
    period = period or Period()
    return positions.compute_trailing_totals(
        Ledger(spark, source).steps(period, to_expand=True), period
    )


def company_daily_totals(
    spark: SparkSession, source: str, period: Period | None = None
) -> DataFrame:
    """Aggregate daily payments, refunds and balances across all organizations.

    One row per day of the period, with counts of existing organizations and of those with a negative balance.
    """
    period = period or Period()
    return positions.compute_company_totals(Ledger(spark, source).steps(period), period)


def refund_balance_lookup(
    spark: SparkSession, source: str, period: Period | None = None
) -> DataFrame:
    """Look up the balance before each refund, to find refunds that exceed the available balance.

    One row per refund included in the fact table. A refund is ``uncovered`` if it exceeds the previous day's balance.
    """
    ledger = Ledger(spark, source)
    return positions.compute_refund_coverage(ledger.steps(period), ledger.dated)


def organization_dimension_enriched(spark: SparkSession, source: str) -> DataFrame:
    """Enrich each organization with lifetime invoice metrics, main currency and time to first payment.

    One row per organization id. All invoices are included, whether or not they have a date.
    """
    ledger = Ledger(spark, source)
    return revenue.enrich_organizations(ledger.dimension, ledger.invoices)


def country_month_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate paid and refunded USD by country and month, with subtotals and a grand total.

    ``level`` distinguishes a subtotal's null from an unknown country. An organization with conflicting country
    codes is assigned the smallest one.
    """
    ledger = Ledger(spark, source)
    return revenue.aggregate_revenue_by_country_month(
        ledger.organizations, ledger.dated
    )


def top_organizations_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Return the top ten organizations by payments in each month, with their share of the monthly total.

    Only organizations with a positive payment total are ranked. Ties are broken by the smaller id.
    """
    return revenue.find_top_payers(Ledger(spark, source).dated)


def cohort_paid_curve(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Compute paying organization counts and paid amounts by creation-month cohort and age in months.

    One row per cohort and age up to ``as_of``, including months without payments.
    """
    ledger = Ledger(spark, source)
    return revenue.compute_cohort_curves(
        ledger.dimension, ledger.dated, as_of or today()
    )


def outstanding_invoice_ageing(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Group each organization's unpaid invoices into ageing buckets.

    One row per organization (including null), covering open, pending and processing invoices dated up to ``as_of``.
    """
    return collection.compute_receivables_ageing(
        Ledger(spark, source).dated, as_of or today()
    )


def payment_failure_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute payment failure rates by payment method and currency.

    One row per pair, based on paid and failed invoices. Padding and ASCII case are ignored, and blank strings are
    treated as null.
    """
    return collection.compute_failure_rates(Ledger(spark, source).invoices)


def parent_invoice_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each parent invoice's date, size, organizations, statuses and paid portion.

    One row per non-null parent, aggregated over its direct child invoices.
    """
    ledger = Ledger(spark, source)
    return collection.summarize_parent_invoices(ledger.invoices, ledger.invoice_dates)


def fx_rate_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Find invoices whose exchange rate deviates by over 20% from the reference rate for their currency and month.

    The reference rate is the exact lower median of the positive rates. ``error_usd`` is the amount that the outlier
    rate adds to the invoice's value.
    """
    return exchange_rates.find_rate_outliers(Ledger(spark, source).dated)


def missing_fx_rate_fill(spark: SparkSession, source: str) -> DataFrame:
    """Return invoices with a missing exchange rate, valued by forward-filling their currency's last known rate.

    The fill value is the lower median rate of the latest day, on or before the invoice date, on which the currency
    has a positive rate.
    """
    return exchange_rates.forward_fill_rates(Ledger(spark, source).dated)


def open_invoice_revaluation(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Compute the unrealized FX gain or loss on unpaid invoices since they were booked.

    One row per raw currency value, including null. The gain is null if the code is malformed or too few
    invoices support a rate. ``unrevalued_rows`` counts the invoices excluded from the gain.
    """
    return exchange_rates.compute_revaluations(
        Ledger(spark, source).dated, as_of or today()
    )


def fx_settlement_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Compare invoiced and paid USD amounts for each pair of invoice currency and payment currency.

    Only paid invoices with both amounts and both rates are compared. An invoice is mismatched if the two values
    differ by over 1%.
    """
    return exchange_rates.compute_settlement_gaps(Ledger(spark, source).invoices)


def invoice_root_resolution(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each invoice's root through a parent chain of any depth, and flag cycles.

    One row per invoice id. Root and depth are null if the chain leads to a cycle.
    """
    return links.find_invoice_roots(Ledger(spark, source).invoices)


def organization_billing_groups(spark: SparkSession, source: str) -> DataFrame:
    """Find the connected components of organizations that are billed together, directly or transitively.

    One row per organization with invoices. Two organizations are connected if they share a parent invoice, and each
    group is identified by its smallest organization id.
    """
    return links.find_billing_groups(Ledger(spark, source).invoices)


def approx_monthly_distinct_counts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct counts of invoices, parents and organizations per month, per year and overall.

    One row per level and period. The row counts are exact; the estimates have a standard error below 1%.
    """
    return estimates.estimate_distinct_counts(Ledger(spark, source).dated)


def approx_amount_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate quantiles of invoice values in USD for each status and currency.

    One row per group and quantile ``p``, with the group's exact size ``n``.
    """
    return estimates.estimate_amount_quantiles(Ledger(spark, source).invoices)


def approx_ratio_quantiles(
    spark: SparkSession, source: str, period: Period | None = None
) -> DataFrame:
    """Estimate quantiles of the balance ratio on days with a movement, to assess how unusual a ratio of 1.5 is.

    One row per quantile ``p``. Days whose previous balance is zero are excluded.
    """
    return estimates.estimate_ratio_quantiles(Ledger(spark, source).steps(period))
