"""Reports on balances over time, all computed from sparse balance steps rather than dense daily rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import round_to_cents, sum_usd
from ledgerloom.models.activity import span_end_date, cumulative_window
from ledgerloom.models.statuses import IS_REFUNDED
from ledgerloom.operators.days import date_spine, expand_days, expand_months
from ledgerloom.operators.joins import skewed_lookup
from ledgerloom.period import Period
from ledgerloom.storage.scratch import materialize

# Maps each trailing total to its daily amount column and its window length in days.
TRAILING_TOTALS = {
    "paid_7d_usd": ("paid_usd", 7),
    "paid_30d_usd": ("paid_usd", 30),
    "refunded_30d_usd": ("refunded_usd", 30),
}


def get_latest_positions(steps: DataFrame) -> DataFrame:
    """Return each organization's latest balance, peak balance, number of days below zero and last change date."""
    balance = F.col("balance_usd")
    return steps.groupBy("organization_id").agg(
        F.min("dt").alias("first_dt"),
        F.max_by(balance, "dt").alias("balance_usd"),
        F.max(balance).alias("peak_balance_usd"),
        F.min_by("dt", F.struct(-balance, "dt")).alias("peak_dt"),
        F.sum(F.when(balance < 0, F.datediff("last_dt", "dt") + 1).otherwise(0)).alias(
            "negative_days"
        ),
        F.max(F.when(F.col("paid_usd") != F.col("refunded_usd"), F.col("dt"))).alias(
            "last_change_dt"
        ),
    )


def build_monthly_statements(steps: DataFrame) -> DataFrame:
    """Return the opening balance, payments, refunds and closing balance for each organization and month."""
    days_in_month = (
        F.datediff(F.least("last_dt", F.last_day("month")), F.greatest("dt", "month"))
        + 1
    )
    return (
        expand_months(steps, F.col("dt"), F.col("last_dt"))
        .groupBy("organization_id", "month")
        .agg(
            F.sum(days_in_month).cast("int").alias("days"),
            sum_usd("paid_usd", where="dt >= month").alias("paid_usd"),
            sum_usd("refunded_usd", where="dt >= month").alias("refunded_usd"),
            F.max_by("balance_usd", "dt").alias("closing_usd"),
        )
        .withColumn(
            "opening_usd",
            round_to_cents(F.expr("closing_usd - paid_usd + refunded_usd")),
        )
        .select(
            "organization_id",
            "month",
            "days",
            "opening_usd",
            "paid_usd",
            "refunded_usd",
            "closing_usd",
        )
    )


def build_validity_intervals(steps: DataFrame, period: Period) -> DataFrame:
    """Collapse each organization's consecutive days with the same balance into validity intervals (SCD Type 2)."""
    return steps.where("balance_usd IS DISTINCT FROM previous_balance_usd").select(
        "organization_id",
        F.col("dt").alias("valid_from"),
        span_end_date(period).alias("valid_to"),
        "balance_usd",
    )


def compute_trailing_totals(steps: DataFrame, period: Period) -> DataFrame:
    """Compute trailing payments, refunds and refund share for each organization and day.

    Each amount is added on its date and subtracted when it leaves the trailing window. Each total is then a
    running sum over these sparse deltas, which avoids a sliding window over dense daily rows.
    """
    offsets = sorted({0, *(window_days for _, window_days in TRAILING_TOTALS.values())})
    intervals = (
        steps.select(
            "organization_id", F.inline(F.array(*map(_step_deltas_at_offset, offsets)))
        )
        .where(period.contains("dt"))
        .groupBy("organization_id", "dt")
        .agg(
            F.max("balance_usd").alias("balance_usd"),
            *(F.sum(name).alias(name) for name in TRAILING_TOTALS),
        )
        .select(
            "organization_id",
            "dt",
            span_end_date(period).alias("last_dt"),
            F.last("balance_usd", ignorenulls=True)
            .over(cumulative_window())
            .alias("balance_usd"),
            *(
                round_to_cents(F.sum(name).over(cumulative_window())).alias(name)
                for name in TRAILING_TOTALS
            ),
        )
        .withColumn(
            "refund_share_30d",
            F.try_divide(F.col("refunded_30d_usd").cast("double"), "paid_30d_usd"),
        )
    )
    return expand_days(intervals).select(
        "organization_id", "dt", "balance_usd", *TRAILING_TOTALS, "refund_share_30d"
    )


def compute_company_totals(steps: DataFrame, period: Period) -> DataFrame:
    """Return one row per day of the period, with totals across all organizations.

    Steps are first aggregated to daily deltas, so the unpartitioned window processes only one row per day.
    """
    negative_count_delta = F.count_if(F.col("balance_usd") < 0) - F.count_if(
        F.col("previous_balance_usd") < 0
    )
    running_window = Window.orderBy("dt")
    return (
        steps.unionByName(
            date_spine(steps.sparkSession, period), allowMissingColumns=True
        )
        .groupBy("dt")
        .agg(
            (F.count("balance_usd") - F.count("previous_balance_usd")).alias("joined"),
            negative_count_delta.alias("turned_negative"),
            sum_usd("paid_usd").alias("paid_usd"),
            sum_usd("refunded_usd").alias("refunded_usd"),
        )
        .select(
            "dt",
            F.sum("joined").over(running_window).alias("organizations"),
            F.sum("turned_negative")
            .over(running_window)
            .alias("negative_organizations"),
            "paid_usd",
            "refunded_usd",
            round_to_cents(
                F.sum(F.expr("paid_usd - refunded_usd")).over(running_window)
            ).alias("balance_usd"),
        )
    )


def compute_refund_coverage(steps: DataFrame, dated_invoices: DataFrame) -> DataFrame:
    """Return each refund with the previous day's balance, flagging refunds that exceed it.

    Every refund date starts a balance step, so an equi-join is enough to find the balance.
    """
    prior_balances = steps.select(
        "organization_id",
        "dt",
        F.zeroifnull("previous_balance_usd").alias("prior_balance_usd"),
    )
    refunds = materialize(
        dated_invoices.where(IS_REFUNDED).select(
            "invoice_id", "organization_id", "dt", "amount_usd"
        ),
        "refunds",
    )
    return (
        skewed_lookup(refunds, prior_balances, "organization_id", "dt", how="inner")
        .select(*refunds.columns, "prior_balance_usd")
        .withColumn(
            "uncovered", F.expr("coalesce(amount_usd > prior_balance_usd, false)")
        )
    )


def _step_deltas_at_offset(delay: int) -> Column:
    """Build a struct of a step's trailing total deltas ``delay`` days after it starts, with its balance on day 0."""

    def get_delta(amount_col: str, window_days: int) -> Column:
        return {0: F.col(amount_col), window_days: -F.col(amount_col)}.get(
            delay, F.lit(None)
        )

    return F.struct(
        F.date_add("dt", delay).alias("dt"),
        (F.lit(None) if delay else F.col("balance_usd")).alias("balance_usd"),
        *(
            get_delta(amount_col, window_days).alias(name)
            for name, (amount_col, window_days) in TRAILING_TOTALS.items()
        ),
    )
