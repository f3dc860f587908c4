"""Detect large day-over-day balance changes.

A balance only changes on the first day of a step (a date range with a constant balance), so alerts are
computed from steps rather than daily rows.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.models.activity import daily_window, cumulative_window
from ledgerloom.models.balances import build_balance_steps
from ledgerloom.models.statuses import AFFECTS_BALANCE
from ledgerloom.operators.ranking import top_per_group
from ledgerloom.period import Period
from ledgerloom.storage.scratch import materialize

# Alert when a balance exceeds this multiple of the previous day's balance.
RATIO_LIMIT = Decimal("1.5")

# Candidate thresholds to evaluate when tuning the alert.
CANDIDATE_LIMITS = tuple(map(Decimal, ("1.1", "1.25", "1.5", "2", "3", "5", "10")))


def get_ratio_alerts(steps: DataFrame) -> DataFrame:
    """Return organization-days whose ratio exceeds ``RATIO_LIMIT``, with the current and previous balances."""
    alerts = steps.where(F.col("ratio") > RATIO_LIMIT)
    return alerts.select(
        "organization_id", "dt", "balance_usd", "previous_balance_usd", "ratio"
    )


def get_balance_change_alerts(steps: DataFrame) -> DataFrame:
    """Return days on which a balance changed by over 50% in either direction. The ratio alert misses most drops."""
    balance = F.col("balance_usd")
    previous_balance = F.col("previous_balance_usd")
    change_type = (
        F.when(F.sign(balance) == -F.sign(previous_balance), "sign_change")
        .when(F.abs(balance) > F.abs(previous_balance), "growth")
        .otherwise("shrink")
    )
    large_changes = steps.where(
        (previous_balance != 0)
        & (2 * F.abs(balance - previous_balance) > F.abs(previous_balance))
    )
    return large_changes.select(
        "organization_id", "dt", balance, previous_balance, change_type.alias("kind")
    )


def get_top_invoices_for_period_alerts(
    dimension: DataFrame, dated_invoices: DataFrame, period: Period
) -> DataFrame:
    """Apply ``get_top_invoices_per_alert`` to the period's ratio alerts.

    The dated invoices are materialized once and reused for both alerting and ranking.
    """
    transactions = dated_invoices.where(AFFECTS_BALANCE).where(
        period.contains("dt") & F.isnotnull("amount_usd")
    )
    transactions = materialize(
        transactions.select(
            "organization_id", "dt", "invoice_id", "status", "amount_usd"
        ),
        "movements",
    )
    return get_top_invoices_per_alert(
        get_ratio_alerts(build_balance_steps(dimension, transactions, period)),
        transactions,
    )


def get_top_invoices_per_alert(
    alerts: DataFrame, dated_invoices: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` payments and refunds by absolute amount for each alert's organization and day.

    The top-N filter runs before the join, so a high-volume day is never shuffled in full.
    """
    transactions = dated_invoices.where(AFFECTS_BALANCE).where("amount_usd IS NOT NULL")
    abs_amount = F.abs("amount_usd")
    key_columns = ["organization_id", "dt"]
    # Sort by the double first: it preserves the order and resolves most comparisons faster than a wide decimal.
    order_by = [
        abs_amount.cast("double").desc(),
        abs_amount.desc(),
        F.asc_nulls_last("invoice_id"),
        "status",
        "amount_usd",
    ]
    top_invoices = top_per_group(transactions, key_columns, order_by, top_n)
    return top_invoices.join(alerts, key_columns).select(
        *key_columns, "ratio", "position", "invoice_id", "status", "amount_usd"
    )


def group_alerts_into_episodes(alerts: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Sessionize each organization's alerts into episodes, starting a new one after a gap of over ``max_gap_days``."""
    return (
        alerts.withColumn(
            "after_pause",
            F.datediff("dt", F.lag("dt").over(daily_window())) > max_gap_days,
        )
        .withColumn("episode", F.count_if("after_pause").over(cumulative_window()))
        .groupBy("organization_id", "episode")
        .agg(
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            F.count("*").alias("alert_days"),
            F.max("ratio").alias("max_ratio"),
            F.min_by("previous_balance_usd", "dt").alias("opening_balance_usd"),
            F.max_by("balance_usd", "dt").alias("closing_balance_usd"),
        )
        .drop("episode")
    )


def sweep_alert_thresholds(
    steps: DataFrame, thresholds: Sequence[Decimal] = CANDIDATE_LIMITS
) -> DataFrame:
    """Count the organization-days, distinct organizations and distinct dates that would alert at each threshold."""
    if min(thresholds) < 1:
        raise ValueError("a limit below 1 would alert on every day without a movement")
    threshold_array = F.lit(sorted(set(thresholds))).cast("array<decimal(4,2)>")
    counts = (
        steps.where(F.col("ratio") > min(thresholds))
        .withColumn("threshold", F.explode(threshold_array))
        .where("ratio > threshold")
        .groupBy("threshold")
        .agg(
            F.count("*").alias("alert_days"),
            F.count_distinct("organization_id").alias("organizations"),
            F.count_distinct("dt").alias("calendar_days"),
        )
    )
    return (
        steps.sparkSession.tvf.explode(threshold_array)
        .toDF("threshold")
        .join(counts, "threshold", "left")
        .fillna(0)
    )
