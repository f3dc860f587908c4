"""Queries for generating, investigating and tuning alerts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.alerts.balance import (
    group_alerts_into_episodes,
    get_top_invoices_for_period_alerts,
    get_ratio_alerts,
    get_balance_change_alerts,
    sweep_alert_thresholds,
)
from ledgerloom.alerts.notices import store_task_notifications
from ledgerloom.alerts.sensitivity import compare_alerts_across_seeds
from ledgerloom.models.books import Ledger
from ledgerloom.models.daily_fact import RATIO
from ledgerloom.period import Period
from ledgerloom.storage.warehouse import Warehouse


def balance_ratio_check(
    spark: SparkSession, source: str, period: Period | None = None
) -> DataFrame:
    """Return organization-days whose balance exceeds 1.5 times the previous day's.

    The balance is cumulative payments minus refunds. The ratio is absolute and rounded to two decimal places,
    so a sign change can trigger an alert, but a drop towards zero or a change from a zero balance cannot.
    """
    return get_ratio_alerts(Ledger(spark, source).steps(period)).select(
        "organization_id", "dt", F.col("ratio").alias(RATIO)
    )


def balance_ratio_check_since(
    spark: SparkSession,
    source: str,
    since: date | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Run the ratio check on recent days, by default the period's last calendar month.

    Returns one row per alerting organization-day on or after ``since``, with the current and previous balances.
    Balances are still computed from the full history.
    """
    since = since or (period or Period()).last_day.replace(day=1)
    return get_ratio_alerts(Ledger(spark, source).steps(period)).where(
        F.col("dt") >= since
    )


def balance_swing_alerts(
    spark: SparkSession, source: str, period: Period | None = None
) -> DataFrame:
    """Return all daily balance changes of over 50%, including drops and sign changes.

    Returns one row per alerting organization-day with a nonzero previous balance. ``kind`` is sign_change,
    growth or shrink.
    """
    return get_balance_change_alerts(Ledger(spark, source).steps(period))


def alert_invoice_drilldown(
    spark: SparkSession, source: str, period: Period | None = None
) -> DataFrame:
    """Return the three largest invoices for each balance alert.

    Returns one row per alert and rank. The day's payments and refunds are ranked by absolute USD amount,
    with ties broken by invoice id.
    """
    ledger = Ledger(spark, source)
    return get_top_invoices_for_period_alerts(
        ledger.dimension, ledger.dated, period or Period()
    )


def alert_episodes(
    spark: SparkSession, source: str, period: Period | None = None
) -> DataFrame:
    """Group alerts at most a week apart into episodes, so each incident produces one notification.

    Returns one row per episode, with its maximum ratio and its opening and closing balances.
    """
    return group_alerts_into_episodes(
        get_ratio_alerts(Ledger(spark, source).steps(period))
    )


def alert_threshold_sweep(
    spark: SparkSession, source: str, period: Period | None = None
) -> DataFrame:
    """Count the alerts that each candidate ratio threshold would raise.

    Returns one row per threshold, with counts of alerting organization-days, distinct organizations and dates.
    """
    return sweep_alert_thresholds(Ledger(spark, source).steps(period))


def alert_date_sensitivity(
    spark: SparkSession, source: str, period: Period | None = None, draws: int = 4
) -> DataFrame:
    """Check whether each organization still alerts when the synthetic invoice dates are resampled.

    Returns one row per organization that alerts with the frozen dates or in any resampled draw.
    ``alerting_share`` is the fraction of resampled draws in which it alerts at least once.
    """
    ledger = Ledger(spark, source)
    return compare_alerts_across_seeds(
        ledger.dimension,
        ledger.invoices,
        ledger.invoice_dates,
        period or Period(),
        range(1, draws + 1),
    )


def run_results_alerts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Store an alert for each tagged check that reported failures in a check task's result file.

    Returns one row per result file and check, with a preformatted message. Only the first item for each check
    is used, and malformed documents are skipped. Reruns are incremental and never store duplicate alerts.
    """
    ledger = Ledger(spark, source)
    warehouse = Warehouse.at(spark, output)
    alerts_table = warehouse.audit("task_alerts")
    processed_table = warehouse.audit("examined_results")
    return store_task_notifications(
        alerts_table,
        processed_table,
        ledger.read("run_results"),
        ledger.read("check_nodes"),
    )
