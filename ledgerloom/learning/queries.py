"""Queries that train a model on the data in a source folder and return its predictions."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.learning.anomalies import score_balance_changes
from ledgerloom.learning.forecast import HORIZON_DAYS, forecast_balances
from ledgerloom.learning.payment_failures import FailureModel, get_payment_attempts
from ledgerloom.learning.segments import organization_behaviour, with_segments
from ledgerloom.models.books import Ledger
from ledgerloom.period import Period, today


def invoice_failure_model(
    spark: SparkSession, source: str, since: date | None = None
) -> DataFrame:
    """Train a payment failure model on invoices before ``since`` and score those from that date on.

    Returns one row per paid or failed invoice on or after ``since``, which defaults to the start of the year.
    No feature depends on the payment's outcome, which avoids target leakage.
    """
    ledger = Ledger(spark, source)
    since = since or today().replace(month=1, day=1)
    attempts_df = get_payment_attempts(ledger.dated)
    model = FailureModel.fit(
        attempts_df.where(F.col("dt") < since), ledger.organizations
    )
    return model.score(attempts_df.where(F.col("dt") >= since)).select(
        "invoice_id", "dt", "failed", "failure_probability"
    )


def organization_segments(spark: SparkSession, source: str, seed: int = 0) -> DataFrame:
    """Cluster organizations into five segments by invoice volume, payments, failures and refunds.

    Returns one row per organization with invoices, so alerts and reports can compare similar organizations.
    """
    return with_segments(
        organization_behaviour(Ledger(spark, source).invoices), seed=seed
    )


def organization_balance_forecast(
    spark: SparkSession, source: str, period: Period | None = None
) -> DataFrame:
    """Forecast each organization's period-end balance from a cutoff 30 days earlier, alongside the actual balance.

    Returns one row per organization that exists at the cutoff. The forecast uses no data dated after the cutoff.
    """
    period = period or Period()
    return forecast_balances(
        Ledger(spark, source).steps(period), period.last_day - timedelta(HORIZON_DAYS)
    )


def balance_anomaly_scores(
    spark: SparkSession, source: str, period: Period | None = None
) -> DataFrame:
    """Score how anomalous each daily balance change is, given the organization's age and size.

    Returns one row per organization-day with a change. The ``ratio`` used by the fixed-threshold check is
    included for comparison.
    """
    return score_balance_changes(Ledger(spark, source).steps(period))
