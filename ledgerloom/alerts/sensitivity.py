"""Measure how sensitive balance alerts are to the randomly generated invoice dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.alerts.balance import get_ratio_alerts
from ledgerloom.functions.money import with_amount_usd
from ledgerloom.models.balances import build_balance_steps
from ledgerloom.models.invoice_dates import seeded_random_date, parent_origins
from ledgerloom.models.statuses import AFFECTS_BALANCE
from ledgerloom.operators.joins import skewed_lookup
from ledgerloom.period import Period
from ledgerloom.storage.scratch import materialize


def compare_alerts_across_seeds(
    dimension: DataFrame,
    invoices: DataFrame,
    invoice_dates: DataFrame,
    period: Period,
    seeds: Sequence[int],
) -> DataFrame:
    """Compare each organization's alert counts using the frozen dates and using dates resampled with each seed.

    Alerting in every draw indicates a real balance jump; alerting in only some is an artifact of the dates.
    Only parent invoices with a frozen date are resampled, so every draw contains the same invoices. A parent
    with no known creation date keeps its frozen date. All draws run in a single query plan, using
    (organization, draw) as a composite key.
    """
    if not seeds:
        raise ValueError("at least one fresh draw is needed")
    resampled_dates = (
        F.coalesce(seeded_random_date(seed), "random_date") for seed in seeds
    )
    dates_by_parent = materialize(
        parent_origins(dimension, invoices)
        .join(invoice_dates.where("random_date IS NOT NULL"), "parent_invoice_id")
        .select(
            "parent_invoice_id", F.array("random_date", *resampled_dates).alias("days")
        ),
        "drawn-days",
    )
    dated_invoices = with_amount_usd(
        skewed_lookup(
            invoices.where(AFFECTS_BALANCE),
            dates_by_parent,
            "parent_invoice_id",
            how="inner",
        )
    )
    steps = build_balance_steps(
        _key_by_organization_and_draw(
            dimension.withColumn(
                "draw", F.explode(F.sequence(F.lit(0), F.lit(len(seeds))))
            )
        ),
        _key_by_organization_and_draw(
            dated_invoices.select("*", F.posexplode("days").alias("draw", "dt"))
        ),
        period,
    )
    is_resampled = F.col("draw") > 0
    return (
        get_ratio_alerts(steps)
        .select("organization_id.*")
        .groupBy("organization_id")
        .agg(
            F.count_if(~is_resampled).alias("frozen_alert_days"),
            (F.count_if(is_resampled) / len(seeds)).alias("mean_alert_days"),
            (F.count_distinct(F.when(is_resampled, F.col("draw"))) / len(seeds)).alias(
                "alerting_share"
            ),
        )
    )


def _key_by_organization_and_draw(df: DataFrame) -> DataFrame:
    return df.where("organization_id IS NOT NULL").withColumn(
        "organization_id", F.struct("organization_id", "draw")
    )
