"""Balance forecasting.

An organization's future payments are predicted from its daily payment rate to date and its age. For
each age in weeks, the model takes the historical median of the subsequent balance change as a multiple
of that rate. The median minimizes absolute error and is robust to occasional very large invoices. Also
for robustness, the rate replaces an organization's largest daily total with the mean of its other paying days.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.models.activity import daily_window, cumulative_window
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.median import lower_median
from ledgerloom.storage.scratch import materialize

HORIZON_DAYS = 30

# Organizations older than this are treated as one age group.
MATURE_WEEKS = 52

# Multiples are clamped to fit their decimal type, which does not affect their median.
_MAX_MULTIPLE = 99_999


def forecast_balances(
    steps_df: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each organization's balance on ``cutoff``, and its forecast and actual balance ``horizon_days`` later.

    The forecast uses no data after the cutoff. The actual balance is null if ``steps_df`` ends before the horizon.
    """
    snapshots_df = materialize(
        _build_snapshots(steps_df, cutoff, horizon_days), "snapshots"
    )
    multiple = F.expr("(next_balance_usd - balance_usd) / daily_rate")
    clamped_multiple = F.least(
        F.greatest(multiple, F.lit(-_MAX_MULTIPLE)), F.lit(_MAX_MULTIPLE)
    ).cast("decimal(6,1)")
    history_df = snapshots_df.where("horizons < 0 AND daily_rate > 0").withColumn(
        "multiple", clamped_multiple
    )
    multiples_df = lower_median(
        history_df, ["age_weeks"], "multiple", "multiple", weight="paying_days"
    )
    return lookup(
        snapshots_df.where("horizons = 0"), multiples_df, "age_weeks"
    ).selectExpr(
        "organization_id",
        "balance_usd AS cutoff_balance_usd",
        "next_balance_usd AS actual_balance_usd",
        "balance_usd + coalesce(multiple, 0) * daily_rate AS forecast_balance_usd",
    )


def _build_snapshots(steps_df: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Snapshot each organization on every date that is a whole number of ``horizons`` from the cutoff."""
    cumulative_columns = {
        "first_dt": F.min("dt").over(cumulative_window()),
        "paid_to_date": F.sum(F.col("paid_usd").cast("double")).over(
            cumulative_window()
        ),
        "largest_paid": F.max(F.col("paid_usd").cast("double")).over(
            cumulative_window()
        ),
        "paying_days": F.count_if(F.col("paid_usd") > 0).over(cumulative_window()),
    }
    first_horizon = F.ceil(F.datediff("dt", F.lit(cutoff)) / horizon_days).cast("int")
    last_horizon = F.floor(F.datediff("last_dt", F.lit(cutoff)) / horizon_days).cast(
        "int"
    )
    age_days = F.datediff("dt", "first_dt")
    trimmed_total_paid = F.expr(
        "greatest(try_divide(paid_to_date - largest_paid, paying_days - 1) * paying_days, 0)"
    )
    return (
        steps_df.withColumns(cumulative_columns)
        .where(first_horizon <= last_horizon)
        .withColumn("horizons", F.explode(F.sequence(first_horizon, last_horizon)))
        .withColumn("dt", F.date_add(F.lit(cutoff), F.col("horizons") * horizon_days))
        .select(
            "organization_id",
            "horizons",
            "balance_usd",
            F.lead("balance_usd").over(daily_window()).alias("next_balance_usd"),
            "paying_days",
            F.least(F.floor(age_days / 7), F.lit(MATURE_WEEKS)).alias("age_weeks"),
            (trimmed_total_paid / (age_days + 1)).alias("daily_rate"),
        )
    )
