"""Approximate aggregations using mergeable sketches. The input is scanned once and only sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import round_to_cents, with_amount_usd
from ledgerloom.functions.times import month_start

AMOUNT_QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
RATIO_QUANTILES = (0.5, 0.75, 0.9, 0.95, 0.99)

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

_DISTINCT_ID_COLUMNS = {
    "invoices": "invoice_id",
    "parents": "parent_invoice_id",
    "organizations": "organization_id",
}


def estimate_distinct_counts(dated_invoices: DataFrame) -> DataFrame:
    """Estimate distinct invoices, parents and organizations per month, year and overall from monthly sketches."""
    monthly_sketches = dated_invoices.groupBy(month_start("dt").alias("month")).agg(
        F.count("*").alias("invoice_rows"),
        *(
            F.hll_sketch_agg(column, HLL_LG_CONFIG_K).alias(name)
            for name, column in _DISTINCT_ID_COLUMNS.items()
        ),
    )
    rollup_expr = "stack(3, 'month', month, 'year', trunc(month, 'year'), 'total', NULL) AS (level, period)"
    return (
        monthly_sketches.selectExpr("*", rollup_expr)
        .groupBy("level", "period")
        .agg(
            F.sum("invoice_rows").alias("invoice_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in _DISTINCT_ID_COLUMNS
            ),
        )
    )


def estimate_amount_quantiles(invoices: DataFrame) -> DataFrame:
    """Estimate quantiles of the invoice amount in USD for each status and currency."""
    usd_invoices = with_amount_usd(
        invoices.where("amount IS NOT NULL AND fx_rate IS NOT NULL")
    )
    rounded = usd_invoices.withColumn("amount_usd", round_to_cents(F.col("amount_usd")))
    return _estimate_quantiles(
        rounded, ["status", "currency"], "amount_usd", AMOUNT_QUANTILES
    )


def estimate_ratio_quantiles(steps: DataFrame) -> DataFrame:
    """Estimate quantiles of the day-over-day ratio for days on which a nonzero balance changed."""
    balance_changes = steps.where(
        "previous_balance_usd <> 0 AND balance_usd <> previous_balance_usd"
    )
    return _estimate_quantiles(balance_changes, [], "ratio", RATIO_QUANTILES)


def _estimate_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, probabilities: Sequence[float]
) -> DataFrame:
    stats = df.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.min(value_col).alias("smallest"),
        F.max(value_col).alias("largest"),
        F.percentile_approx(value_col, probabilities, QUANTILE_ACCURACY).alias(
            "estimates"
        ),
    )
    # Clamp to the min and max: the sketch stores doubles, which can push a very large value a cent out of range.
    estimate = F.least(
        F.greatest(F.get("estimates", "position"), "smallest"), "largest"
    )
    return stats.select(
        "*", F.posexplode(F.lit(list(probabilities))).alias("position", "p")
    ).select(*keys, F.col("p").cast("decimal(3,2)"), "n", estimate.alias(value_col))
