"""Anomaly detection for balance changes, adjusted for organization age and size.

A fixed ratio threshold mostly flags new organizations, whose small balances routinely double.
Instead, a regression predicts the magnitude of each change, and the change is scored by its residual.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import round_to_cents
from ledgerloom.models.activity import cumulative_window
from ledgerloom.operators.joins import lookup
from ledgerloom.storage.scratch import materialize

# Changes scoring above this are flagged: 0.6% of them if residuals are normally distributed.
ANOMALY_SCORE_THRESHOLD = 2.5

# Each size class's variance is shrunk toward the global variance, which is weighted as this many observations.
_PRIOR_CHANGE_COUNT = 20

# Minimum standard deviation, in log10 units, so very regular payers don't trigger alerts on tiny deviations.
_MIN_SPREAD = 0.01


def score_balance_changes(
    steps_df: DataFrame, threshold: float = ANOMALY_SCORE_THRESHOLD
) -> DataFrame:
    """Return each daily balance change with its ``expected_move_usd``, ``score`` and ``is_anomaly`` flag.

    The score is the number of standard deviations by which the change's log magnitude exceeds the prediction.
    Increases and decreases are treated the same.
    """
    changes_df = materialize(
        steps_df.select(
            "organization_id",
            "dt",
            F.datediff("dt", F.min("dt").over(cumulative_window())).alias("age_days"),
            F.zeroifnull("previous_balance_usd").alias("previous_balance_usd"),
            round_to_cents(F.expr("paid_usd - refunded_usd")).alias("move_usd"),
            "ratio",
        ).where("move_usd <> 0"),
        "moves",
    )
    log_balance = F.log10(1 + F.abs("previous_balance_usd"))
    log_age = F.log10(1 + F.col("age_days"))
    log_change = F.log10(F.abs("move_usd"))
    predictors = [
        log_balance,
        log_age,
        log_balance * log_balance,
        log_balance * log_age,
        (log_balance == 0).cast("double"),
    ]
    expected, variance = _fit_least_squares(changes_df, log_change, predictors)

    residuals_df = changes_df.withColumns(
        {
            "expected": expected,
            "error": log_change - expected,
            "size_class": F.floor(log_balance),
        }
    )
    smoothed_variance = (F.sum(F.pow("error", 2)) + _PRIOR_CHANGE_COUNT * variance) / (
        F.count("*") + _PRIOR_CHANGE_COUNT
    )
    stddev_df = residuals_df.groupBy("size_class").agg(
        F.greatest(F.sqrt(smoothed_variance), F.lit(_MIN_SPREAD)).alias("spread")
    )
    return (
        lookup(residuals_df, materialize(stddev_df, "spreads"), "size_class")
        .selectExpr(
            *changes_df.columns,
            "power(10, expected) AS expected_move_usd",
            "error / spread AS score"
        )
        .withColumn("is_anomaly", F.col("score") > threshold)
    )


def _fit_least_squares(
    df: DataFrame, label: Column, predictors: list[Column]
) -> tuple[Column, float]:
    """Fit a linear regression for ``label`` and return its prediction column and mean squared error."""
    if df.isEmpty():
        return F.lit(0.0), 0.0
    training_df = df.select(
        label.alias("label"), array_to_vector(F.array(*predictors)).alias("features")
    )
    model = LinearRegression(solver="normal", regParam=1e-4).fit(training_df)
    terms = (
        predictor * float(weight)
        for predictor, weight in zip(predictors, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept)), model.summary.meanSquaredError
