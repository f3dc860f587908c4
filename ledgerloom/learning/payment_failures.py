"""Payment failure prediction.

A logistic regression on invoice features gives the base log odds. A per-organization offset then
adjusts for how far the organization's past failures deviated from those predictions.
"""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.models.organizations import get_organization_countries
from ledgerloom.models.statuses import IS_FAILED, IS_PAYMENT_ATTEMPT
from ledgerloom.operators.joins import lookup, skewed_lookup
from ledgerloom.storage.scratch import materialize

# The regression uses only these invoice columns, the USD amount and the organization's country.
INVOICE_FEATURES = ("type", "currency", "payment_method")
CATEGORICAL_FEATURES = (*INVOICE_FEATURES, "country_code")

# Feature values are hashed into this many buckets, so none is dropped regardless of cardinality.
NUM_HASH_FEATURES = 2**17

# L2 penalties (inverse prior variances, in log odds) that shrink rare values and small organizations toward the mean.
FEATURE_PENALTY = 8.0
ORGANIZATION_PENALTY = 4.0

# Keeps probabilities strictly between 0 and 1.
_MAX_LOG_ODDS = 15


def get_payment_attempts(dated_invoices_df: DataFrame) -> DataFrame:
    """Return paid and failed invoices with their features, log-scale amount bucket and ``failed`` label."""
    # Buckets are half a power of ten wide and centered on 1,000 USD, which is also imputed for null amounts.
    amount_bucket = F.zeroifnull(
        F.rint(2 * F.log10((1 + F.abs("amount_usd").cast("double")) / 1000))
    )
    return dated_invoices_df.where(IS_PAYMENT_ATTEMPT).select(
        "invoice_id",
        "organization_id",
        "dt",
        F.expr(IS_FAILED).alias("failed"),
        *INVOICE_FEATURES,
        amount_bucket.alias("size"),
    )


@dataclass(frozen=True)
class FailureModel:
    """A base log-odds ``regression``, plus the ``country_code`` and offset (``shift``) of known ``organizations``."""

    regression: PipelineModel
    organizations: DataFrame

    @classmethod
    def fit(cls, attempts_df: DataFrame, organizations_df: DataFrame) -> "FailureModel":
        """Fit the model on pre-aggregated attempt counts, so optimizer iterations don't rescan the invoices."""
        countries_df = get_organization_countries(organizations_df)
        counts_df = attempts_df.groupBy(
            "organization_id", *INVOICE_FEATURES, "size"
        ).agg(F.count("*").alias("attempts"), F.count_if("failed").alias("failures"))
        counts_df = materialize(
            lookup(counts_df, countries_df, "organization_id", origin=attempts_df),
            "attempts",
        )
        regression = _fit_regression(counts_df)
        # One Newton step from zero on each organization's penalized likelihood.
        gradient = F.sum(F.expr("failures - attempts * prediction"))
        fisher_information = F.sum(F.expr("attempts * prediction * (1 - prediction)"))
        offsets_df = (
            _with_base_log_odds(counts_df, regression)
            .withColumn("prediction", 1 / (1 + F.exp(-F.col("base_odds"))))
            .groupBy("organization_id")
            .agg(
                (gradient / (fisher_information + ORGANIZATION_PENALTY)).alias("shift")
            )
        )
        return cls(
            regression,
            materialize(
                countries_df.join(offsets_df, "organization_id", "full"),
                "organization-shifts",
            ),
        )

    def score(self, attempts_df: DataFrame) -> DataFrame:
        """Add ``failure_probability``. Unseen feature values and organizations are treated as average."""
        log_odds = F.col("base_odds") + F.zeroifnull("shift")
        clamped_log_odds = F.least(
            F.greatest(log_odds, F.lit(-_MAX_LOG_ODDS)), F.lit(_MAX_LOG_ODDS)
        )
        enriched_df = skewed_lookup(attempts_df, self.organizations, "organization_id")
        scored_df = _with_base_log_odds(enriched_df, self.regression)
        return scored_df.select(
            *attempts_df.columns,
            (1 / (1 + F.exp(-clamped_log_odds))).alias("failure_probability"),
        )


def _fit_regression(counts_df: DataFrame) -> PipelineModel:
    # Laplace smoothing: one pseudo-attempt per outcome keeps the log odds finite if the training data has only one class.
    prior_df = counts_df.sparkSession.sql(
        "SELECT 0D AS size, 2L AS attempts, 1L AS failures"
    )
    training_df = materialize(
        counts_df.unionByName(prior_df, allowMissingColumns=True)
        .groupBy(*CATEGORICAL_FEATURES, "size")
        .agg(F.sum("attempts").alias("attempts"), F.sum("failures").alias("failures"))
        .selectExpr(
            *CATEGORICAL_FEATURES,
            "size",
            "stack(2, 1D, failures, 0D, attempts - failures) AS (label, attempts)",
        )
        .where("attempts > 0"),
        "attempt-cells",
    )
    penalty = FEATURE_PENALTY / training_df.agg(F.sum("attempts")).first()[0]
    stages = [
        FeatureHasher(
            inputCols=[*map(_token, CATEGORICAL_FEATURES), "size"],
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
        ),
        LogisticRegression(
            family="binomial",
            weightCol="attempts",
            regParam=penalty,
            standardization=False,
            tol=1e-4,
        ),
    ]
    return Pipeline(stages=stages).fit(_with_feature_tokens(training_df))


def _with_base_log_odds(df: DataFrame, regression: PipelineModel) -> DataFrame:
    return regression.transform(_with_feature_tokens(df)).withColumn(
        "base_odds", vector_to_array("rawPrediction")[1]
    )


def _with_feature_tokens(df: DataFrame) -> DataFrame:
    """Add a trimmed, lowercase string token for each categorical feature. Null is its own category."""
    normalized = {
        feature: F.lower(F.trim(F.col(feature).cast("string")))
        for feature in CATEGORICAL_FEATURES
    }
    return df.withColumns(
        {
            _token(feature): F.concat_ws("=", F.lit(""), value)
            for feature, value in normalized.items()
        }
    )


def _token(trait: str) -> str:
    return f"{trait}_token"
