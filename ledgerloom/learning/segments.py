"""K-means segmentation of organizations by invoicing behaviour."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import sum_usd, with_amount_usd
from ledgerloom.models.statuses import IS_FAILED, IS_PAID, IS_REFUNDED
from ledgerloom.session import run_in_parallel
from ledgerloom.storage.scratch import materialize

FEATURES = (
    "log10(invoice_rows)",
    "log10(1 + greatest(paid_usd, 0))",
    "failed_share",
    "refunded_share",
)

# K-means converges to a local optimum, so keep the best of several restarts.
NUM_RESTARTS = 4

# Step counts for k-means|| initialization. Higher values are tried only if a cluster is empty.
_INIT_STEPS = (2, 8, 32)


def organization_behaviour(invoices_df: DataFrame) -> DataFrame:
    """Aggregate each organization's invoice row count, total paid, and failure and refund rates."""
    return (
        with_amount_usd(invoices_df.where("organization_id IS NOT NULL"))
        .groupBy("organization_id")
        .agg(
            F.count("*").alias("invoice_rows"),
            sum_usd(where=IS_PAID).alias("paid_usd"),
            (F.count_if(F.expr(IS_FAILED)) / F.count("*")).alias("failed_share"),
            (F.count_if(F.expr(IS_REFUNDED)) / F.count("*")).alias("refunded_share"),
        )
    )


def with_segments(
    behaviour_df: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a ``segment`` using k-means on standardized features. Segments are numbered by ascending invoice volume."""
    behaviour_df = materialize(behaviour_df, "behaviour")
    features = [F.expr(feature) for feature in FEATURES]
    num_distinct_points, *feature_stats = behaviour_df.agg(
        F.count_distinct(*features),
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    if num_distinct_points < 2:
        return behaviour_df.withColumn("segment", F.lit(0))

    scaled = (
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, feature_stats)
    )
    features_df = behaviour_df.withColumn("features", array_to_vector(F.array(*scaled)))
    model = _fit_best_kmeans(features_df, min(num_segments, num_distinct_points), seed)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(features_df).select(
        *behaviour_df.columns, F.get(segment_ids, "prediction").alias("segment")
    )


def _fit_best_kmeans(
    features_df: DataFrame, num_clusters: int, seed: int
) -> KMeansModel:
    def count_non_empty_clusters(model: KMeansModel) -> int:
        return sum(size > 0 for size in model.summary.clusterSizes)

    for init_steps in _INIT_STEPS:
        estimators = (
            KMeans(
                k=num_clusters,
                seed=seed + n,
                initSteps=init_steps,
                maxIter=50,
                tol=0.02,
            )
            for n in range(NUM_RESTARTS)
        )
        models = run_in_parallel(
            features_df.sparkSession,
            *(partial(estimator.fit, features_df) for estimator in estimators)
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        if count_non_empty_clusters(best_model) == num_clusters:
            break
    return best_model
