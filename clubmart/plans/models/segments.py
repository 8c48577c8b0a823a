"""Segment buyers by recency, frequency and monetary value (RFM)."""

from datetime import datetime
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from clubmart.plans.sales.spending import compute_rfm_metrics
from clubmart.scratch import materialize
from clubmart.session import run_concurrently

MEASURES = ("recency_days", "purchase_count", "total_spent")

# K-means can converge to a poor local optimum, so try several seeds and keep the best model.
SEEDS = (1, 2, 3)


def segment_members(
    purchases: DataFrame,
    members: DataFrame,
    as_of: datetime | str,
    num_segments: int = 5,
) -> DataFrame:
    """Cluster buyers by k-means on the standardised logarithms of the three ``MEASURES``."""
    rfm = compute_rfm_metrics(purchases, as_of).join(members, "member_id", "left_semi")
    buyers = materialize(rfm.select("member_id", *MEASURES))
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in MEASURES
    ]
    stat_exprs = [struct(avg(feature), stddev_pop(feature)) for feature in log_features]
    distinct_count, *feature_stats = buyers.agg(
        approx_count_distinct(array(*log_features)), *stat_exprs
    ).first()
    if (num_segments := min(num_segments, distinct_count)) < 2:
        return buyers.withColumn("segment", lit(0))

    standardised = [
        (feature - mean) / stddev if stddev > 0 else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, feature_stats)
    ]
    vectors = buyers.withColumn("features", array_to_vector(array(*standardised)))
    estimators = [
        KMeans(
            k=num_segments,
            seed=seed,
            maxIter=40,
            tol=0.01,
            solver="row",
            predictionCol="segment",
        )
        for seed in SEEDS
    ]
    models = run_concurrently(
        buyers.sparkSession,
        [partial(estimator.fit, vectors) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).drop("features")
