"""Predict member lapse (churn): which past buyers will make no purchase in the next period."""

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, lit, log1p, when

from clubmart.functions.times import SECONDS_PER_DAY, seconds_between, utc
from clubmart.scratch import materialize
from clubmart.session import run_concurrently

RECENT_DAYS = (90, 180)
REGULARISATION = 0.001


class LapseMetrics(NamedTuple):
    """Evaluation metrics for lapse predictions. ROC AUC is None unless both classes are present."""

    members: int
    lapsed_share: float | None
    mean_probability: float | None
    area_under_roc: float | None


def predict_member_lapse(
    purchases: DataFrame,
    members: DataFrame,
    cutoff: datetime | str,
    period_end: datetime | str,
) -> DataFrame:
    """Return each buyer's lapse_probability and actual outcome for the period from the cutoff.

    The model is trained on the preceding period, whose labels are known by the cutoff. No data at
    or after the cutoff leaks into the features or the training labels.
    """
    cutoff, period_end = utc(cutoff), utc(period_end)
    periods = (cutoff - (period_end - cutoff), cutoff), (cutoff, period_end)
    training, holdout = run_concurrently(
        purchases.sparkSession,
        [
            partial(materialize, _build_labelled_examples(purchases, members, *period))
            for period in periods
        ],
    )

    example_count, lapsed_count = training.agg(count("*"), count_if("lapsed")).first()
    if 0 < lapsed_count < example_count:
        labelled = training.withColumn("label", col("lapsed").cast("double"))
        model = LogisticRegression(regParam=REGULARISATION, tol=1e-3).fit(labelled)
        holdout = model.transform(holdout)
        probability = vector_to_array(col("probability"))[1]
    else:
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        probability = lit((lapsed_count + 1) / (example_count + 2))
    return holdout.select("member_id", probability.alias("lapse_probability"), "lapsed")


def evaluate_lapse_predictions(predictions: DataFrame) -> LapseMetrics:
    """Measure the calibration and ranking quality of predictions on their holdout period."""
    labelled = predictions.withColumn("label", col("lapsed").cast("double"))
    summary = labelled.agg(count("*"), avg("label"), avg("lapse_probability"))
    member_count, lapsed_share, mean_probability = summary.first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="lapse_probability")
    auc = (
        evaluator.evaluate(labelled) if member_count and 0 < lapsed_share < 1 else None
    )
    return LapseMetrics(member_count, lapsed_share, mean_probability, auc)


def _build_labelled_examples(
    purchases: DataFrame, members: DataFrame, cutoff: datetime, period_end: datetime
) -> DataFrame:
    """Build member features as of ``cutoff``, with a lapse label for ``[cutoff, period_end)``."""
    sold_at = col("transaction_ts")
    days_ago = when(
        sold_at < cutoff, seconds_between(sold_at, lit(cutoff)) / SECONDS_PER_DAY
    )
    recency = F.min(days_ago)
    tenure = F.max(days_ago)
    purchase_count = count(days_ago)
    estimated_missed_purchases = recency * purchase_count / (tenure + 30)
    recent_counts = [count_if(days_ago < days) for days in RECENT_DAYS]
    features = [
        recency,
        tenure,
        purchase_count,
        estimated_missed_purchases,
        *recent_counts,
    ]
    return (
        purchases.filter(sold_at < period_end)
        .groupBy("member_id")
        .agg(
            purchase_count.alias("purchase_count"),
            array(*map(log1p, features)).alias("signals"),
            (F.max(sold_at) < cutoff).alias("lapsed"),
        )
        .filter(col("purchase_count") > 0)
        .join(members, "member_id", "left_semi")
        .select(
            "member_id", array_to_vector(col("signals")).alias("features"), "lapsed"
        )
    )
