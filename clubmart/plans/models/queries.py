"""Run the models on a directory of input tables. Predictive models log their holdout metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession

from clubmart.plans.models import demand, lapse, recommendations, segments
from clubmart.schemas import WAREHOUSE_TABLES
from clubmart.sources.tables import read_tables

QUARTER_START = "2026-04-01"
QUARTER_END = "2026-07-01"
FORECAST_START = "2026-06-03"

log = logging.getLogger(__name__)


def recommend_items(
    spark: SparkSession, data_dir: str, cutoff: str = QUARTER_START
) -> DataFrame:
    """Recommend ten unpurchased items to every member with a purchase before the cutoff.

    Recommendations are based on the purchases of members with similar preferences. Logs the hit
    rate on holdout purchases for both the model and a popularity baseline.
    """
    tables = read_tables(spark, data_dir, *WAREHOUSE_TABLES)
    history, holdout = recommendations.split_history(*tables, cutoff)
    recommended_items, hit_rates = recommendations.recommend_and_score(history, holdout)
    log.info("Recommendations: %s", hit_rates)
    return recommended_items


def predict_member_lapse(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = QUARTER_START,
    end: str = QUARTER_END,
) -> DataFrame:
    """Return each buyer's probability of making no purchase in the quarter, and the actual outcome.

    Identifies members to target for retention. The model uses only data from before the cutoff.
    """
    tables = read_tables(spark, data_dir, "purchases", "members")
    predictions = lapse.predict_member_lapse(*tables, cutoff, end)
    log.info("Lapse model: %s", lapse.evaluate_lapse_predictions(predictions))
    return predictions


def segment_members(
    spark: SparkSession, data_dir: str, as_of: str = QUARTER_END
) -> DataFrame:
    """Assign every buyer to one of five segments.

    Segments group members by recency, frequency and monetary value (RFM) for campaign targeting.
    Segment numbers are arbitrary labels.
    """
    return segments.segment_members(
        *read_tables(spark, data_dir, "purchases", "members"), as_of
    )


def forecast_item_demand(
    spark: SparkSession, data_dir: str, start: str = FORECAST_START
) -> DataFrame:
    """Return each item's four-week demand forecast with its previous and actual sales.

    Supports inventory planning. The model uses only sales before ``start``. Logs the error of both
    the model and a naive baseline that repeats the previous four weeks.
    """
    tables = read_tables(
        spark, data_dir, "catalog_items", "purchases", "purchase_lines"
    )
    forecasts = demand.forecast_item_demand(*tables, start)
    log.info("Demand forecast: %s", demand.evaluate_forecasts(forecasts))
    return forecasts
