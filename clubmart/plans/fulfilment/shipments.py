"""Shipment reports for logistics. These do not read or expose member data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from clubmart.functions.amounts import line_weight, or_zero
from clubmart.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    micros_between,
    utc_date,
    utc_month,
)
from clubmart.operators.frames import fill_zeros
from clubmart.operators.joins import lookup_join
from clubmart.operators.periods import DAY, fill_gaps, running_sum
from clubmart.schemas import COMPLETED, PENDING

# The relative rank error of an approximate percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def shipment_weight_lookup(purchases_df: DataFrame, ids: DataFrame | int) -> DataFrame:
    """Return stored weights for one transaction ID or a DataFrame's ``transaction_id`` column."""
    weights_df = purchases_df.select("transaction_id", "total_weight_kg")
    if isinstance(ids, int):
        return weights_df.filter(col("transaction_id") == ids)
    return weights_df.join(
        ids.select("transaction_id").distinct(), "transaction_id", "left_semi"
    )


def pending_shipment_manifest(
    purchases_df: DataFrame, lines_df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Return pending purchases with their line count, unit count and heaviest line item."""
    pending_df = purchases_df.filter(col("status") == PENDING)
    heaviest_item_id = F.min(struct(-line_weight(), "item_id"))["item_id"]
    stats_df = (
        lookup_join(
            lines_df, pending_df.select("transaction_id"), "transaction_id", "left_semi"
        )
        .groupBy("transaction_id")
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            heaviest_item_id.alias("item_id"),
        )
    )
    enriched_df = lookup_join(
        stats_df, catalog_df.select("item_id", "item_name"), "item_id", "left"
    )
    return pending_df.join(enriched_df, "transaction_id", "left").select(
        "transaction_id",
        "transaction_ts",
        "total_weight_kg",
        or_zero("line_count").alias("line_count"),
        or_zero("units").alias("units"),
        col("item_id").alias("heaviest_item_id"),
        col("item_name").alias("heaviest_item_name"),
    )


def fulfilment_backlog_daily(purchases_df: DataFrame) -> DataFrame:
    """Compute daily counts of opened and closed purchases, and the end-of-day backlog.

    A completed purchase whose completion time is null or before its transaction time is treated as
    closed on the day it opened.
    """
    closed_at = when(
        col("status") == COMPLETED, greatest("transaction_ts", "completed_at")
    )
    backlog_events = array(
        struct(utc_date("transaction_ts").alias("backlog_date"), lit(1).alias("move")),
        struct(utc_date(closed_at).alias("backlog_date"), lit(-1).alias("move")),
    )
    delta = col("move")
    weight = col("total_weight_kg")
    daily_df = (
        purchases_df.select("total_weight_kg", inline(backlog_events))
        .dropna(subset="backlog_date")
        .groupBy("backlog_date")
        .agg(
            count_if(delta > 0).alias("opened"),
            count_if(delta < 0).alias("closed"),
            F.sum(when(delta > 0, weight).otherwise(-weight)).alias("net_weight"),
        )
    )
    filled_df = fill_gaps(daily_df, "backlog_date", DAY)
    return fill_zeros(filled_df, "opened", "closed", "net_weight").select(
        "backlog_date",
        "opened",
        "closed",
        running_sum(col("opened") - col("closed"), "backlog_date").alias("waiting"),
        running_sum("net_weight", "backlog_date").alias("waiting_weight_kg"),
    )


def approx_shipment_quantiles(purchases_df: DataFrame) -> DataFrame:
    """Estimate each month's median and 95th percentile of weight and of hours to completion."""
    duration_us = micros_between("transaction_ts", "completed_at")
    duration_hours = when(
        (col("status") == COMPLETED) & (duration_us >= 0),
        duration_us / (SECONDS_PER_HOUR * MICROS_PER_SECOND),
    )
    measures = {
        "weight": col("total_weight_kg").cast("double"),
        "hours": duration_hours,
    }
    monthly_df = purchases_df.groupBy(
        utc_month("transaction_ts").alias("sales_month")
    ).agg(
        count("*").alias("purchase_count"),
        *(
            percentile_approx(value, [0.5, 0.95], QUANTILE_ACCURACY).alias(name)
            for name, value in measures.items()
        ),
    )
    return monthly_df.select(
        "sales_month",
        "purchase_count",
        *(
            col(name)[index].alias(f"{name}_{label}")
            for name in measures
            for index, label in enumerate(["p50", "p95"])
        ),
    )
