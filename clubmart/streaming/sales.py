"""Streaming sales jobs: monthly leaderboard, trending items, basket totals and order status."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when, window
from pyspark.sql.types import StructType

from clubmart.functions.amounts import line_price, line_weight, or_zero
from clubmart.functions.times import utc_date, utc_hour, utc_month
from clubmart.operators.ranking import top_per_group
from clubmart.plans.fulfilment.updates import (
    completion_time,
    judge_updates,
    winning_updates,
)
from clubmart.plans.warehouse.baskets import BASKET_KEY, match_items
from clubmart.schemas import PURCHASE_UPDATES
from clubmart.scratch import materialize
from clubmart.session import run_concurrently
from clubmart.sources.tables import read_job_output
from clubmart.streaming.incremental import IncrementalTable, each_row_once, run_stream

LEADERBOARD = IncrementalTable(
    "leaderboard",
    """sales_month date, spend_rank int, member_id long, membership_id string,
    total_spent decimal(24,2)""",
    partition="sales_month",
)
TRENDING_ITEMS = IncrementalTable(
    "trending_items",
    "window_start timestamp, item_rank int, item_name string, units long",
    partition="window_date",
)
BASKET_TOTALS = IncrementalTable(
    "basket_totals",
    """membership_id string, basket_ts timestamp, line_count long, priced_lines long,
    total_price decimal(33,2), total_weight_kg decimal(29,3)""",
    partition="basket_date",
)
FULFILMENT_STATUS = IncrementalTable(
    "fulfilment_status",
    """transaction_id long, status string, completed_at timestamp, last_update_id long,
    accepted_updates long""",
    partition="sales_month",
)


def maintain_leaderboard(
    purchases: DataFrame,
    members: DataFrame,
    job_dir: str,
    k: int = 10,
    every: str | None = None,
) -> None:
    """Incrementally update ``LEADERBOARD`` with the top ``k`` spenders for each month."""

    def aggregate_spending(spending: DataFrame) -> DataFrame:
        return spending.groupBy("sales_month", "member_id").agg(
            F.sum("total_spent").cast("decimal(24,2)").alias("total_spent")
        )

    def rank_members(totals: DataFrame) -> DataFrame:
        member_totals = totals.join(
            members.select("member_id", "membership_id"), "member_id"
        )
        order_by = [desc("total_spent"), "member_id"]
        return top_per_group(member_totals, ["sales_month"], order_by, k, "spend_rank")

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        LEADERBOARD.upsert(job_dir, batch, batch_id, aggregate_spending, rank_members)

    spending = purchases.select(
        utc_month("transaction_ts").alias("sales_month"),
        "member_id",
        col("total_price").alias("total_spent"),
    )
    run_stream(spending, handle_batch, job_dir, every)


def maintain_trending_items(
    basket_lines: DataFrame,
    job_dir: str,
    window_hours: int = 6,
    k: int = 3,
    every: str | None = None,
) -> None:
    """Update ``TRENDING_ITEMS`` with the ``k`` most-ordered item names per window, sliding hourly."""
    window_keys = ["window_date", "window_start"]

    def aggregate_units(orders: DataFrame) -> DataFrame:
        return orders.groupBy(*window_keys, "item_name").agg(
            F.sum("units").alias("units")
        )

    def rank_items(totals: DataFrame) -> DataFrame:
        return top_per_group(
            totals, window_keys, [desc("units"), "item_name"], k, "item_rank"
        )

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by hour so that only the totals are replicated across overlapping windows.
        hourly_totals = batch.groupBy(
            utc_hour("basket_ts").alias("hour"), "item_name"
        ).agg(F.sum("quantity").alias("units"))
        window_start = window("hour", f"{window_hours} hours", "1 hour")["start"].alias(
            "window_start"
        )
        windowed = hourly_totals.select(window_start, "item_name", "units")
        windowed_with_date = windowed.withColumn(
            "window_date", utc_date("window_start")
        )
        TRENDING_ITEMS.upsert(
            job_dir, windowed_with_date, batch_id, aggregate_units, rank_items
        )

    orders = basket_lines.select("basket_ts", "item_name", "quantity").dropna()
    run_stream(orders.filter(col("quantity") > 0), handle_batch, job_dir, every)


def maintain_basket_totals(
    basket_lines: DataFrame, catalog: DataFrame, job_dir: str, every: str | None = None
) -> None:
    """Incrementally update each basket's total price and weight in ``BASKET_TOTALS``.

    A line is priced if its quantity is positive and its name matches exactly one catalog item.
    """
    group_keys = ["basket_date", *BASKET_KEY]

    def aggregate_baskets(amounts: DataFrame) -> DataFrame:
        return amounts.groupBy(*group_keys).agg(
            F.sum("line_count").alias("line_count"),
            F.sum("priced_lines").alias("priced_lines"),
            F.sum("total_price").cast("decimal(33,2)").alias("total_price"),
            F.sum("total_weight_kg").cast("decimal(29,3)").alias("total_weight_kg"),
        )

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        is_priced = (col("quantity") > 0) & (col("namesakes") == 1)
        amounts = match_items(batch, catalog).select(
            *group_keys,
            lit(1).alias("line_count"),
            when(is_priced, 1).otherwise(0).alias("priced_lines"),
            or_zero(when(is_priced, line_price())).alias("total_price"),
            or_zero(when(is_priced, line_weight())).alias("total_weight_kg"),
        )
        BASKET_TOTALS.upsert(job_dir, amounts, batch_id, aggregate_baskets)

    lines = basket_lines.dropna(subset=BASKET_KEY).withColumn(
        "basket_date", utc_date("basket_ts")
    )
    run_stream(
        lines.select(*group_keys, "item_name", "quantity"), handle_batch, job_dir, every
    )


def maintain_fulfilment_status(
    updates: DataFrame, purchases: DataFrame, job_dir: str, every: str | None = None
) -> None:
    """Upsert each purchase's latest status into ``FULFILMENT_STATUS``; quarantine rejected updates.

    The table is partitioned by sales month because most updates affect recent purchases.
    """

    def get_latest_status(accepted: DataFrame) -> DataFrame:
        return winning_updates(accepted, "sales_month").select(
            "sales_month",
            "transaction_id",
            col("new_status").alias("status"),
            completion_time().alias("completed_at"),
            col("update_id").alias("last_update_id"),
            col("candidates").alias("accepted_updates"),
        )

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        validated = materialize(judge_updates(batch, purchases))
        rejected = validated.dropna(subset="refusal").drop("transaction_ts")
        accepted = validated.filter("refusal IS NULL").select(
            utc_month("transaction_ts").alias("sales_month"),
            "transaction_id",
            "updated_at",
            "update_id",
            "new_status",
        )
        quarantine_dir = f"{job_dir}/quarantine/batch={batch_id}"
        writes = [
            partial(
                FULFILMENT_STATUS.upsert,
                job_dir,
                accepted,
                batch_id,
                each_row_once,
                get_latest_status,
            ),
            partial(rejected.write.parquet, quarantine_dir, mode="overwrite"),
        ]
        run_concurrently(batch.sparkSession, writes)

    run_stream(updates, handle_batch, job_dir, every)


def read_rejected_updates(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the distinct updates rejected by ``maintain_fulfilment_status``.

    The ``refusal`` column contains the rejection reason.
    """
    schema = StructType(list(PURCHASE_UPDATES)).add("refusal", "string")
    return read_job_output(spark, f"{job_dir}/quarantine", schema).distinct()
