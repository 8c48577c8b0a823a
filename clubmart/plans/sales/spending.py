"""Member purchase and spending reports.

Members are keyed by ``member_id``, so those with the same name and membership ID remain distinct.
Aggregate reports sum purchases per member before joining, which avoids skew from frequent buyers.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_diff,
    desc,
    lit,
    months_between,
    when,
)

from clubmart.functions.times import in_period, utc, utc_date, utc_month
from clubmart.operators.frames import fill_zeros
from clubmart.operators.joins import lookup_join
from clubmart.operators.periods import DAY, fill_gaps, running_sum
from clubmart.operators.ranking import top_with_ties

MEMBER_NAME_COLUMNS = ("member_id", "membership_id", "first_name", "last_name")
ACTIVE_DAYS = 90


def member_sales(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Join purchases to member details, excluding purchases by unknown members."""
    return lookup_join(
        purchases, members.select(*MEMBER_NAME_COLUMNS), "member_id"
    ).select(
        "transaction_id",
        "transaction_ts",
        *MEMBER_NAME_COLUMNS,
        "total_price",
        "total_weight_kg"
    )


def sales_in_period(
    purchases: DataFrame, members: DataFrame, start: datetime | str, end: datetime | str
) -> DataFrame:
    """Return member sales from ``start`` (inclusive) to ``end`` (exclusive)."""
    return member_sales(
        purchases.filter(in_period(col("transaction_ts"), start, end)), members
    )


def preview_member_sales(
    purchases: DataFrame, members: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the most recently recorded purchases by known members."""
    latest_sales = (
        member_sales(purchases, members).orderBy(desc("transaction_id")).limit(limit)
    )
    return latest_sales.select("transaction_id", "membership_id", "total_price")


def member_spend(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Return the purchase count and sum of stored totals for each member with purchases."""
    totals = purchases.groupBy("member_id").agg(
        count("*").alias("purchase_count"), F.sum("total_price").alias("total_spent")
    )
    return members.select(*MEMBER_NAME_COLUMNS).join(totals, "member_id")


def top_members_by_spending(
    purchases: DataFrame, members: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` members by total spend, breaking ties by ascending member_id."""
    spend = member_spend(purchases, members).drop("purchase_count")
    return spend.orderBy(desc("total_spent"), "member_id").limit(k)


def top_members_with_ties(
    purchases: DataFrame, members: DataFrame, k: int = 10
) -> DataFrame:
    """Return the members with the ``k`` highest totals, including ties, and their spend_rank."""
    spend = member_spend(purchases, members).drop("purchase_count")
    return top_with_ties(spend, "total_spent", k, "spend_rank")


def compute_rfm_metrics(purchases: DataFrame, as_of: datetime | str) -> DataFrame:
    """Compute recency, frequency and monetary value per buyer from purchases before ``as_of``."""
    recency = date_diff(lit(utc(as_of).date()), utc_date("last_purchase_at"))
    return (
        purchases.filter(col("transaction_ts") < utc(as_of))
        .groupBy("member_id")
        .agg(
            count("*").alias("purchase_count"),
            F.sum("total_price").alias("total_spent"),
            F.max("transaction_ts").alias("last_purchase_at"),
        )
        .withColumn("recency_days", recency)
    )


def membership_status(
    purchases: DataFrame,
    members: DataFrame,
    as_of: datetime | str,
    active_days: int = ACTIVE_DAYS,
) -> DataFrame:
    """Classify each member as 'active', 'lapsed' or 'never_bought'."""
    recency = col("recency_days")
    status = when(recency.isNull(), "never_bought").when(
        recency <= active_days, "active"
    )
    rfm_metrics = compute_rfm_metrics(purchases, as_of)
    member_metrics = members.select("member_id").join(rfm_metrics, "member_id", "left")
    return fill_zeros(member_metrics, "purchase_count", "total_spent").withColumn(
        "member_status", status.otherwise("lapsed")
    )


def member_cohort_retention(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the fraction of each monthly sign-up cohort that purchased, by months since sign-up."""
    cohorts = members.select("member_id", utc_month("loaded_at").alias("cohort_month"))
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    monthly_spend = purchases.groupBy(
        "member_id", utc_month("transaction_ts").alias("month")
    ).agg(F.sum("total_price").alias("spent"))
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    return (
        monthly_spend.join(cohorts, "member_id")
        .filter(col("month") >= col("cohort_month"))
        .groupBy("cohort_month", months_since)
        .agg(
            count("*").alias("buyers"),
            F.sum("spent").cast("decimal(24,2)").alias("revenue"),
        )
        .join(cohort_sizes, "cohort_month")
        .withColumn("retention", col("buyers") / col("cohort_size"))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "buyers",
            "retention",
            "revenue",
        )
    )


def daily_sales_trend(purchases: DataFrame) -> DataFrame:
    """Aggregate sales by day, zero-filling gaps, with seven-day rolling and cumulative revenue."""
    daily_sales = purchases.groupBy(utc_date("transaction_ts").alias("sales_date")).agg(
        count("*").alias("purchase_count"),
        count_distinct("member_id").alias("buyers"),
        F.sum("total_price").alias("revenue"),
        F.sum("total_weight_kg").alias("weight_kg"),
    )
    filled_sales = fill_zeros(
        fill_gaps(daily_sales, "sales_date", DAY), *daily_sales.columns[1:]
    )
    return filled_sales.withColumns(
        {
            "revenue_7d": running_sum("revenue", "sales_date", last=7),
            "revenue_to_date": running_sum("revenue", "sales_date"),
        }
    )
