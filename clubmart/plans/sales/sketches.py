"""Sales sketches and compact aggregates for queries that must avoid rescanning purchase lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from clubmart.functions.times import utc_month
from clubmart.operators.joins import lookup_join
from clubmart.operators.skew import KeySampler
from clubmart.plans.sales.items import with_purchase_columns
from clubmart.scratch import materialize
from clubmart.sources.tables import read_job_output, replace_partitions

# A sketch has 2 ** 14 registers, takes at most 16 kB and has a standard error of 0.8%.
SKETCH_BITS = 14
_SKETCH_SCHEMA = (
    "manufacturer_name string, sales_month date, line_count long, sketch binary"
)


def store_buyer_sketches(
    lines: DataFrame, purchases: DataFrame, catalog: DataFrame, sketch_dir: str
) -> None:
    """Write a HyperLogLog sketch of buyers per manufacturer for each month in ``purchases``.

    Other month partitions are unchanged, so a monthly run needs only that month's purchases.
    """
    month = utc_month("transaction_ts").alias("sales_month")
    sampler = KeySampler(lines, "transaction_id", "item_id")
    sales = lookup_join(
        lines, catalog.select("item_id", "manufacturer_name"), "item_id", probe=sampler
    )
    sketches = (
        with_purchase_columns(sales, purchases, "member_id", month, probe=sampler)
        .groupBy("manufacturer_name", "sales_month")
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("member_id", SKETCH_BITS).alias("sketch"),
        )
    )
    replace_partitions(sketches, sketch_dir, "sales_month")


def read_buyer_sketches(spark: SparkSession, sketch_dir: str) -> DataFrame:
    """Read the buyer sketches for all stored months."""
    return read_job_output(spark, sketch_dir, _SKETCH_SCHEMA)


def estimate_distinct_buyers(
    sketches: DataFrame, first_month: date = date.min, last_month: date = date.max
) -> DataFrame:
    """Estimate distinct buyers per manufacturer and month within an inclusive range.

    Rows with a null month cover the whole range.
    """
    group_cols = ["manufacturer_name", "sales_month"]
    return (
        sketches.filter(col("sales_month").between(str(first_month), str(last_month)))
        .groupingSets([group_cols, group_cols[:1]], *group_cols)
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
    )


def find_heavy_hitters(lines: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return the items that account for at least ``min_share`` of all units sold.

    Partial aggregation emits one sum per item and task, so this is exact and as cheap as a sketch.
    The default threshold is slightly below 0.5% so that items at that boundary are not missed.
    """
    valid_lines = lines.filter(col("quantity") > 0)
    units = materialize(
        valid_lines.groupBy("item_id").agg(F.sum("quantity").alias("estimated_units"))
    )
    return units.withColumn(
        "total_units", units.agg(F.sum("estimated_units")).scalar()
    ).filter(col("estimated_units") >= min_share * col("total_units"))
