"""Entry points that run the sales reports on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clubmart.plans.sales import affinity, items, sketches, spending
from clubmart.schemas import WAREHOUSE_TABLES
from clubmart.scratch import new_scratch_path
from clubmart.sources.tables import read_table, read_tables

REPORT_DATE = "2026-07-01"
PERIOD_START = "2026-03-01"
PERIOD_END = "2026-06-01"


def _read_purchases_and_members(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "purchases", "members")


def _read_lines_and_catalog(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "purchase_lines", "catalog_items")


def top_members_by_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten members by total spend.

    Spend is the sum of stored purchase totals, regardless of status. Members with the same name and
    membership ID are ranked separately. Ties are broken by ascending member_id.
    """
    return spending.top_members_by_spending(
        *_read_purchases_and_members(spark, data_dir)
    )


def top_members_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members with the ten highest spend totals, including ties.

    Use this when all tied members must be included, such as for a prize. Equal totals share a rank.
    """
    return spending.top_members_with_ties(*_read_purchases_and_members(spark, data_dir))


def member_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase count and total spend per member.

    Purchases by unknown members and members without purchases are excluded.
    """
    return spending.member_spend(*_read_purchases_and_members(spark, data_dir))


def member_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each purchase to its member's details.

    The join key is member_id, so a shared membership ID never duplicates a purchase.
    """
    return spending.member_sales(*_read_purchases_and_members(spark, data_dir))


def sales_in_period(
    spark: SparkSession, data_dir: str, start: str = PERIOD_START, end: str = PERIOD_END
) -> DataFrame:
    """Return the purchases in a period with their member details.

    The start is inclusive and the end is exclusive, so adjacent periods do not overlap.
    """
    return spending.sales_in_period(
        *_read_purchases_and_members(spark, data_dir), start, end
    )


def preview_member_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most recently recorded purchases.

    Useful for previewing the data before writing a query. Recency is determined by transaction_id.
    """
    return spending.preview_member_sales(*_read_purchases_and_members(spark, data_dir))


def membership_status(
    spark: SparkSession, data_dir: str, as_of: str = REPORT_DATE
) -> DataFrame:
    """Classify each member as active, lapsed or never having purchased.

    Active members made a purchase in the 90 days before ``as_of``. The result also includes
    recency, purchase count and total spend.
    """
    return spending.membership_status(
        *_read_purchases_and_members(spark, data_dir), as_of
    )


def member_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly buyers, retention and revenue for each sign-up cohort.

    There is one row per cohort and month since sign-up with at least one sale. Retention is the
    fraction of the whole cohort that purchased in that month.
    """
    return spending.member_cohort_retention(
        *_read_purchases_and_members(spark, data_dir)
    )


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales with seven-day rolling and cumulative revenue.

    There is one row per day from the first sale to the last. Days without sales are zero-filled.
    """
    return spending.daily_sales_trend(read_table(spark, data_dir, "purchases"))


def top_items_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three items by units sold.

    Only catalog items are ranked, and items with the same name are ranked separately. Ties are
    broken by ascending item_id.
    """
    return items.top_items_by_units(*_read_lines_and_catalog(spark, data_dir))


def top_items_by_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three items by purchase count.

    Unlike the ranking by units, this one is not distorted by a single bulk order.
    """
    return items.top_items_by_baskets(*_read_lines_and_catalog(spark, data_dir))


def line_item_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase line with its catalog details and line amounts.

    Amounts use the line's sale-time values. The current catalog cost is included for comparison.
    """
    return items.line_item_details(*_read_lines_and_catalog(spark, data_dir))


def sold_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog items that have sales history and therefore cannot be deleted.

    There is one row per item, with its catalog columns.
    """
    return items.sold_items(*_read_lines_and_catalog(spark, data_dir))


def item_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold, purchase count and revenue for each catalog item.

    Items with no sales are zero-filled. Only these items can be deleted.
    """
    return items.item_sales_summary(*_read_lines_and_catalog(spark, data_dir))


def item_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify catalog items by revenue using ABC analysis.

    Class A accounts for the first 80% of revenue and class B for the next 15%. Class C shows the
    sales team which items contribute least.
    """
    return items.item_revenue_classes(*_read_lines_and_catalog(spark, data_dir))


def top_items_by_age_band(
    spark: SparkSession, data_dir: str, on: str = REPORT_DATE
) -> DataFrame:
    """Return the top three items in each ten-year age band.

    Age is measured in completed years on the given date. Items are ranked by units sold, and the
    result includes distinct buyer counts.
    """
    tables = read_tables(spark, data_dir, *WAREHOUSE_TABLES)
    return items.top_items_by_age_band(*tables, date.fromisoformat(on))


def manufacturer_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by manufacturer and month, with subtotals and a grand total.

    Subtotal rows have a null month, and the grand total also has a null manufacturer. Purchase
    counts are distinct at each level.
    """
    tables = read_tables(
        spark, data_dir, "purchase_lines", "purchases", "catalog_items"
    )
    return items.manufacturer_sales_rollup(*tables)


def item_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each item's price history from its sales.

    The catalog stores only the current cost. A period covers consecutive sales at the same price,
    and a return to an earlier price starts a new period.
    """
    return items.item_price_history(
        *read_tables(spark, data_dir, "purchase_lines", "purchases")
    )


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item pairs that co-occur in at least three purchases.

    A lift above 1 means the items co-occur more often than expected by chance, making them
    candidates for a bundle.
    """
    return affinity.items_bought_together(read_table(spark, data_dir, "purchase_lines"))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sets of items that are frequently purchased together.

    Minimum support is 0.1% of all baskets or ten baskets, whichever is greater. Counts are exact,
    and itemsets can be of any size.
    """
    return affinity.frequent_itemsets(read_table(spark, data_dir, "purchase_lines"))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per manufacturer and month from stored sketches.

    Distinct counts are not additive across months, but sketches can be merged. Rows with a null
    month cover all months.
    """
    tables = read_tables(
        spark, data_dir, "purchase_lines", "purchases", "catalog_items"
    )
    sketch_dir = new_scratch_path(spark, "buyer-sketches")
    sketches.store_buyer_sketches(*tables, sketch_dir)
    return sketches.estimate_distinct_buyers(
        sketches.read_buyer_sketches(spark, sketch_dir)
    )


def approx_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that account for roughly 0.5% or more of all units sold.

    There is one row per item, with its units sold and the overall total.
    """
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "purchase_lines"))
