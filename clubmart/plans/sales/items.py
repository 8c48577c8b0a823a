"""Item sales analytics. Amounts use each line's sale-time values, not the current catalogue."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    floor,
    grouping,
    isnotnull,
    lit,
    when,
)

from clubmart.functions.amounts import line_price, line_weight, or_zero
from clubmart.functions.birthdays import age_on
from clubmart.functions.times import utc_month
from clubmart.operators.joins import lookup_join
from clubmart.operators.ordered import OrderedRows
from clubmart.operators.ranking import top_per_group
from clubmart.operators.sizes import needs_shuffle
from clubmart.operators.skew import KeySampler, MultiKeySampler
from clubmart.scratch import materialize

ITEM_NAME_COLUMNS = ("item_id", "item_name", "manufacturer_name")

# ABC thresholds: an item qualifies if higher-ranked items make up less than this share of revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def line_item_details(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner join purchase lines to the catalogue and compute exact line prices and weights."""
    return lookup_join(
        lines, catalog.select(*ITEM_NAME_COLUMNS, "cost"), "item_id"
    ).select(
        "transaction_id",
        *ITEM_NAME_COLUMNS,
        "quantity",
        "unit_price",
        col("cost").alias("current_cost"),
        line_price().alias("line_price"),
        line_weight().alias("line_weight_kg"),
    )


def with_purchase_columns(
    lines: DataFrame,
    purchases: DataFrame,
    *columns: Column | str,
    probe: DataFrame | KeySampler | None = None,
) -> DataFrame:
    """Join the given purchase columns onto each line, dropping lines with no matching purchase.

    If ``lines`` is the result of a join, pass its source table as ``probe``.
    """
    purchase_lookup = purchases.select("transaction_id", *columns)
    requires_shuffle = needs_shuffle(lines, "transaction_id")
    return lookup_join(
        lines,
        purchase_lookup,
        "transaction_id",
        probe=probe,
        small_tasks=requires_shuffle,
    )


def sold_items(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Select the catalogue items that have sales history."""
    return catalog.join(lines.select("item_id").distinct(), "item_id", "left_semi")


def _aggregate_item_totals(lines: DataFrame) -> DataFrame:
    # An item has one line per purchase, so counting lines counts distinct purchases.
    return lines.groupBy("item_id").agg(
        F.sum("quantity").alias("units_sold"),
        count("*").alias("transactions_containing_item"),
        F.sum(line_price()).alias("revenue"),
    )


def item_sales_summary(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return units sold, purchase count and revenue per catalogue item, including unsold items."""
    totals = _aggregate_item_totals(lines)
    return catalog.join(totals, "item_id", "left").select(
        *ITEM_NAME_COLUMNS,
        isnotnull("units_sold").alias("ever_sold"),
        *(or_zero(measure).alias(measure) for measure in totals.columns[1:]),
    )


def _get_top_items(
    lines: DataFrame, catalog: DataFrame, measure: str, k: int
) -> DataFrame:
    totals = catalog.join(_aggregate_item_totals(lines), "item_id").select(
        *ITEM_NAME_COLUMNS, measure
    )
    return totals.orderBy(desc(measure), "item_id").limit(k)


def top_items_by_units(lines: DataFrame, catalog: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` items by units sold, breaking ties by lower item_id."""
    return _get_top_items(lines, catalog, "units_sold", k)


def top_items_by_baskets(lines: DataFrame, catalog: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` items by purchase count, breaking ties by lower item_id."""
    return _get_top_items(lines, catalog, "transactions_containing_item", k)


def top_items_by_age_band(
    members: DataFrame,
    catalog: DataFrame,
    purchases: DataFrame,
    lines: DataFrame,
    as_of: date,
    k: int = 3,
) -> DataFrame:
    """Return the top ``k`` items by units sold per ten-year age band, using ages on ``as_of``.

    Ranking depends only on units, so the expensive distinct buyer count runs afterwards on the top
    items only. With ``k`` rows per band, those can be broadcast regardless of sales volume.
    """
    age_band = (
        (floor(age_on("date_of_birth", as_of) / 10) * 10).cast("int").alias("age_band")
    )
    member_bands = members.select("member_id", age_band)
    sampler = MultiKeySampler(lines, [["transaction_id"]])
    purchase_bands = lookup_join(
        purchases.select("transaction_id", "member_id"), member_bands, "member_id"
    )
    sales = (
        with_purchase_columns(lines, purchase_bands, "age_band", probe=sampler)
        .groupBy("age_band", "item_id")
        .agg(F.sum("quantity").alias("units_sold"))
        .join(catalog.select("item_id", "item_name"), "item_id")
    )
    top_items = top_per_group(
        sales, ["age_band"], [desc("units_sold"), "item_id"], k, "item_rank"
    )
    top_items = materialize(
        top_items.select("age_band", "item_rank", "item_id", "item_name", "units_sold")
    )

    top_item_lines = lines.join(broadcast(top_items), "item_id", "left_semi")
    # Deduplicating first leaves one row per member and item, which avoids skew in the member join.
    buyer_counts = (
        with_purchase_columns(top_item_lines, purchases, "member_id", probe=sampler)
        .select("item_id", "member_id")
        .distinct()
        .join(member_bands.distinct(), "member_id")
        .groupBy(col("age_band").alias("band"), col("item_id").alias("item"))
        .agg(count("*").alias("buyers"))
    )
    join_condition = expr("age_band <=> band AND item_id = item")
    return (
        broadcast(top_items)
        .join(buyer_counts, join_condition)
        .select(*top_items.columns, "buyers")
    )


def manufacturer_sales_rollup(
    lines: DataFrame, purchases: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Aggregate sales by manufacturer and month, with manufacturer subtotals and a grand total.

    The join already co-locates each purchase's lines. Flagging its first line overall and per
    manufacturer replaces the distinct counts with plain counts, avoiding an extra shuffle.
    """
    sampler = KeySampler(lines, "transaction_id", "item_id")
    manufacturers = catalog.select("item_id", "manufacturer_name")
    catalog_lines = lookup_join(
        lines, manufacturers, "item_id", probe=sampler, small_tasks=True
    )
    month = utc_month("transaction_ts").alias("sales_month")
    sales = with_purchase_columns(catalog_lines, purchases, month, probe=sampler)
    monthly = (
        OrderedRows.of(
            sales, ["manufacturer_name"], by=["transaction_id"], probe=sampler
        )
        .with_last_before({"previous": col("manufacturer_name")})
        .result()
        .groupBy("manufacturer_name", "sales_month")
        .agg(
            F.sum("quantity").alias("units_sold"),
            expr("count_if(previous IS NULL)").alias("first_lines"),
            expr("count_if(previous IS DISTINCT FROM manufacturer_name)").alias(
                "purchases"
            ),
            F.sum(line_price()).alias("revenue"),
        )
    )
    grand_total_purchases = when(
        grouping("manufacturer_name") == 1, F.sum("first_lines")
    )
    return monthly.rollup("manufacturer_name", "sales_month").agg(
        F.sum("units_sold").alias("units_sold"),
        grand_total_purchases.otherwise(F.sum("purchases")).alias("purchase_count"),
        F.sum("revenue").cast("decimal(33,2)").alias("revenue"),
    )


def item_revenue_classes(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rank all catalogue items by revenue and assign ABC classes by cumulative revenue share."""
    revenue = col("revenue")
    items = item_sales_summary(lines, catalog).select(
        "item_id", revenue, (-revenue).alias("place")
    )
    ordered = OrderedRows.of(items, ["place", "item_id"])
    ranked = ordered.with_running_sums(
        {"revenue_rank": lit(1), "cumulative_revenue": revenue}
    )

    # Reduce decimal precision so that multiplying by a percentage does not round off cents.
    total_revenue = (
        ordered.result().agg(F.sum("revenue").cast("decimal(34,2)")).scalar()
    )
    preceding_revenue = (col("cumulative_revenue") - revenue).cast("decimal(34,2)")
    revenue_class = (
        when(preceding_revenue * 100 < total_revenue * CLASS_A_PERCENT, "A")
        .when(preceding_revenue * 100 < total_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.result().drop("place").withColumn("revenue_class", revenue_class)


def item_price_history(lines: DataFrame, purchases: DataFrame) -> DataFrame:
    """Reconstruct each item's price periods from consecutive sales at the same unit price."""
    sampler = KeySampler(lines, "transaction_id", "item_id")
    sales = with_purchase_columns(
        lines.drop("unit_weight_kg"), purchases, "transaction_ts", probe=sampler
    )
    price_changed = ~col("unit_price").eqNullSafe(col("previous_price"))
    return (
        OrderedRows.of(
            sales, ["transaction_ts", "transaction_id"], by=["item_id"], probe=sampler
        )
        .with_last_before({"previous_price": col("unit_price")})
        .with_running_sums({"period_no": price_changed.cast("int")})
        .result()
        .groupBy("item_id", "period_no", "unit_price")
        .agg(
            F.min("transaction_ts").alias("first_sold_at"),
            F.max("transaction_ts").alias("last_sold_at"),
            F.sum("quantity").alias("units_sold"),
        )
    )
