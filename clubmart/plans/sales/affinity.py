"""Market basket analysis. A basket is the set of items in one purchase."""

import math
from collections.abc import Callable
from fractions import Fraction
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    spark_partition_id,
    struct,
    when,
)

from clubmart.functions.amounts import or_zero
from clubmart.operators.itemsets import find_frequent_itemsets
from clubmart.operators.joins import lookup_join
from clubmart.operators.pairs import BLOCK_ITEMS, basket_sizes, count_item_pairs
from clubmart.operators.sizes import fits_broadcast, materialize_for_size_stats
from clubmart.scratch import materialize, scratch_table
from clubmart.session import run_concurrently

Count = TypeVar("Count")


def _count_baskets(
    lines: DataFrame,
    min_baskets: int,
    count_fn: Callable[[DataFrame], Count] = DataFrame.count,
) -> tuple[Count, DataFrame]:
    """Count baskets overall and per item, dropping items too rare to be in a frequent itemset."""
    sizes = basket_sizes(lines.select(col("transaction_id").alias("basket")))
    item_counts = lines.groupBy("item_id").agg(count("*").alias("baskets"))
    total_baskets, frequent_items = run_concurrently(
        lines.sparkSession,
        [
            lambda: count_fn(sizes),
            lambda: scratch_table(item_counts.filter(col("baskets") >= min_baskets)),
        ],
    )
    return total_baskets, frequent_items


def _count_baskets_per_partition(sizes: DataFrame) -> DataFrame:
    """Materialize one row per partition with its basket statistics and oversized baskets."""
    oversized_basket = when(col("size") > BLOCK_ITEMS, struct("basket", "size"))
    partition_stats = sizes.groupBy(spark_partition_id().alias("task")).agg(
        count("*").alias("baskets"),
        F.sum("size").alias("lines"),
        F.max("size").alias("largest"),
        collect_list(oversized_basket).alias("oversized"),
    )
    return materialize(partition_stats)


def _should_prefilter_lines(
    frequent_items: DataFrame, total_lines: int, max_basket_size: int
) -> bool:
    """Return whether to filter lines to ``frequent_items`` before generating pairs.

    Without a broadcast join, filtering shuffles every line, so it is only worthwhile if it can
    eliminate more pairs than there are lines.
    """
    if fits_broadcast(frequent_items):
        return True
    (frequent_line_count,) = frequent_items.agg(or_zero(F.sum("baskets"))).first()
    return (total_lines - frequent_line_count) * max_basket_size > total_lines


def items_bought_together(lines: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return the item pairs that co-occur in at least ``min_baskets`` baskets, with their lift."""
    partition_stats, frequent_items = _count_baskets(
        lines, min_baskets, _count_baskets_per_partition
    )
    agg_exprs = F.sum("baskets"), F.sum("lines"), F.max("largest")
    total_baskets, total_lines, max_basket_size = partition_stats.agg(
        *map(or_zero, agg_exprs)
    ).first()

    def filter_to_frequent_items(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, frequent_items.toDF("item", "baskets"), "item", "left_semi"
        )

    basket_items = lines.select("transaction_id", "item_id").toDF("basket", "item")
    oversized = partition_stats.select(inline("oversized"))
    if max_basket_size > BLOCK_ITEMS:
        # Only frequent items count towards the size threshold for pruning and splitting a basket.
        oversized_basket_items = lookup_join(
            basket_items, materialize_for_size_stats(oversized), "basket", "left_semi"
        )
        oversized = basket_sizes(filter_to_frequent_items(oversized_basket_items))
    if _should_prefilter_lines(frequent_items, total_lines, max_basket_size):
        basket_items = filter_to_frequent_items(basket_items)

    pairs = count_item_pairs(basket_items, min_baskets, sizes=oversized)
    for item_col, count_col in (("item_a", "baskets_a"), ("item_b", "baskets_b")):
        skew_probe = lines.withColumnRenamed("item_id", item_col)
        pairs = lookup_join(
            pairs, frequent_items.toDF(item_col, count_col), item_col, probe=skew_probe
        )

    support_product = col("baskets_a").cast("double") * col("baskets_b")
    lift = col("baskets_both").cast("double") * total_baskets / support_product
    return pairs.select(
        "item_a", "item_b", "baskets_both", "baskets_a", "baskets_b", lift.alias("lift")
    )


def frequent_itemsets(
    lines: DataFrame, min_support: Fraction = Fraction(1, 1000), min_baskets: int = 10
) -> DataFrame:
    """Return the itemsets of any size that meet both ``min_support`` and ``min_baskets``.

    Baskets are filtered to frequent items first. This bounds each basket's size by the mean basket
    size divided by ``min_support``, regardless of data volume.
    """
    total_baskets, item_counts = _count_baskets(lines, min_baskets)
    min_support_count = max(min_baskets, math.ceil(min_support * total_baskets))
    frequent_items = materialize_for_size_stats(
        item_counts.filter(col("baskets") >= min_support_count).toDF("item", "baskets")
    )
    basket_items = lines.select("transaction_id", "item_id").toDF("basket", "item")
    return find_frequent_itemsets(basket_items, frequent_items, min_support_count)
