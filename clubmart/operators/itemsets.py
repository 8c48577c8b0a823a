"""Frequent itemset mining that extends itemsets one item at a time, in ascending item order.

A prefix is a frequent itemset within one basket. Its ``rest`` column holds the candidate
extensions: the basket's items that sort after it. Each iteration counts these extensions and uses
the frequent ones as the next prefixes. Spark's FP-growth is not used because a single long basket
causes a stack overflow in its FP-trees.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    posexplode,
    sort_array,
)

from clubmart.operators.frames import union_all
from clubmart.operators.joins import lookup_join
from clubmart.scratch import materialize, scratch_table

_EXTEND_ITEMSET_EXPR = "concat_ws(',', item_ids, string(item)) AS item_ids"


def find_frequent_itemsets(
    basket_items: DataFrame, frequent_items: DataFrame, min_baskets: int
) -> DataFrame:
    """Return item_ids, set_size and baskets for every itemset in at least ``min_baskets`` baskets.

    ``basket_items`` must contain distinct (basket, item) rows. ``frequent_items`` holds the item
    and ``baskets`` count of each frequent 1-itemset. Its row count bounds every array's length.
    """
    itemsets = [
        frequent_items.selectExpr(
            "string(item) AS item_ids", "1 AS set_size", "baskets"
        )
    ]
    prefixes = (
        lookup_join(basket_items, frequent_items, "item", "left_semi")
        .groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("rest"))
        .selectExpr("string(NULL) AS item_ids", "rest")
    )
    for size in itertools.count(2):
        prefixes = _extend_prefixes(materialize(prefixes.filter("size(rest) > 1")))
        frequent = scratch_table(
            prefixes.select("item_ids", explode("rest").alias("item"))
            .groupBy("item_ids", "item")
            .agg(count("*").alias("baskets"))
            .filter(col("baskets") >= min_baskets)
        )
        itemsets.append(
            frequent.selectExpr(_EXTEND_ITEMSET_EXPR, f"{size} AS set_size", "baskets")
        )
        # Apriori property: a frequent itemset of the next size needs size + 1 frequent subsets
        # of this size.
        if frequent.count() <= size:
            return union_all(itemsets)
        extensions = frequent.groupBy("item_ids").agg(
            collect_list("item").alias("frequent")
        )
        prefixes = lookup_join(prefixes, extensions, "item_ids").selectExpr(
            "item_ids", "sort_array(array_intersect(frequent, rest)) AS rest"
        )


def _extend_prefixes(prefixes: DataFrame) -> DataFrame:
    """Extend each prefix by every item in ``rest`` except the last, which nothing could follow."""
    return (
        prefixes.select("*", posexplode("rest").alias("index", "item"))
        .filter("index + 1 < size(rest)")
        .selectExpr(_EXTEND_ITEMSET_EXPR, "slice(rest, index + 2, size(rest)) AS rest")
    )
