"""Exact co-occurrence counts for item pairs that appear in several baskets.

A huge basket has too many pairs to enumerate, and nearly all of them occur nowhere else. However, a
pair in at least t baskets must also occur outside the t - 1 largest baskets of both its items. Each
item's largest oversized baskets are therefore excluded from candidate generation, and are only
checked for candidates found elsewhere. This is the prefix filter used in set-overlap joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from clubmart.functions.amounts import or_zero
from clubmart.operators.joins import lookup_join
from clubmart.operators.ranking import top_per_group
from clubmart.operators.sizes import materialize_for_size_stats
from clubmart.scratch import materialize, scratch_table
from clubmart.session import shuffle_partitions

# Approximate maximum length of an item array. Larger baskets are pruned, then split into blocks.
BLOCK_ITEMS = 512


def basket_sizes(basket_items: DataFrame) -> DataFrame:
    """Return each basket with its row count as ``size``."""
    return basket_items.groupBy("basket").agg(count("*").alias("size"))


def count_item_pairs(
    basket_items: DataFrame,
    min_baskets: int,
    block_size: int = BLOCK_ITEMS,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return item_a < item_b and ``baskets_both`` for pairs in at least ``min_baskets`` baskets.

    ``basket_items`` must contain distinct (basket, item) rows. Passing precomputed ``sizes`` for
    the baskets larger than ``block_size`` avoids a shuffle of all baskets.
    """
    sizes = basket_sizes(basket_items) if sizes is None else sizes
    oversized = materialize(sizes.filter(col("size") > block_size))
    if oversized.count() == 0:
        counts = _count_baskets_per_pair(_pairs_within_baskets(basket_items))
    else:
        oversized = materialize_for_size_stats(oversized)
        pairs = _pairs_within_baskets(
            lookup_join(basket_items, oversized, "basket", "left_anti")
        )
        large_basket_items = scratch_table(
            lookup_join(basket_items, oversized, "basket")
        )
        counts = _count_with_large_baskets(
            pairs, large_basket_items, min_baskets, block_size
        )
    return counts.filter(col("baskets_both") >= min_baskets)


def _sorted_items() -> Column:
    return sort_array(collect_list("item")).alias("items")


def _count_baskets_per_pair(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(count("*").alias("baskets_both"))


def _pairs_within_baskets(basket_items: DataFrame) -> DataFrame:
    return _pairs_within_blocks(basket_items.groupBy("basket").agg(_sorted_items()))


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    later_items = F.slice("items", col("index") + 2, size("items"))
    return blocks.select("items", posexplode("items").alias("index", "item_a")).select(
        "item_a", explode(later_items).alias("item_b")
    )


def _pairs_across_blocks(blocks: DataFrame) -> DataFrame:
    """Generate cross-block item pairs, partitioning by block pair to parallelize each basket."""
    block = col("block")
    all_blocks = explode(sequence(lit(0), col("blocks") - 1))
    lower = blocks.select(
        "basket", block.alias("low"), all_blocks.alias("high"), "items"
    )
    upper = blocks.select(
        "basket", all_blocks.alias("low"), block.alias("high"), "items"
    )
    join_keys = ["basket", "low", "high"]
    num_partitions = shuffle_partitions(blocks.sparkSession)

    def partition_block_pairs(df: DataFrame) -> DataFrame:
        return df.filter(col("low") < col("high")).repartition(
            num_partitions, *join_keys
        )

    return (
        partition_block_pairs(lower)
        .join(
            partition_block_pairs(upper.withColumnRenamed("items", "others")), join_keys
        )
        .select(explode("items").alias("one"), "others")
        .select("one", explode("others").alias("other"))
        .select(
            least("one", "other").alias("item_a"),
            greatest("one", "other").alias("item_b"),
        )
    )


def _count_with_large_baskets(
    small_basket_pairs: DataFrame,
    large_basket_items: DataFrame,
    min_baskets: int,
    block_size: int,
) -> DataFrame:
    largest_first = [desc("size"), "basket"]
    excluded = top_per_group(
        large_basket_items, ["item"], largest_first, min_baskets - 1, "rank"
    )
    excluded = scratch_table(excluded.select("basket", "item"))
    remaining = large_basket_items.join(excluded, ["basket", "item"], "left_anti")
    block_counts = remaining.groupBy("basket").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    blocks = materialize(
        lookup_join(remaining, materialize_for_size_stats(block_counts), "basket")
        .groupBy("basket", "blocks", pmod(xxhash64("item"), "blocks").alias("block"))
        .agg(_sorted_items())
    )
    candidates = materialize(
        _count_baskets_per_pair(
            small_basket_pairs.union(_pairs_within_blocks(blocks)).union(
                _pairs_across_blocks(blocks)
            )
        )
    )

    # These arrays are bounded: each item has fewer than min_baskets excluded baskets.
    excluded_by_item = excluded.groupBy("item").agg(collect_list("basket"))
    lookups = lookup_join(
        candidates, excluded_by_item.toDF("item_a", "aside_a"), "item_a", "left"
    )
    lookups = lookup_join(
        lookups, excluded_by_item.toDF("item_b", "aside_b"), "item_b", "left"
    )
    excluded_baskets = array_distinct(
        flatten(array_compact(array("aside_a", "aside_b")))
    )
    other_item = when(array_contains("aside_a", col("basket")), col("item_b"))
    lookups = lookups.withColumn("basket", explode(excluded_baskets)).select(
        "item_a", "item_b", "basket", other_item.otherwise(col("item_a")).alias("item")
    )
    matches = lookup_join(lookups, large_basket_items, ["basket", "item"], "left_semi")
    extra_counts = _count_baskets_per_pair(matches).withColumnRenamed(
        "baskets_both", "more"
    )
    return candidates.join(extra_counts, ["item_a", "item_b"], "left").select(
        "item_a",
        "item_b",
        (col("baskets_both") + or_zero("more")).alias("baskets_both"),
    )
