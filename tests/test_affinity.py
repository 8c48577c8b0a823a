"""Tests for shuffle volume and edge cases in market basket analysis."""

import itertools
from collections import Counter

import pytest

from clubmart.operators.pairs import BLOCK_ITEMS
from clubmart.plans.sales.affinity import items_bought_together
from tests.event_log import event_log
from tests.support import assert_rows, make_df, settings

BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"

EDGE_CASE_BASKETS = {
    **{basket_id: [1, 2] for basket_id in range(10, 20)},
    None: [1, 3],
    1: [1, 1, 1, 3],
    2: [2, 3, None],
    3: [None, None],
    4: [2, 2, 8, 8],
    5: [9],
}
# The last basket has a duplicate line and is oversized only because of its rare items.
BASKETS_WITH_RARE_ITEMS = {
    **EDGE_CASE_BASKETS,
    6: [1, 1, 2, *range(100, 100 + BLOCK_ITEMS)],
}


def expected_pairs(baskets):
    """Compute the expected pair counts and lift by brute force.

    Lines with a null transaction ID form one basket, and duplicate lines count separately.
    """
    item_counts = Counter(
        item for items in baskets.values() for item in items if item is not None
    )
    pruned_baskets = (
        sorted(item for item in items if item_counts[item] >= 3)
        for items in baskets.values()
    )
    pair_counts = Counter(
        pair for items in pruned_baskets for pair in itertools.combinations(items, 2)
    )
    return [
        (
            a,
            b,
            count,
            item_counts[a],
            item_counts[b],
            count * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= 3
    ]


def assert_pairs(spark, baskets, broadcast_threshold="-1"):
    rows = [(basket_id, item) for basket_id, items in baskets.items() for item in items]
    lines_df = make_df(spark, "transaction_id long, item_id long", rows).coalesce(2)
    with settings(spark, {BROADCAST_THRESHOLD: broadcast_threshold}):
        assert_rows(items_bought_together(lines_df), expected_pairs(baskets))


def test_shuffles_each_basket_twice_instead_of_individual_lines(spark, tmp_path):
    baskets = {basket_id: [basket_id % 5, 5, 6] for basket_id in range(5_000)} | {
        -1: [5, 99]
    }
    with event_log(spark, tmp_path) as log:
        assert_pairs(spark, baskets)
    assert log.rows_shuffled() < 2.2 * len(baskets)


def test_prunes_rare_items_before_generating_pairs(spark, tmp_path):
    baskets = {n: [-1, -2, *range(100 * n, 100 * n + 100)] for n in range(30)}
    with event_log(spark, tmp_path) as log:
        assert_pairs(spark, baskets)
    assert log.rows_shuffled() < 2.2 * sum(map(len, baskets.values()))


@pytest.mark.parametrize("broadcast_threshold", ["-1", "10m"])
@pytest.mark.parametrize("baskets", [EDGE_CASE_BASKETS, BASKETS_WITH_RARE_ITEMS, {}])
def test_handles_null_keys_duplicate_lines_and_empty_input(
    spark, baskets, broadcast_threshold
):
    assert_pairs(spark, baskets, broadcast_threshold)


def test_counts_all_pairs_in_oversized_basket_with_rare_and_null_items(spark):
    item_ids = range(BLOCK_ITEMS + 10)
    two_item_baskets = [[item, item + 1] for item in item_ids[::2]] * 2
    assert_pairs(spark, dict(enumerate([*two_item_baskets, [*item_ids, -1, None]])))
