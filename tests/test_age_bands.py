"""Tests for shuffle volume and edge cases when ranking top items by age band."""

from datetime import date

import pytest

from clubmart.operators.skew import HOT_KEY_ROWS, HOT_KEY_ROWS_SETTING
from clubmart.plans.sales.items import top_items_by_age_band
from tests.event_log import event_log
from tests.support import LARGE_SCALE_SETTINGS, assert_rows, make_df, settings

INPUT_SCHEMAS = (
    "member_id long, date_of_birth date",
    "item_id long, item_name string",
    "transaction_id long, member_id long",
    "transaction_id long, item_id long, quantity int",
)


def best_sellers(spark, *tables):
    dfs = (
        make_df(spark, schema, rows).coalesce(2)
        for schema, rows in zip(INPUT_SCHEMAS, tables)
    )
    return top_items_by_age_band(*dfs, date(2026, 7, 1))


def test_shuffles_only_buyers_of_top_items(spark, tmp_path):
    members = [(i, "1990-01-01") for i in range(300)]
    catalog = [(item, f"Item {item}") for item in range(60)]
    purchases = [(i, i) for i in range(300)]
    lines = [(i, item, item) for i in range(300) for item in range(60)]
    conf = LARGE_SCALE_SETTINGS | {HOT_KEY_ROWS_SETTING: str(HOT_KEY_ROWS)}
    with settings(spark, conf), event_log(spark, tmp_path) as log:
        assert_rows(
            best_sellers(spark, members, catalog, purchases, lines),
            [
                (30, 60 - item, item, f"Item {item}", 300 * item, 300)
                for item in (59, 58, 57)
            ],
        )
    assert log.rows_shuffled() < 1.5 * len(lines)


@pytest.mark.parametrize("plans", [{}, LARGE_SCALE_SETTINGS])
def test_handles_null_unmatched_and_duplicate_keys(spark, plans):
    """Duplicate members and purchases increase units sold, but each buyer counts once per band."""
    members = [
        (1, "1990-01-01"),
        (1, "1991-01-01"),
        (2, "1990-01-01"),
        (2, "2000-01-01"),
    ]
    members += [(3, None), (None, "1990-01-01")]
    catalog = [(1, "Pen"), (2, None), (3, "Ink"), (3, "Ink"), (None, "Nothing")]
    purchases = [(1, 1), (2, 2), (2, 2), (3, 3), (4, None), (5, 9), (None, 1)]
    lines = [(1, 1, 5), (1, 1, 5), (1, 2, None), (2, 1, -1), (3, 3, 1), (3, 1, 0)]
    lines += [
        (1, 9, 99),
        (1, None, 99),
        (4, 1, 99),
        (5, 1, 99),
        (6, 1, 99),
        (None, 1, 99),
    ]
    with settings(spark, plans):
        assert_rows(
            best_sellers(spark, members, catalog, purchases, lines),
            [
                (30, 1, 1, "Pen", 18, 2),
                (30, 2, 2, None, None, 1),
                (20, 1, 1, "Pen", -2, 1),
                (None, 1, 3, "Ink", 1, 1),
                (None, 2, 3, "Ink", 1, 1),
                (None, 3, 1, "Pen", 0, 1),
            ],
        )


def test_returns_no_rows_without_sales(spark):
    assert_rows(
        best_sellers(spark, [(1, "1990-01-01")], [(1, "Pen")], [(1, 1)], []), []
    )
