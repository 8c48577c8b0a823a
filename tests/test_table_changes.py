"""Tests for catalog maintenance and fulfilment updates across multiple runs."""

from clubmart.plans.access.edits import audit_table_changes
from tests.support import assert_rows, populate_warehouse, make_df, make_purchase


def make_item_change(
    change_id,
    op,
    item_id=None,
    name=None,
    cost=None,
    weight=None,
    statement_id=None,
    day=1,
):
    item_values = item_id, name, name and "Acme", cost, weight
    return change_id, statement_id or change_id, f"2026-07-0{day}", op, *item_values


def update(update_id, transaction_id, status, day, new_price=None):
    return update_id, f"2026-07-0{day}", transaction_id, status, None, new_price, None


def test_audit_flags_unauthorized_changes_between_table_versions(spark):
    before_df = make_df(
        spark, "purchases", [make_purchase(1), make_purchase(2), make_purchase(3)]
    )
    updated_row = make_purchase(2, price="0.01", status="completed")
    after_df = make_df(
        spark, "purchases", [make_purchase(1), updated_row, make_purchase(4)]
    )
    assert_rows(
        audit_table_changes(before_df, after_df, "purchases", "logistics"),
        [
            (2, "update", "status", True),
            (2, "update", "total_price", False),
            (3, "delete", None, False),
            (4, "insert", None, False),
        ],
    )
