"""Tests for role-based access control and per-team datasets."""

import pytest
from pyspark.errors import AnalysisException

from clubmart.plans.access import datasets, requests
from clubmart.plans.access.policy import TEAM_POLICY, Policy
from clubmart.plans.warehouse.analyst import register_views
from clubmart.sources.warehouse import Warehouse
from tests.support import (
    assert_rows,
    get_file_mtimes,
    populate_warehouse,
    make_df,
    member,
    make_purchase,
)


def test_requests_are_denied_unless_roles_cover_every_target(spark):
    user_roles = {
        "lee": ["logistics"],
        "ann": ["analytics"],
        "sam": ["sales"],
        "tom": ["admin"],
    }
    user_roles["both"] = ["logistics", "sales"]
    cases = [
        (
            "lee",
            "select",
            "purchases.total_weight_kg purchase_lines catalog_items",
            True,
        ),
        ("lee", "update", "purchases.status purchases.completed_at", True),
        ("lee", "update", "purchases.status purchases.total_price", False),
        ("lee", "update", "purchases", False),
        ("lee", "select", "purchases members", False),
        ("lee", "insert", "catalog_items", False),
        ("ann", "select", "members purchases later_table", True),
        ("ann", "select", "", False),
        ("ann", "update", "purchases.status", False),
        ("ann", "delete", "purchase_lines", False),
        ("sam", "insert", "catalog_items", True),
        ("sam", "delete", "catalog_items", True),
        ("sam", "truncate", "catalog_items", False),
        ("sam", "select", "members", False),
        ("both", "update", "purchases.status catalog_items.cost", True),
        ("tom", "select", "catalog_items", False),
        ("nobody", "select", "catalog_items", False),
    ]

    def parse_targets(text):
        parts = (target.partition(".") for target in text.split())
        return [
            {"table_name": table, "column_name": column or None}
            for table, _, column in parts
        ]

    entries = [
        (user, "grant", role, None)
        for user, roles in user_roles.items()
        for role in roles
    ]
    first_request_id = len(entries)
    entries += [
        (user, action, None, parse_targets(targets))
        for user, action, targets, _ in cases
    ]
    entries += [
        ("ann", "revoke", "analytics", None),
        ("ann", "select", None, parse_targets("members")),
    ]
    log_df = make_df(
        spark,
        "access_log",
        [(n, "2026-06-01", *entry) for n, entry in enumerate(entries)],
    )

    audit_df = requests.audit_access(log_df, requests.get_role_changes(log_df)).select(
        "log_id", "allowed"
    )
    expected = [
        (log_id, case[-1]) for log_id, case in enumerate(cases, first_request_id)
    ]
    assert_rows(audit_df, [*expected, (len(entries) - 1, False)])


def test_teams_get_authorized_tables_and_only_analytics_gets_new_tables(
    spark, tmp_path, warehouse
):
    populate_warehouse(
        warehouse, members=[member(1)], purchases=[make_purchase(1), make_purchase(2)]
    )
    populate_warehouse(warehouse, catalog_items=[], purchase_lines=[])
    with warehouse.release() as release:
        release.replace("returns", spark.range(3))
        release.quarantine("members", release.read("members"))
    out = str(tmp_path / "teams")
    datasets.publish_team_datasets(warehouse, out, [*TEAM_POLICY.roles, "marketing"])

    sales_tables = [("catalog_items", 0), ("purchases", 2), ("purchase_lines", 0)]
    assert_rows(
        datasets.build_dataset_inventory(spark, out).drop("column_names"),
        [
            *(
                ("analytics", *table)
                for table in [*sales_tables, ("members", 1), ("returns", 3)]
            ),
            *(("logistics", *table) for table in sales_tables),
            ("sales", "catalog_items", 0),
        ],
    )
    assert not (tmp_path / "teams" / "marketing").exists()
    assert datasets.find_unauthorized_copies(spark, out) == []
    policy_without_sales = Policy(
        [grant for grant in TEAM_POLICY.grants if grant.role != "sales"]
    )
    assert datasets.find_unauthorized_copies(spark, out, policy_without_sales) == [
        f"{out}/sales/catalog_items"
    ]


def test_republishing_is_incremental_and_excludes_members(spark, tmp_path, warehouse):
    purchases = [make_purchase(1), make_purchase(2, at="2026-02-01")]
    populate_warehouse(warehouse, members=[member(1)], purchases=purchases)
    datasets.publish_team_datasets(warehouse, str(tmp_path), ["logistics"])
    mtimes_before = get_file_mtimes(tmp_path / "logistics")

    with warehouse.release() as release:
        keys_df = make_df(spark, "transaction_id long", [(2,)])
        release.update(
            "purchases", keys_df, lambda df: df.replace("pending", "completed")
        )
    datasets.publish_team_datasets(warehouse, str(tmp_path), ["logistics"])
    assert mtimes_before.items() <= get_file_mtimes(tmp_path / "logistics").items()
    assert len(list(tmp_path.glob("logistics/purchases/*"))) == 3

    register_views(spark, warehouse.snapshot().tables())
    register_views(spark, Warehouse(spark, f"{tmp_path}/logistics").snapshot().tables())
    completed = make_purchase(2, at="2026-02-01", status="completed")
    assert_rows(spark.table("purchases"), [purchases[0], completed])
    with pytest.raises(AnalysisException):
        spark.table("members")
