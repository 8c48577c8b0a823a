"""Tests for warehouse builds, basket loading, integrity checks and analyst SQL."""

import json

import pytest

from clubmart.operators.constraints import ConstraintError
from clubmart.plans.warehouse import analyst, build, deliveries, queries
from tests.support import (
    assert_rows,
    get_file_mtimes,
    populate_warehouse,
    make_df,
    member,
    make_purchase,
    write_files,
)

CATALOG = [
    (1, "Pen", "Acme", "1.50", "0.010"),
    (2, "Safe", "Acme", "9999999999.99", "80.000"),
    (3, "Ink", "Acme", "2.00", "0.100"),
    (4, "Ink", "Zed", "3.00", "0.100"),
]


def test_build_rejects_warehouse_populated_by_other_jobs(spark, warehouse):
    populate_warehouse(warehouse, members=[member(1)])
    mtimes_before = get_file_mtimes(warehouse.root)
    with pytest.raises(ConstraintError, match="members"):
        build.build_warehouse(
            warehouse, {name: make_df(spark, name, []) for name in build.RULES}
        )
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_incremental_load_is_validated_against_existing_data(
    spark, warehouse, stop_before_publishing
):
    populate_warehouse(
        warehouse,
        members=[member(1)],
        catalog_items=CATALOG,
        purchases=[make_purchase(1)],
    )
    purchase_outcomes = {
        make_purchase(1): "repeated_key",
        make_purchase(2): "appended",
        make_purchase(3, status="bogus"): "bad_value",
        make_purchase(4, None, price="-1.00"): "missing_value",
        make_purchase(5, 9): "unknown_member",
        make_purchase(6): "repeated_key",
        make_purchase(6, 9): "repeated_key",
        make_purchase(7, price="-1.00", status=None): "missing_value",
    }
    line_outcomes = {
        (1, 1): "appended",
        (2, 1): "appended",
        (2, 9): "unknown_item",
        (3, 9): "unknown_purchase",
    }
    incoming_dfs = (
        make_df(spark, "purchases", purchase_outcomes),
        make_df(
            spark,
            "purchase_lines",
            [(*key, 1, "1.00", "1.000") for key in line_outcomes],
        ),
    )
    with stop_before_publishing():
        deliveries.validate_and_append_purchases(warehouse, *incoming_dfs)
    assert_rows(
        deliveries.validate_and_append_purchases(warehouse, *incoming_dfs),
        [
            ("purchases", row[0], None, outcome)
            for row, outcome in purchase_outcomes.items()
        ]
        + [("purchase_lines", *key, outcome) for key, outcome in line_outcomes.items()],
    )
    assert_rows(warehouse.read("purchases"), [make_purchase(1), make_purchase(2)])
    assert warehouse.read("purchase_lines").count() == 2


def test_analyst_sql_file_resolves_table_names_and_aliases(tmp_path, warehouse):
    populate_warehouse(
        warehouse,
        members=[member(1)],
        purchases=[make_purchase(1), make_purchase(2, price="0.10")],
    )
    sql = """-- Who has spent what?
        WITH spent AS (SELECT member_id, sum(total_price) AS total FROM transactions GROUP BY 1)
        SELECT membership_id, total, (SELECT count(*) FROM active_items)
        FROM spent JOIN members USING (member_id);
        -- SELECT 'a variant';
    """
    sql_path = f"{write_files(tmp_path, {'question.sql': sql})}/question.sql"
    assert_rows(
        analyst.run_analyst_sql(warehouse, sql_path, f"{tmp_path}/out"),
        [("Tan_1", "1.10", 0)],
    )


@pytest.mark.parametrize(
    "sql",
    [
        "DROP VIEW members",
        "DELETE FROM purchases",
        "SET spark.sql.ansi.enabled = false",
        "SELECT 1; DROP VIEW members",
        "INSERT OVERWRITE DIRECTORY '{folder}' USING parquet SELECT 1 AS a",
        "WITH a AS (SELECT 1 AS a) INSERT OVERWRITE DIRECTORY '{folder}' USING parquet TABLE a",
    ],
)
def test_analyst_sql_is_read_only(spark, tmp_path, sql):
    with pytest.raises(analyst.NotAQueryError):
        analyst.plan_read_only_query(spark, sql.format(folder=tmp_path))
    assert not get_file_mtimes(tmp_path)
