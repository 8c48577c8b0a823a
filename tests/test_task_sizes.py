"""Tests that task counts scale with table size for jobs that buffer or sort whole partitions."""

import pytest
from pyspark.sql.functions import lit

from clubmart.operators import constraints
from clubmart.operators.skew import HOT_KEY_ROWS_SETTING, TASK_ROWS_SETTING
from clubmart.plans.sales import items
from clubmart.plans.warehouse import bucketing
from tests.event_log import event_log
from tests.support import (
    assert_rows,
    populate_warehouse,
    get_physical_plan,
    make_purchase,
    settings,
)

ROWS, TASK_ROWS = 60_000, 1_000


@pytest.fixture(autouse=True)
def small_tasks(spark):
    overrides = {
        TASK_ROWS_SETTING: str(TASK_ROWS),
        HOT_KEY_ROWS_SETTING: str(TASK_ROWS),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield


def max_shuffle_records_read(log):
    task_metrics = (
        event["Task Metrics"] for event in log.events() if "Task Metrics" in event
    )
    return max(
        metrics["Shuffle Read Metrics"]["Total Records Read"]
        for metrics in task_metrics
    )


@pytest.mark.parametrize("copies", [1, ROWS])
def test_duplicate_key_check_bounds_shuffle_records_per_task(spark, tmp_path, copies):
    duplicates_df = spark.range(copies).select(lit(7))
    null_keys_df = spark.range(2).select(lit(None).cast("long"))
    df = (
        spark.range(ROWS).union(duplicates_df).union(spark.range(1)).union(null_keys_df)
    )
    result_df = constraints.find_duplicate_keys(df, ["id"])
    with event_log(spark, tmp_path) as log:
        assert_rows(result_df, [(0, 2), (7, copies + 1)])
    assert max_shuffle_records_read(log) < 2 * TASK_ROWS
    assert_rows(
        constraints.summarize_key_uniqueness(df, ["id"]), [(ROWS, 2, copies + 3)]
    )


@pytest.mark.parametrize("first_purchase", [0, ROWS // 8])
def test_rollup_bounds_shuffle_records_per_task(spark, tmp_path, first_purchase):
    """Each purchase has four lines; the first also gets those of all lower IDs to create skew."""
    lines_df = spark.range(ROWS).selectExpr(
        f"greatest(id div 4, {first_purchase}) AS transaction_id",
        "id AS item_id",
        "1 AS quantity",
        "2::decimal(12,2) AS unit_price",
    )
    purchases_df = spark.range(ROWS // 4).selectExpr(
        "id AS transaction_id", "timestamp'2026-01-15' AS transaction_ts"
    )
    catalog_df = spark.range(ROWS).selectExpr(
        "id AS item_id", "IF(id % 2 = 0, 'Acme', 'Zed') AS manufacturer_name"
    )
    purchase_count = ROWS // 4 - first_purchase
    expected = [
        (manufacturer, month, ROWS // 2, purchase_count, str(ROWS))
        for manufacturer in ("Acme", "Zed")
        for month in ("2026-01-01", None)
    ]
    rollup_df = items.manufacturer_sales_rollup(lines_df, purchases_df, catalog_df)
    with event_log(spark, tmp_path) as log:
        assert_rows(
            rollup_df, [*expected, (None, None, ROWS, purchase_count, str(2 * ROWS))]
        )
    assert max_shuffle_records_read(log) <= max(3 * TASK_ROWS, 4 * (first_purchase + 1))


def test_large_bucketed_join_avoids_shuffle(spark, tmp_path, warehouse):
    lines = [
        (transaction_id, 1, 1, "1.00", "1.000")
        for transaction_id in range(20 * TASK_ROWS)
    ]
    populate_warehouse(warehouse, purchases=[make_purchase(1)], purchase_lines=lines)
    purchases, lines = bucketing.write_bucketed_sales(
        warehouse.snapshot(), f"{tmp_path}/copy", "many_"
    )
    assert "Exchange" not in get_physical_plan(
        items.with_purchase_columns(lines, purchases, "member_id")
    )
