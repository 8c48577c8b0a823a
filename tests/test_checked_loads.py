"""Tests for scan counts and validation in full and incremental loads under large-scale query plans."""

import pytest

from clubmart.operators.skew import (
    HOT_KEY_ROWS,
    HOT_KEY_ROWS_SETTING,
    LowerBoundSampler,
    build_hot_key_predicate,
)
from clubmart.plans.warehouse import build, deliveries
from clubmart.schemas import WAREHOUSE_TABLES
from clubmart.sources.tables import read_table, read_tables
from tests.event_log import event_log
from tests.support import (
    assert_rows,
    populate_warehouse,
    make_df,
    member,
    make_purchase,
    settings,
)

pytestmark = pytest.mark.usefixtures("large_scale_plans")

CATALOG = [(1, "Pen", "Acme", "1.50", "0.010")]


def make_purchase_line(transaction_id, item_id=1, quantity=1):
    return transaction_id, item_id, quantity, "1.50", "0.010"


def test_build_scans_tables_only_for_sampling_unique_keys_and_write(
    spark, small_data_dir, tmp_path, warehouse
):
    inputs = {
        name: read_table(spark, small_data_dir, name) for name in WAREHOUSE_TABLES
    }
    with event_log(spark, tmp_path) as log:
        build.build_warehouse(warehouse, inputs)
    rows_read = log.rows_read()
    for name, rules in build.RULES.items():
        assert 0 < rows_read[name] <= (2 + len(rules.unique)) * inputs[name].count()


def test_append_scans_input_only_for_sampling_key_check_and_write(
    spark, small_data_dir, tmp_path, warehouse
):
    populate_warehouse(warehouse, members=[member(1)], catalog_items=CATALOG)
    populate_warehouse(
        warehouse, purchases=[make_purchase(1)], purchase_lines=[make_purchase_line(1)]
    )
    table_names = ["purchases", "purchase_lines"]
    incoming_dfs = read_tables(spark, small_data_dir, *table_names)
    with event_log(spark, tmp_path) as log:
        deliveries.validate_and_append_purchases(warehouse, *incoming_dfs)
    rows_read = log.rows_read()
    for name, df in zip(table_names, incoming_dfs):
        assert 0 < rows_read[name] <= 3 * df.count()


def test_single_sampling_pass_finds_all_hot_keys_and_exact_minimum(spark, tmp_path):
    df = spark.range(-5, 50_000, numPartitions=4).selectExpr(
        "id", "IF(id % 3 = 0, 7, id) AS key", "bigint(NULL) AS none"
    )
    with settings(spark, {HOT_KEY_ROWS_SETTING: "10000"}):
        sampler = LowerBoundSampler(df, [["id"], ["key"], ["key", "id"], ["none"]])
        assert (sampler.lowest("id"), sampler.lowest("none")) == (-5, None)
        assert sampler.sample.count() < 2_000
        assert_rows(
            df.filter(build_hot_key_predicate(sampler, ["key"]))
            .select("key")
            .distinct(),
            [(7,)],
        )
        with event_log(spark, tmp_path) as log:
            assert build_hot_key_predicate(sampler, ["id"]) is None
            assert build_hot_key_predicate(sampler, ["key", "id"]) is None
            assert build_hot_key_predicate(sampler, ["none"]) is not None
    assert not any(event["Event"] == "SparkListenerJobStart" for event in log.events())


@pytest.mark.parametrize("hot_key_rows", [1, HOT_KEY_ROWS])
def test_rejects_null_duplicate_and_existing_keys_regardless_of_sampling(
    spark, warehouse, hot_key_rows
):
    populate_warehouse(warehouse, members=[member(1)], catalog_items=CATALOG)
    populate_warehouse(
        warehouse,
        purchases=[make_purchase(-9), make_purchase(-4)],
        purchase_lines=[make_purchase_line(-4)],
    )
    purchases = [
        (make_purchase(-4), "repeated_key"),
        *[(make_purchase(None), "missing_value")] * 3,
        *[(make_purchase(2), "repeated_key")] * 3,
        (make_purchase(3), "appended"),
        (make_purchase(3, None), "missing_value"),
    ]
    lines = [
        (make_purchase_line(-9), "appended"),
        (make_purchase_line(-4), "repeated_key"),
        *[(make_purchase_line(None), "missing_value")] * 3,
        *[(make_purchase_line(3), "repeated_key")] * 3,
        (make_purchase_line(3, None), "missing_value"),
        (make_purchase_line(3, 9), "unknown_item"),
        (make_purchase_line(2), "unknown_purchase"),
        (make_purchase_line(2, quantity=0), "bad_value"),
    ]
    with settings(spark, {HOT_KEY_ROWS_SETTING: str(hot_key_rows)}):
        result_df = deliveries.validate_and_append_purchases(
            warehouse,
            make_df(spark, "purchases", [row for row, _ in purchases]).coalesce(2),
            make_df(spark, "purchase_lines", [row for row, _ in lines]).coalesce(2),
        )
    assert_rows(
        result_df,
        [("purchases", row[0], None, status) for row, status in purchases]
        + [("purchase_lines", *row[:2], status) for row, status in lines],
    )


def test_empty_batch_appends_nothing(spark, warehouse):
    populate_warehouse(
        warehouse,
        members=[member(1)],
        catalog_items=CATALOG,
        purchases=[make_purchase(1)],
    )
    incoming_dfs = make_df(spark, "purchases", []), make_df(spark, "purchase_lines", [])
    assert_rows(deliveries.validate_and_append_purchases(warehouse, *incoming_dfs), [])
    assert_rows(warehouse.read("purchases"), [make_purchase(1)])
