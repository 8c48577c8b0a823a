"""Tests for scans, predicate pushdown and shuffles in large-scale physical plans."""

import re

import pytest

from clubmart.operators import ordered
from clubmart.operators.skew import HOT_KEY_ROWS, HOT_KEY_ROWS_SETTING
from clubmart.plans.access import requests
from clubmart.plans.images.attempts import classify_upload_states
from clubmart.plans.sales import items
from clubmart.queries import QUERIES
from clubmart.sources.tables import read_table
from tests.event_log import event_log
from tests.support import get_physical_plan, settings

pytestmark = pytest.mark.usefixtures("large_scale_plans")


def get_scanned_columns(plan):
    return set(
        re.findall(r"(\w+)#", ",".join(re.findall(r"FileScan parquet \[(.*?)\]", plan)))
    )


def find_shuffles(plan):
    return re.findall(r"(?<!Broadcast)Exchange .*", plan)


@pytest.mark.parametrize(
    ("name", "expected"),
    {
        "clean_applications": 0,
        "validate_uploads": 1,
        "top_members_by_spending": 2,
        "top_items_by_units": 2,
        "audit_access": 2,
        "item_price_history": 3,
    }.items(),
)
def test_query_has_no_extra_shuffles_without_hot_keys(spark, data_dir, name, expected):
    with settings(spark, {HOT_KEY_ROWS_SETTING: str(HOT_KEY_ROWS)}):
        plan = get_physical_plan(QUERIES[name](spark, data_dir))
    assert len(find_shuffles(plan)) == expected
    assert "Broadcast" not in plan and "SinglePartition" not in plan


def test_attempt_numbering_and_totals_share_one_shuffle_after_deduplication(
    spark, data_dir
):
    states_df = classify_upload_states(read_table(spark, data_dir, "image_attempts"))
    assert len(find_shuffles(get_physical_plan(states_df))) == 2


def test_top_spenders_aggregates_before_join_and_avoids_global_sort(spark, data_dir):
    plan = get_physical_plan(QUERIES["top_members_by_spending"](spark, data_dir))
    assert (
        plan.index("TakeOrderedAndProject")
        < plan.index("Join")
        < plan.index("partial_sum")
    )
    member_columns = {"member_id", "membership_id", "first_name", "last_name"}
    assert get_scanned_columns(plan) == {*member_columns, "total_price"}


def test_salted_join_preserves_column_pruning_and_predicate_pushdown(
    spark, awkward_dir
):
    plan = get_physical_plan(QUERIES["sales_in_period"](spark, awkward_dir))
    assert all("_salt" in shuffle for shuffle in find_shuffles(plan))
    assert (
        "PushedFilters: [IsNotNull(transaction_ts), GreaterThanOrEqual(transaction_ts"
        in plan
    )
    assert get_scanned_columns(plan).isdisjoint(
        {"status", "completed_at", "email", "mobile_no"}
    )


@pytest.mark.parametrize("name", ["image_queue_backlog", "broker_consumer_lag"])
def test_monitoring_queries_do_not_scan_image_content(
    spark, data_dir, name, monkeypatch
):
    plans = []
    original_scratch_table = ordered.scratch_table

    def spy_scratch_table(df):
        plans.append(get_physical_plan(df))
        return original_scratch_table(df)

    monkeypatch.setattr(ordered, "scratch_table", spy_scratch_table)
    plans.append(get_physical_plan(QUERIES[name](spark, data_dir)))
    scanned_columns = get_scanned_columns("".join(plans))
    assert "received_at" in scanned_columns and "content" not in scanned_columns


@pytest.mark.parametrize(
    ("report", "names"),
    [
        (items.item_price_history, ["purchase_lines", "purchases"]),
        (
            lambda log_df, role_log_df: requests.audit_access(
                log_df, requests.get_role_changes(role_log_df)
            ),
            2 * ["access_log"],
        ),
    ],
)
def test_skewed_join_scans_largest_input_once_plus_hot_key_probe(
    spark, awkward_dir, report, names
):
    largest_df, *other_dfs = (read_table(spark, awkward_dir, name) for name in names)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        result_df = report(
            largest_df.mapInArrow(count_rows, largest_df.schema), *other_dfs
        )
        assert "_slice" in get_physical_plan(result_df)
        result_df.toArrow()
    assert rows_read.value <= 2 * largest_df.count()


@pytest.mark.parametrize(
    ("name", "scans"),
    {
        "top_members_with_ties": {"purchases": 1, "members": 1},
        "item_price_history": {"purchase_lines": 2, "purchases": 1},
        "manufacturer_sales_rollup": {
            "purchase_lines": 2,
            "purchases": 1,
            "catalog_items": 1,
        },
        # Self-join: the access log supplies both the requests and the role changes.
        "audit_access": {"access_log": 3},
    }.items(),
)
def test_query_scans_each_join_side_once_plus_probe_across_all_jobs(
    spark, small_data_dir, tmp_path, name, scans
):
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}), event_log(
        spark, tmp_path
    ) as log:
        QUERIES[name](spark, small_data_dir).toArrow()
    rows_read = log.rows_read()
    assert rows_read.keys() == scans.keys()
    for table, max_scans in scans.items():
        assert (
            0
            < rows_read[table]
            <= max_scans * read_table(spark, small_data_dir, table).count()
        )
