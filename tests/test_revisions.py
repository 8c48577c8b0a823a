"""Tests for publishing small updates to a large table without a full rewrite."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col

from clubmart.operators.tasks import limit_shuffle_partitions
from tests.support import (
    populate_warehouse,
    make_df,
    get_physical_plan,
    make_purchase,
    settings,
)

NUM_PURCHASES = 20_000


@pytest.fixture
def shop(warehouse):
    purchases = [
        make_purchase(i, at=f"2026-0{1 + i % 2}-01") for i in range(NUM_PURCHASES)
    ]
    populate_warehouse(warehouse, purchases=purchases)
    return warehouse


def make_updates(spark, *rows):
    padded_rows = [
        (update_id, *row, None, None, None) for update_id, row in enumerate(rows)
    ]
    return make_df(spark, "purchase_updates", padded_rows)


def read_completed_purchases(warehouse):
    updated_df = warehouse.read("purchases").filter(
        "status != 'pending' OR completed_at IS NOT NULL"
    )
    return updated_df.select("transaction_id", "status", "completed_at")


def test_shuffle_partitions_are_limited_only_for_small_inputs(spark):
    def get_num_shuffle_partitions():
        plan = get_physical_plan(spark.range(9).groupBy(col("id") % 2).count())
        return int(re.search(r"hashpartitioning\(.*?, (\d+)\)", plan)[1])

    with settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        with limit_shuffle_partitions(spark.range(9)):
            assert get_num_shuffle_partitions() == spark.sparkContext.defaultParallelism
        with limit_shuffle_partitions(spark.range(9), spark.range(10**12)):
            assert get_num_shuffle_partitions() == 2000
        assert get_num_shuffle_partitions() == 2000
