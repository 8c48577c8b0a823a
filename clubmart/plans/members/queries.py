"""Member reports that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from clubmart.plans.members import merging
from clubmart.sources.tables import read_table, read_tables
from clubmart.sources.warehouse import create_sandbox_warehouse


def merge_duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate members and return the remaining members with their purchase totals.

    Records with the same membership ID, date of birth and email are duplicates. The lowest
    member_id is kept, and the other records' purchases are reassigned to it.
    """
    warehouse = create_sandbox_warehouse(spark, data_dir, "members", "purchases")
    merging.merge_duplicate_members(warehouse)
    return merging.compute_merged_member_totals(warehouse.snapshot())
