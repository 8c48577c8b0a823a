"""Merge duplicate member records created by repeated loads and sign-ups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from clubmart.functions.text import ascii_lower
from clubmart.operators.constraints import ConstraintError, require_none
from clubmart.operators.frames import fill_zeros
from clubmart.operators.joins import lookup_join
from clubmart.scratch import scratch_table
from clubmart.session import run_concurrently
from clubmart.sources.warehouse import Snapshot, Warehouse

# Maps each merged member_id to its canonical member_id.
MERGED_MEMBERS = "ledger/merged_members"
_MAPPING_SCHEMA = "member_id long, kept_member_id long"


def find_duplicate_members(members: DataFrame) -> DataFrame:
    """Map each duplicate member_id to that person's canonical (lowest) member_id.

    Records match on membership ID, date of birth and email (ASCII case-insensitive). Records with
    an empty email never match.
    """
    match_keys = ["membership_id", "date_of_birth", "email"]
    records = members.filter("email != ''").withColumn("email", ascii_lower("email"))
    duplicate_groups = (
        records.groupBy(*match_keys)
        .agg(F.min("member_id").alias("kept_member_id"), count("*").alias("records"))
        .filter("records > 1")
    )
    mapping = lookup_join(records, duplicate_groups, match_keys).select(
        "member_id", "kept_member_id"
    )
    return mapping.filter("member_id != kept_member_id")


def merge_duplicate_members(warehouse: Warehouse) -> None:
    """Remove duplicate members and reassign their purchases to the canonical record.

    Duplicates are identified by ``find_duplicate_members``. Both tables and the mapping are
    published together, and only if no purchase still references a merged record and the purchase
    count and total are unchanged.
    """
    with warehouse.release() as release:
        mapping = scratch_table(find_duplicate_members(release.read("members")))
        if mapping.isEmpty():
            return
        duplicate_ids = mapping.select("member_id")
        old_purchases = release.read("purchases")

        def remap_member_ids(df: DataFrame, key: str = "member_id") -> DataFrame:
            joined = lookup_join(df, mapping.toDF(key, "_kept"), key, "left")
            return joined.withColumn(key, coalesce("_kept", key)).select(*df.columns)

        def drop_duplicate_members(members: DataFrame) -> DataFrame:
            return lookup_join(members, duplicate_ids, "member_id", "left_anti")

        prior_mapping = remap_member_ids(
            release.read(MERGED_MEMBERS, _MAPPING_SCHEMA), "kept_member_id"
        )
        release.replace(MERGED_MEMBERS, prior_mapping.union(mapping))
        release.update("members", duplicate_ids, drop_duplicate_members)
        release.update("purchases", duplicate_ids, remap_member_ids)

        new_purchases = release.read("purchases")
        orphaned_purchases = lookup_join(
            new_purchases, duplicate_ids, "member_id", "left_semi"
        )
        require_none(orphaned_purchases, "Purchases still refer to merged members")
        totals_jobs = [
            df.agg(count("*"), F.sum("total_price")).first
            for df in (old_purchases, new_purchases)
        ]
        old_totals, new_totals = run_concurrently(warehouse.spark, totals_jobs)
        if old_totals != new_totals:
            raise ConstraintError(f"Merging would turn {old_totals} into {new_totals}")


def compute_merged_member_totals(snapshot: Snapshot) -> DataFrame:
    """Return each member's merged record count, purchase count and total spend."""
    mapping = snapshot.read(MERGED_MEMBERS, _MAPPING_SCHEMA)
    merge_counts = (
        mapping.groupBy("kept_member_id").count().toDF("member_id", "merged_records")
    )
    spend = (
        snapshot.read("purchases")
        .groupBy("member_id")
        .agg(
            count("*").alias("purchase_count"),
            F.sum("total_price").alias("total_spent"),
        )
    )
    members = snapshot.read("members").select("member_id", "membership_id", "email")
    totals = members.join(merge_counts, "member_id", "left").join(
        spend, "member_id", "left"
    )
    return fill_zeros(totals, "merged_records", "purchase_count", "total_spent")
