"""Incremental loads of purchases and purchase lines, with all warehouse constraints enforced."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from clubmart.operators.constraints import (
    first_reason,
    judge,
    build_key_probe,
    reject_orphans,
    reject_existing_keys,
)
from clubmart.operators.frames import union_all
from clubmart.operators.skew import LowerBoundSampler
from clubmart.plans.warehouse.rules import RULES
from clubmart.sources.warehouse import Release, Warehouse

# Maps each verdict to a LIKE pattern matching the rejection reasons it covers.
_VERDICT_PATTERNS = {
    "missing_value": "missing %",
    "repeated_key": "repeated %",
    "unknown_member": "unknown member_id",
    "unknown_purchase": "unknown transaction_id",
    "unknown_item": "unknown item_id",
    "bad_value": "%",
}


def validate_and_append_purchases(
    warehouse: Warehouse,
    purchases: DataFrame,
    lines: DataFrame,
    now: datetime | str | None = None,
) -> DataFrame:
    """Append a batch's valid rows, quarantine the rest and return each row's validation result.

    Omitted columns are filled with their defaults. A row is rejected if it has a missing or invalid
    value, has a key that already exists or is duplicated in the batch, or references an unknown
    member, purchase or item. Replaying a batch therefore appends nothing. Both tables are published
    in the same release.
    """
    with warehouse.release() as release:
        inputs = {"purchases": purchases, "purchase_lines": lines}
        validated_df = union_all(
            [
                _validate_and_append(release, name, df, now)
                for name, df in inputs.items()
            ]
        )
    conditions = {
        name: col("refusal").like(pattern)
        for name, pattern in _VERDICT_PATTERNS.items()
    }
    verdict = coalesce(first_reason(conditions), lit("appended"))
    return validated_df.select(
        "table_name", "transaction_id", "item_id", verdict.alias("verdict")
    )


def _validate_and_append(
    release: Release, name: str, batch_df: DataFrame, now: datetime | str | None
) -> DataFrame:
    rules = RULES[name]
    probe = build_key_probe(batch_df, rules, LowerBoundSampler)
    lower_bound = probe.lowest("transaction_id")

    def read_existing(table: str) -> DataFrame:
        # Pushing down the lower bound lets the scan skip older rows using Parquet statistics.
        df = release.read(table)
        is_fact_table = "transaction_id" in df.columns
        return (
            df.filter(col("transaction_id") >= lit(lower_bound))
            if is_fact_table
            else df
        )

    validated_df = reject_existing_keys(
        judge(batch_df, rules, now, probe), rules, read_existing(name), probe
    )
    written_df = release.append_judged(
        name, reject_orphans(validated_df, rules, read_existing, probe)
    )
    return written_df.withColumn("table_name", lit(name))
