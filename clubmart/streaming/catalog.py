"""SCD Type 2 history of each item's cost and weight, maintained from a stream of corrections."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    max_by,
    pmod,
    when,
)
from pyspark.sql.types import StructType

from clubmart.operators.ordered import OrderedRows
from clubmart.plans.catalog import changes
from clubmart.schemas import ITEM_CHANGES
from clubmart.scratch import materialize, scratch_table
from clubmart.session import run_concurrently
from clubmart.sources import filesystem
from clubmart.sources.tables import empty_table, read_job_output, replace_partitions
from clubmart.streaming.incremental import IncrementalTable, each_row_once, run_stream

# Number of hash buckets for items. A micro-batch rewrites only the buckets it affects.
ITEM_BUCKETS = 16

CATALOG_HISTORY = IncrementalTable(
    "catalog_history",
    """item_id long, version_no long, cost decimal(12,2), weight_kg decimal(8,3),
    valid_from timestamp, valid_to timestamp""",
    partition="item_group",
)

_TRACKED_COLUMNS = ("cost", "weight_kg")


def build_catalog_history(catalog: DataFrame, corrections: DataFrame) -> DataFrame:
    """Build each item's history from accepted corrections, with a version per cost or weight change.

    The first version has the catalog's values and a null ``valid_from``. The current version has a
    null ``valid_to``.
    """
    latest_non_null = [
        max_by(name, when(isnotnull(name), col("change_id"))).alias(name)
        for name in _TRACKED_COLUMNS
    ]
    updates = corrections.groupBy("item_id", col("changed_at").alias("valid_from")).agg(
        *latest_non_null
    )
    timeline = updates.unionByName(
        catalog.select("item_id", *_TRACKED_COLUMNS), allowMissingColumns=True
    )
    filled_columns = {name: coalesce(name, f"old_{name}") for name in _TRACKED_COLUMNS}
    has_changed = greatest(
        *(
            ~filled_columns[name].eqNullSafe(col(f"old_{name}"))
            for name in _TRACKED_COLUMNS
        )
    )
    versions = scratch_table(
        OrderedRows.of(timeline, ["valid_from"], by=["item_id"], probe=corrections)
        .with_last_before({f"old_{name}": col(name) for name in _TRACKED_COLUMNS})
        .with_running_sums({"version_no": has_changed.cast("int")})
        .result()
        .filter(has_changed)
        .withColumns(filled_columns)
        .select("item_id", "version_no", *_TRACKED_COLUMNS, "valid_from")
    )
    end_times = versions.selectExpr(
        "item_id", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    return versions.join(end_times, ["item_id", "version_no"], "left")


def maintain_catalog_history(
    item_changes: DataFrame,
    catalog: DataFrame,
    job_dir: str,
    num_buckets: int = ITEM_BUCKETS,
    every: str | None = None,
) -> None:
    """Incrementally update ``CATALOG_HISTORY`` and quarantine rejected corrections.

    The state holds every accepted correction, so a late or backdated one also updates the versions
    already stored. ``num_buckets`` must not change for the lifetime of ``job_dir``.
    """
    spark = catalog.sparkSession
    bucket = pmod(F.hash("item_id"), lit(num_buckets))

    def build_bucket_history(corrections: DataFrame) -> DataFrame:
        bucket_ids = [
            bucket_id
            for (bucket_id,) in corrections.select("item_group").distinct().collect()
        ]
        history = build_catalog_history(
            catalog.filter(bucket.isin(bucket_ids)), corrections
        )
        return history.withColumn("item_group", bucket)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        validated_df = materialize(changes.judge_updates(catalog, batch))
        accepted_df = changes.accepted(validated_df).select(
            bucket.alias("item_group"),
            "item_id",
            *changes.CHANGE_ORDER,
            *_TRACKED_COLUMNS,
        )
        quarantine_path = f"{job_dir}/quarantine/batch={batch_id}"
        upsert_history = partial(
            CATALOG_HISTORY.upsert, merge=each_row_once, report=build_bucket_history
        )
        write_rejected = partial(
            changes.refused(validated_df).write.parquet,
            quarantine_path,
            mode="overwrite",
        )
        run_concurrently(
            batch.sparkSession,
            [partial(upsert_history, job_dir, accepted_df, batch_id), write_rejected],
        )

    if not filesystem.exists(spark, f"{job_dir}/_started"):
        initial_history = build_catalog_history(
            catalog, empty_table(spark, ITEM_CHANGES)
        )
        history_path = f"{job_dir}/{CATALOG_HISTORY.name}"
        replace_partitions(
            initial_history.withColumn("item_group", bucket), history_path, "item_group"
        )
        filesystem.create_text(spark, f"{job_dir}/_started", "")
    run_stream(item_changes, process_batch, job_dir, every)


def read_rejected_corrections(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the distinct corrections rejected by ``maintain_catalog_history``, with their ``refusal``."""
    schema = StructType(list(ITEM_CHANGES)).add("refusal", "string")
    return read_job_output(spark, f"{job_dir}/quarantine", schema).distinct()
