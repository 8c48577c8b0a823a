"""Job entry points for scheduled and manual runs. Their parameters become CLI options."""

import logging
import pkgutil
import re
from collections.abc import Callable
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from clubmart.operators.per_object import ObjectCode
from clubmart.operators.periods import HOUR
from clubmart.plans.access import datasets
from clubmart.plans.applications import backfill, drops, quality
from clubmart.plans.applications.cleaning import ApplicationRules
from clubmart.plans.catalog import upkeep
from clubmart.plans.fulfilment import updates
from clubmart.plans.images import processing, redrive, retention
from clubmart.plans.images.analyst import run_metadata_sql
from clubmart.plans.images.stores import RETENTION_DAYS, ImageStores
from clubmart.plans.images.uploads import MAX_UPLOAD_BYTES
from clubmart.plans.members import loading, merging, stamped
from clubmart.plans.sales import items, spending
from clubmart.plans.warehouse import analyst, baskets, build, daily, deliveries
from clubmart.queries import QUERIES
from clubmart.schemas import IMAGE_UPLOADS, SCHEMAS, WAREHOUSE_TABLES
from clubmart.sources import filesystem
from clubmart.sources.tables import file_stream_reader, table_path
from clubmart.sources.warehouse import Warehouse
from clubmart.streaming import images
from clubmart.streaming.applications import HourlyApplications

DEFAULT_IMAGE_CODE = "clubmart.plans.images.formats:PREPARE_FOR_SHARING"

log = logging.getLogger(__name__)


def process_drop(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    stamp: str = "",
    single_line: bool = False,
) -> None:
    """Validate a directory of application files and write successful and unsuccessful records.

    With --single-line, large files can be split across tasks, but values must not contain newlines.
    """
    summary = drops.process_application_batch(
        spark, input_dir, output_dir, stamp, multi_line=not single_line
    )
    log.info("Run %s: %d successful and %d unsuccessful applications", *summary)


def hourly(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    hour: str = "",
    warehouse: str = "",
    arrivals: str = "",
    min_ratio: float = quality.MIN_SUCCESS_RATIO,
) -> None:
    """Process new application files up to a given hour and run the quality gate on each hour.

    --hour defaults to the previous hour. With --warehouse, successful applications from hours that
    pass the gate are loaded as members.
    """
    arrivals_df = _read(spark, arrivals, "drop_files") if arrivals else None
    job = HourlyApplications(
        spark, input_dir, output_dir, arrivals_df, min_ratio=min_ratio
    )
    target_warehouse = Warehouse(spark, warehouse) if warehouse else None
    job.run_scheduled(hour or datetime.now(timezone.utc) - HOUR, target_warehouse)


def rejudge_hours(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    start: str,
    end: str,
    rules: str,
    min_ratio: float = quality.MIN_SUCCESS_RATIO,
) -> None:
    """Revalidate hours published by the hourly job, using rules given as module:attribute."""
    job = HourlyApplications(spark, input_dir, output_dir, min_ratio=min_ratio)
    log.info(
        "Judged %d hours again",
        len(job.rejudge(start, end, _resolve_object(rules, ApplicationRules))),
    )
    job.signal_failures()


def header_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each header layout in a directory with its missing columns and validation results."""
    return drops.report_header_drift(spark, input_dir).orderBy(
        "records", ascending=False
    )


def backfill_hours(
    spark: SparkSession, applications: str, store_dir: str, start: str, end: str
) -> None:
    """Backfill a range of past hours, including late-arriving applications."""
    backfill.backfill_hours(
        _read(spark, applications, "applications"), store_dir, start, end
    )


def build_warehouse(spark: SparkSession, warehouse: str, data_dir: str) -> DataFrame:
    """Load the four sales tables, enforcing their constraints."""
    input_tables = {
        name: spark.read.parquet(table_path(data_dir, name))
        for name in WAREHOUSE_TABLES
    }
    return build.build_warehouse(Warehouse(spark, warehouse), input_tables)


def load_members(
    spark: SparkSession, warehouse: str, input_dir: str, arrivals: str = ""
) -> DataFrame:
    """Append accepted applications to the members table, loading each file atomically.

    If the input is a process-drop output directory or a subdirectory of one, each run is loaded
    only once.
    """
    output_dir = re.sub(
        r"/successful(/applications_successful_[^/]+)?/*$", "", input_dir
    )
    if filesystem.list_matching_paths(
        spark, output_dir, "successful/applications_successful_*/_*"
    ):
        return stamped.load_completed_runs(Warehouse(spark, warehouse), output_dir)
    arrivals_df = _read(spark, arrivals, "drop_files") if arrivals else None
    report_df = loading.load_member_files(
        Warehouse(spark, warehouse), input_dir, arrivals_df
    )
    if report_df.isEmpty():
        log.warning("There is no new file and no stamped output in %s", input_dir)
    return report_df


def merge_members(spark: SparkSession, warehouse: str) -> None:
    """Merge duplicate member records and reassign their purchases to the surviving record."""
    merging.merge_duplicate_members(Warehouse(spark, warehouse))


def append_purchases(
    spark: SparkSession, warehouse: str, purchases: str, lines: str
) -> DataFrame:
    """Append a batch of purchases and purchase lines, enforcing all warehouse constraints."""
    input_dfs = spark.read.parquet(purchases), spark.read.parquet(lines)
    validation_df = deliveries.validate_and_append_purchases(
        Warehouse(spark, warehouse), *input_dfs
    )
    return (
        validation_df.groupBy("table_name", "verdict")
        .count()
        .orderBy("table_name", "verdict")
    )


def daily_cycle(
    spark: SparkSession,
    warehouse: str,
    day: str,
    item_changes: str = "",
    basket_lines: str = "",
    purchase_updates: str = "",
) -> None:
    """Atomically apply one day's catalogue changes, baskets and fulfilment updates."""
    paths = dict(
        zip(daily.DELIVERED_AT, (item_changes, basket_lines, purchase_updates))
    )
    tables = {name: _read(spark, path, name) for name, path in paths.items() if path}
    if not daily.run_daily_cycle(
        Warehouse(spark, warehouse), date.fromisoformat(day), **tables
    ):
        log.info("The cycle of %s was already finished", day)


def load_baskets(spark: SparkSession, warehouse: str, basket_lines: str) -> DataFrame:
    """Load staged basket lines as purchases and purchase lines."""
    lines_df = _read(spark, basket_lines, "basket_lines")
    inserted = baskets.load_baskets(Warehouse(spark, warehouse), lines_df)
    tables = {"purchases": inserted.purchases, "purchase_lines": inserted.lines}
    return build.table_row_counts(tables, "added_rows")


def add_fulfilment_columns(
    spark: SparkSession, warehouse: str, old_table: str = ""
) -> None:
    """Add status and completion time columns to purchases, migrating any legacy table."""
    updates.add_fulfilment_columns(Warehouse(spark, warehouse), old_table)


def complete_purchases(
    spark: SparkSession, warehouse: str, purchase_updates: str
) -> None:
    """Merge the logistics team's updates into the purchases table."""
    updates_df = _read(spark, purchase_updates, "purchase_updates")
    updates.complete_purchases(Warehouse(spark, warehouse), updates_df)


def maintain_catalog(
    spark: SparkSession, warehouse: str, item_changes: str
) -> DataFrame:
    """Merge the sales team's changes into the catalogue."""
    changes_df = _read(spark, item_changes, "item_changes")
    validation_df = upkeep.maintain_catalog(Warehouse(spark, warehouse), changes_df)
    return validation_df.groupBy("op", "refusal").count().orderBy("op", "refusal")


def publish_teams(spark: SparkSession, warehouse: str, output_dir: str) -> DataFrame:
    """Refresh each team's copy of the tables it is authorised to read."""
    datasets.publish_team_datasets(Warehouse(spark, warehouse), output_dir)
    for path in datasets.find_unauthorized_copies(spark, output_dir):
        log.warning(
            "Its team has no right to this table, so it should be deleted: %s", path
        )
    return datasets.build_dataset_inventory(spark, output_dir)


def sql(spark: SparkSession, warehouse: str, file: str, output_dir: str) -> DataFrame:
    """Run a SQL query file against the warehouse and write the result to a new directory."""
    return analyst.run_analyst_sql(Warehouse(spark, warehouse), file, output_dir)


def show(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """Show a warehouse table, a ledger or a quarantine table such as quarantine/purchases."""
    return Warehouse(spark, warehouse).read(table)


def top_members(
    spark: SparkSession, warehouse: str, k: int = 10, ties: bool = False
) -> DataFrame:
    """List the top members by total spend."""
    snapshot = Warehouse(spark, warehouse).snapshot()
    rank_members = (
        spending.top_members_with_ties if ties else spending.top_members_by_spending
    )
    top_members_df = rank_members(
        snapshot.read("purchases"), snapshot.read("members"), k
    )
    return top_members_df.orderBy(["total_spent", "member_id"], ascending=[False, True])


def top_items(
    spark: SparkSession, warehouse: str, k: int = 3, by_baskets: bool = False
) -> DataFrame:
    """List the top items by units sold or by basket count."""
    snapshot = Warehouse(spark, warehouse).snapshot()
    rank_items = items.top_items_by_baskets if by_baskets else items.top_items_by_units
    return rank_items(
        snapshot.read("purchase_lines"), snapshot.read("catalog_items"), k
    )


def ingest_images(
    spark: SparkSession,
    api_dir: str,
    broker_dir: str,
    stores: str,
    code: str = DEFAULT_IMAGE_CODE,
    max_bytes: int = MAX_UPLOAD_BYTES,
    every: str = "",
) -> None:
    """Validate, store and process image uploads streamed from two Parquet directories."""
    streams = [
        file_stream_reader(spark).schema(IMAGE_UPLOADS).parquet(path)
        for path in (api_dir, broker_dir)
    ]
    images.ingest_images(
        *streams, stores, _resolve_object(code, ObjectCode), max_bytes, every
    )


def transform_images(
    spark: SparkSession, stores: str, code: str = DEFAULT_IMAGE_CODE
) -> DataFrame:
    """Run an image processor, given as module:attribute, on pending raw images."""
    image_stores = ImageStores(spark, stores)
    processing.transform_images(
        processing.read_pending_images(image_stores),
        image_stores,
        _resolve_object(code, ObjectCode),
    )
    outcomes_df = processing.read_outcomes(image_stores, processing.PROCESSING_OUTCOMES)
    return outcomes_df.groupBy("outcome").count()


def redrive_images(
    spark: SparkSession,
    stores: str,
    code: str = DEFAULT_IMAGE_CODE,
    as_of: str = "",
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Reprocess dead-lettered images that are still within the retention period."""
    image_stores = ImageStores(spark, stores)
    as_of_time = as_of or datetime.now(timezone.utc)
    outcomes_df = redrive.redrive_dead_letters(
        image_stores, as_of_time, _resolve_object(code, ObjectCode), days
    )
    return outcomes_df.groupBy("outcome").count()


def image_sql(
    spark: SparkSession,
    stores: str,
    file: str,
    output_dir: str,
    as_of: str = "",
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Run a SQL query file against the image_metadata view, which covers unexpired images."""
    as_of_time = as_of or datetime.now(timezone.utc)
    return run_metadata_sql(
        ImageStores(spark, stores), file, output_dir, as_of_time, days
    )


def purge_images(
    spark: SparkSession,
    stores: str,
    as_of: str = "",
    days: int = RETENTION_DAYS,
    delete: str = "",
) -> None:
    """Purge expired records from the image stores.

    --delete takes a function, given as module:attribute, that deletes a directory by URI. Without
    it, this is a dry run that only lists the directories containing expired records.
    """
    image_stores = ImageStores(spark, stores)
    as_of_time = as_of or datetime.now(timezone.utc)
    if delete:
        for count in retention.purge(
            image_stores, as_of_time, days, delete=_resolve_object(delete, Callable)
        ):
            log.info("Store %s: removed %d records and kept %d", *count)
        return
    for path, count in retention.count_expired_records(
        image_stores, as_of_time, days
    ).items():
        print(f"{count} expired in {path}")
    log.warning("Nothing was changed. Give --delete to purge.")


def query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str = "", **options: str
) -> DataFrame | None:
    """Run a job or report on a directory of input tables, then show or write the result."""
    result_df = QUERIES[name](spark, data_dir, **options)
    return result_df.write.parquet(output_dir) if output_dir else result_df


COMMANDS = (
    process_drop,
    hourly,
    rejudge_hours,
    header_drift,
    backfill_hours,
    build_warehouse,
    load_members,
    merge_members,
    append_purchases,
    daily_cycle,
    load_baskets,
    add_fulfilment_columns,
    complete_purchases,
    maintain_catalog,
    publish_teams,
    sql,
    show,
    top_members,
    top_items,
    ingest_images,
    transform_images,
    redrive_images,
    image_sql,
    purge_images,
)


def _read(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def _resolve_object(name: str, expected_type: type):
    resolved = pkgutil.resolve_name(name)
    if not isinstance(resolved, expected_type):
        raise TypeError(f"{name} is no {expected_type.__name__}")
    return resolved
