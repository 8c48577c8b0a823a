"""Analyst SQL access to the metadata of images within the retention window."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from clubmart.functions.times import utc
from clubmart.plans.images.stores import (
    RETENTION_DAYS,
    ImageStores,
    get_retention_cutoff,
)
from clubmart.plans.warehouse.analyst import run_sql_file
from clubmart.sources import filesystem

METADATA_VIEW = "image_metadata"


def read_live_metadata(
    stores: ImageStores, as_of: datetime | str, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Read metadata for processed uploads in the retention window ending at ``as_of``.

    Expired uploads are excluded even if no purge has run. Only date partitions in the window are
    scanned, and the image content column is dropped.
    """
    start = get_retention_cutoff(as_of, retention_days)
    end = utc(as_of)
    min_partition, max_partition = (f"retained_date={ts.date()}" for ts in (start, end))
    partitions = [
        day for day in stores.days("processed") if min_partition <= day <= max_partition
    ]
    column_renames = {
        "retained_from": "uploaded_at",
        "retained_date": "upload_date",
        "uploaded_bytes": "size_bytes",
    }
    return (
        stores.read("processed", partitions)
        .filter((col("retained_from") > start) & (col("retained_from") <= end))
        .drop("content", "error", "write", *column_renames.values())
        .withColumnsRenamed(column_renames)
        .withColumn("outcome", lit("processed"))
    )


def run_metadata_sql(
    stores: ImageStores,
    sql_file: str,
    output_dir: str,
    as_of: datetime | str,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Run a SQL file against the ``image_metadata`` view, writing the result to a new directory."""
    if f"{filesystem.qualify_path(stores.spark, output_dir)}/".startswith(
        f"{stores.root}/"
    ):
        raise ValueError("The result must lie outside the image stores")
    read_live_metadata(stores, as_of, retention_days).createOrReplaceTempView(
        METADATA_VIEW
    )
    return run_sql_file(stores.spark, sql_file, output_dir)
