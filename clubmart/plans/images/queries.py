"""Image jobs and reports that run on a directory of input tables."""

import logging
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from clubmart.plans.images import (
    analyst,
    attempts,
    processing,
    redrive,
    retention,
    uploads,
)
from clubmart.plans.images.stores import ImageStores
from clubmart.scratch import create_scratch_dir, new_scratch_path
from clubmart.sources.tables import read_table, read_tables

AS_OF = "2026-07-07 12:00"
EXAMPLE_SQL = Path(__file__).with_name("current_object_versions.sql")

log = logging.getLogger(__name__)


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_uploads")


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the size and content type of every upload.

    The type is detected from the magic bytes and must match the declared type. This prevents
    invalid and oversized files from reaching the workers.
    """
    return uploads.validate_uploads(_read_uploads(spark, data_dir))


def process_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the format and dimensions of every upload with the default image processor.

    Returns one row per upload. Corrupt files are marked unreadable and never fail the job.
    """
    return uploads.process_images(_read_uploads(spark, data_dir)).drop(
        "attempts", "error"
    )


def transform_images_with_user_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip comments and camera data from every upload and return the stored outcomes.

    Images are stored first and then run through the default image processor. Returns one row per
    upload, either processed or dead-lettered with its error.
    """
    stores = ImageStores(spark, new_scratch_path(spark, "images"))
    stores.add("raw", uploads.build_upload_records(_read_uploads(spark, data_dir)))
    processing.transform_images(processing.read_pending_images(stores), stores)
    return processing.read_outcomes(stores, processing.PROCESSING_OUTCOMES).select(
        "upload_id",
        "upload_date",
        "outcome",
        "image_format",
        "width",
        "height",
        "uploaded_bytes",
        "processed_bytes",
        "error",
    )


def rolling_image_analytics(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF
) -> DataFrame:
    """Report upload volume, uploaders and image size over the seven-day retention window.

    Returns one row per day, channel and format. Older uploads are excluded because they are purged.
    """
    return uploads.rolling_image_analytics(_read_uploads(spark, data_dir), as_of)


def image_retention_purge(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF
) -> DataFrame:
    """Populate and purge the image stores, then return the remaining records.

    Images, metadata and processing records all expire seven days after the upload. The stores are
    read back unfiltered, so the result reflects what is actually on disk.
    """
    scratch_dir = create_scratch_dir(spark, "images")
    stores = ImageStores(spark, scratch_dir.path)
    retention.store_images(
        *read_tables(spark, data_dir, "image_uploads", "image_attempts"), stores
    )
    for purge_count in retention.purge(stores, as_of, delete=scratch_dir.remove):
        log.info("Purged %s: removed %d records and kept %d", *purge_count)
    return retention.read_retained_records(stores)


def dead_letter_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every attempted upload as done, retrying or dead-lettered.

    An upload is dead-lettered after three failures so that it cannot block the queue. A later
    success marks it as recovered.
    """
    attempt_log = read_table(spark, data_dir, "image_attempts")
    return attempts.dead_letter_split(
        attempt_log, new_scratch_path(spark, "upload-states")
    )


def image_processing_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly error rate and dead-letter arrivals.

    Returns one row per hour with attempts, for dashboards and alerts. An attempt with no reported
    result counts as failed.
    """
    return attempts.image_processing_health(
        read_table(spark, data_dir, "image_attempts")
    )


def image_queue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly processing queue depth and the age of the oldest queued image.

    An image is queued from its arrival until its first attempt starts. Growth in either metric
    means more workers are needed.
    """
    tables = read_tables(spark, data_dir, "image_uploads", "image_attempts")
    return attempts.image_queue_backlog(*tables)


def broker_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily consumer lag and skipped offsets for every broker partition.

    Lag indicates a slow consumer. Offset gaps indicate messages that never reached the store.
    """
    return attempts.broker_consumer_lag(_read_uploads(spark, data_dir))


def query_live_image_metadata(
    spark: SparkSession, data_dir: str, sql_file: str | None = None, as_of: str = AS_OF
) -> DataFrame:
    """Run an analyst's SQL on the stored metadata within the seven-day retention window.

    Uploads are validated, processed and stored first. The SQL runs against the image_metadata view.
    The default query returns the current version of each object.
    """
    stores = ImageStores(spark, new_scratch_path(spark, "images"))
    ingested = processing.ingest_valid_uploads(_read_uploads(spark, data_dir), stores)
    processing.transform_images(ingested, stores)
    output_dir = new_scratch_path(spark, "analyst-result")
    return analyst.run_metadata_sql(
        stores, sql_file or f"file:{EXAMPLE_SQL}", output_dir, as_of
    )


def redrive_dead_letters(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF
) -> DataFrame:
    """Redrive dead-lettered uploads and report the outcome of each.

    Only unexpired, valid uploads are reprocessed. Uploads stay dead-lettered unless they succeed.
    """
    stores = ImageStores(spark, new_scratch_path(spark, "images"))
    images, attempt_log = read_tables(
        spark, data_dir, "image_uploads", "image_attempts"
    )
    stores.add("raw", uploads.build_upload_records(images))
    redrive.dead_letter_failed_uploads(attempt_log, images, stores)
    return redrive.redrive_dead_letters(stores, as_of).select(
        "upload_id",
        "outcome",
        "earlier_attempts",
        "upload_date",
        "image_format",
        "width",
        "height",
    )
