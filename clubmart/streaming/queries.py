"""Entry points that run each streaming job over all available data in an input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from clubmart.plans.access.requests import get_role_changes
from clubmart.plans.images.processing import read_outcomes
from clubmart.plans.images.stores import ImageStores
from clubmart.scratch import new_scratch_path
from clubmart.sources.tables import read_table, stream_table
from clubmart.streaming import access, catalog, images, sales


def _resolve_job_dir(spark: SparkSession, given: str | None) -> str:
    """Return the given job directory to resume from, or a new scratch path for a fresh run."""
    return given or new_scratch_path(spark, "stream")


def _open_upload_streams(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return separate streams for API uploads and broker uploads."""
    is_api_upload = col("channel") == "api"
    return (
        stream_table(spark, data_dir, "image_uploads").filter(is_api_upload),
        stream_table(spark, data_dir, "image_uploads").filter(~is_api_upload),
    )


def member_spend_stream(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Return the top ten spenders for each month.

    Late-arriving purchases always count toward the month of the sale, so the leaderboard for a past
    month can still change.
    """
    job_dir = _resolve_job_dir(spark, job_dir)
    members = read_table(spark, data_dir, "members")
    sales.maintain_leaderboard(
        stream_table(spark, data_dir, "purchases"), members, job_dir
    )
    return sales.LEADERBOARD.read(spark, job_dir)


def trending_items_stream(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Return the three most-ordered item names in each six-hour sliding window.

    Windows slide by one hour. Lines are aggregated by raw item name, before baskets are loaded.
    """
    job_dir = _resolve_job_dir(spark, job_dir)
    sales.maintain_trending_items(
        stream_table(spark, data_dir, "basket_lines"), job_dir
    )
    return sales.TRENDING_ITEMS.read(spark, job_dir)


def basket_totals_stream(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Return the line count, total price and total weight of each basket.

    Lines can arrive separately and late, so totals are updated incrementally. Lines that cannot be
    priced are included in the line count but not in the price or weight.
    """
    job_dir = _resolve_job_dir(spark, job_dir)
    items = read_table(spark, data_dir, "catalog_items")
    sales.maintain_basket_totals(
        stream_table(spark, data_dir, "basket_lines"), items, job_dir
    )
    return sales.BASKET_TOTALS.read(spark, job_dir)


def fulfilment_status_stream(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Return the latest status of each purchase that has an accepted update.

    Updates can be late, duplicated or out of order. The latest update by event time is used,
    regardless of arrival order.
    """
    job_dir = _resolve_job_dir(spark, job_dir)
    updates = stream_table(spark, data_dir, "purchase_updates")
    sales.maintain_fulfilment_status(
        updates, read_table(spark, data_dir, "purchases"), job_dir
    )
    return sales.FULFILMENT_STATUS.read(spark, job_dir)


def denied_access_bursts_stream(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Return bursts of five or more denied requests from the same user.

    Denials are sessionized with a maximum gap of ten minutes. A late-arriving request can merge two
    bursts.
    """
    job_dir = _resolve_job_dir(spark, job_dir)
    role_changes = get_role_changes(read_table(spark, data_dir, "access_log"))
    access.maintain_burst_alerts(
        stream_table(spark, data_dir, "access_log"), role_changes, job_dir
    )
    return access.read_burst_alerts(spark, job_dir)


def merge_upload_streams(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Return each upload in the raw store with its broker position and content checksum.

    API and broker uploads are written to the same store. Redeliveries are deduplicated, and all
    versions of an object are retained.
    """
    job_dir = _resolve_job_dir(spark, job_dir)
    images.merge_upload_streams(*_open_upload_streams(spark, data_dir), job_dir)
    raw_uploads = ImageStores(spark, job_dir).read("raw")
    return raw_uploads.select(
        "upload_id",
        "object_key",
        "channel",
        "uploaded_at",
        "broker.partition_no",
        "broker.offset_no",
        sha2("content", 256).alias("sha256"),
    )


def image_ingest_stream(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Return the outcome of each upload: processed, dead-lettered or rejected.

    Runs the image pipeline end to end: validate, ingest, process with retries and store by date.
    The result is read back from the stores and has one row per upload.
    """
    job_dir = _resolve_job_dir(spark, job_dir)
    images.ingest_images(*_open_upload_streams(spark, data_dir), job_dir)
    return read_outcomes(ImageStores(spark, job_dir)).select(
        "upload_id",
        "channel",
        "upload_date",
        "outcome",
        col("uploaded_bytes").alias("size_bytes"),
        "image_format",
        "width",
        "height",
    )


def retained_image_aggregates(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Return daily upload totals per channel from the reporting store.

    The totals contain no per-image data, so they can be retained after images are purged.
    """
    job_dir = _resolve_job_dir(spark, job_dir)
    uploads = stream_table(spark, data_dir, "image_uploads")
    images.maintain_daily_uploads(
        uploads, f"{job_dir}/reporting", f"{job_dir}/progress"
    )
    return images.DAILY_UPLOADS.read(spark, f"{job_dir}/reporting")


def upload_latency_stream(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Return whether each upload was processed within 15 minutes and, if so, its latency.

    Uploads and attempts are separate streams and can arrive in any order. The result has one row
    per upload.
    """
    job_dir = _resolve_job_dir(spark, job_dir)
    uploads = stream_table(spark, data_dir, "image_uploads")
    images.maintain_upload_latency(
        uploads, stream_table(spark, data_dir, "image_attempts"), job_dir
    )
    return images.UPLOAD_LATENCY.read(spark, job_dir)


def catalog_history_stream(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Return the validity periods of each item's cost and weight (SCD Type 2).

    No-op changes do not start a new period. Late-arriving changes correct the stored history.
    """
    job_dir = _resolve_job_dir(spark, job_dir)
    items = read_table(spark, data_dir, "catalog_items")
    catalog.maintain_catalog_history(
        stream_table(spark, data_dir, "item_changes"), items, job_dir
    )
    return catalog.CATALOG_HISTORY.read(spark, job_dir)
