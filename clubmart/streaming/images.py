"""Streaming jobs for the image service: upload ingestion, processing, daily totals and latency."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    isnotnull,
    lit,
    sequence,
    struct,
    try_element_at,
)

from clubmart.functions.times import seconds_between, shift_timestamp, utc_date
from clubmart.operators.joins import lookup_join
from clubmart.operators.per_object import ObjectCode
from clubmart.plans.images.formats import PREPARE_FOR_SHARING
from clubmart.plans.images.processing import (
    ingest_valid_uploads,
    transform_images,
    read_pending_images,
)
from clubmart.plans.images.stores import ImageStores
from clubmart.plans.images.uploads import (
    MAX_UPLOAD_BYTES,
    VALID,
    build_upload_records,
    with_validation_result,
)
from clubmart.sources.tables import empty_table
from clubmart.streaming.incremental import IncrementalTable, each_row_once, run_stream

PROCESSING_DEADLINE = timedelta(minutes=15)

DAILY_UPLOADS = IncrementalTable(
    "daily_uploads",
    "upload_date date, channel string, uploads long, valid_uploads long, total_bytes long",
    partition="upload_date",
)
UPLOAD_LATENCY = IncrementalTable(
    "upload_latency",
    "upload_id long, on_time boolean, processed_at timestamp, latency_seconds long",
    partition="received_date",
)


def parse_kafka_uploads(messages: DataFrame) -> DataFrame:
    """Parse messages from Spark's Kafka source, with headers included, into upload records.

    The message key is the object key and the value is the image content. The upload_id,
    uploader_id and content_type fields are read from text headers of the same name.
    """

    def get_header(name: str) -> Column:
        matching_headers = F.filter("headers", lambda header: header["key"] == name)
        return try_element_at(matching_headers, lit(-1))["value"].cast("string")

    broker_position = struct(
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("offset_no"),
    )
    return messages.select(
        get_header("upload_id").cast("long").alias("upload_id"),
        col("key").cast("string").alias("object_key"),
        get_header("uploader_id").try_cast("long").alias("uploader_id"),
        lit("broker").alias("channel"),
        col("timestamp").alias("uploaded_at"),
        current_timestamp().alias("received_at"),
        get_header("content_type").alias("content_type"),
        col("value").alias("content"),
        broker_position.alias("broker"),
    )


def _stream_to_stores(
    uploads: DataFrame,
    handle_uploads: Callable[[DataFrame, ImageStores], None],
    root: str,
    every: str | None,
) -> None:
    def handle_batch(batch: DataFrame, _: int) -> None:
        handle_uploads(batch, ImageStores(batch.sparkSession, root))

    run_stream(uploads, handle_batch, root, every)
    stores = ImageStores(uploads.sparkSession, root)
    if not stores.names():
        # No data has arrived yet. Initialize empty stores so that they can still be read.
        handle_uploads(empty_table(stores.spark, uploads.schema), stores)


def merge_upload_streams(
    api_uploads: DataFrame,
    broker_uploads: DataFrame,
    root: str,
    every: str | None = None,
) -> None:
    """Write deduplicated API and broker uploads, including invalid ones, to the 'raw' store."""

    def write_raw_uploads(uploads: DataFrame, stores: ImageStores) -> None:
        stores.add("raw", build_upload_records(uploads))

    _stream_to_stores(
        api_uploads.unionByName(broker_uploads), write_raw_uploads, root, every
    )


def ingest_images(
    api_uploads: DataFrame,
    broker_uploads: DataFrame,
    root: str,
    processor: ObjectCode = PREPARE_FOR_SHARING,
    max_bytes: int = MAX_UPLOAD_BYTES,
    every: str | None = None,
) -> None:
    """Validate API and broker uploads, write valid ones to 'raw' and run ``processor`` on them.

    Each upload ends up in exactly one of 'rejected', 'processed' and 'dead_letter'. Every step
    skips records already in its stores, so redeliveries and batch replays are idempotent.
    """
    is_caught_up = False

    def process_uploads(uploads: DataFrame, stores: ImageStores) -> None:
        nonlocal is_caught_up
        ingested = ingest_valid_uploads(uploads, stores, max_bytes)
        # Only the first batch after startup needs to recover images left by an interrupted run.
        transform_images(
            ingested if is_caught_up else read_pending_images(stores), stores, processor
        )
        is_caught_up = True

    _stream_to_stores(
        api_uploads.unionByName(broker_uploads), process_uploads, root, every
    )


def maintain_daily_uploads(
    uploads: DataFrame,
    report_dir: str,
    job_dir: str,
    max_bytes: int = MAX_UPLOAD_BYTES,
    every: str | None = None,
) -> None:
    """Incrementally update ``DAILY_UPLOADS`` in ``report_dir``.

    The table contains only aggregates, so it is retained after images are purged. The state in
    ``job_dir`` stores the ID and size of each counted upload to deduplicate redeliveries.
    """

    def aggregate_daily_uploads(unique_uploads: DataFrame) -> DataFrame:
        return unique_uploads.groupBy("upload_date", "channel").agg(
            count("*").alias("uploads"),
            count_if("is_valid").alias("valid_uploads"),
            F.sum("size_bytes").alias("total_bytes"),
        )

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        DAILY_UPLOADS.upsert(
            job_dir, batch, batch_id, each_row_once, aggregate_daily_uploads, report_dir
        )

    upload_metrics = with_validation_result(uploads, max_bytes).select(
        "upload_id",
        utc_date("uploaded_at").alias("upload_date"),
        "channel",
        (col("verdict") == VALID).alias("is_valid"),
        "size_bytes",
    )
    run_stream(upload_metrics, handle_batch, job_dir, every)


def maintain_upload_latency(
    uploads: DataFrame,
    attempts: DataFrame,
    job_dir: str,
    deadline: timedelta = PROCESSING_DEADLINE,
    every: str | None = None,
) -> None:
    """Track in ``UPLOAD_LATENCY`` whether each upload was processed within ``deadline`` of receipt.

    An upload and its attempts can arrive in any order. Each successful attempt is replicated to
    every received date that could meet the deadline, so an on-time attempt is always available to
    join in its upload's date partition.
    """
    join_keys = ["received_date", "upload_id"]
    arrivals = uploads.select(
        utc_date("received_at").alias(join_keys[0]), "upload_id", "received_at"
    )
    candidate_dates = sequence(
        utc_date(shift_timestamp("finished_at", -deadline)), utc_date("finished_at")
    )
    successful_attempts = attempts.filter(col("outcome") == "ok").select(
        explode(candidate_dates).alias(join_keys[0]), "upload_id", "finished_at"
    )

    def compute_latency(events: DataFrame) -> DataFrame:
        received_uploads = events.select(*arrivals.columns).dropna()
        received_at = col("received_at")
        is_on_time = col("finished_at").between(
            received_at, shift_timestamp(received_at, deadline)
        )
        processed = (
            lookup_join(
                events.select(*successful_attempts.columns).dropna(),
                received_uploads,
                join_keys,
            )
            .filter(is_on_time)
            .groupBy(*join_keys)
            .agg(F.min("finished_at").alias("processed_at"))
        )
        return received_uploads.join(processed, join_keys, "left").select(
            *join_keys,
            isnotnull("processed_at").alias("on_time"),
            "processed_at",
            seconds_between("received_at", "processed_at").alias("latency_seconds"),
        )

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        UPLOAD_LATENCY.upsert(job_dir, batch, batch_id, each_row_once, compute_latency)

    run_stream(
        arrivals.unionByName(successful_attempts, allowMissingColumns=True),
        handle_batch,
        job_dir,
        every,
    )
