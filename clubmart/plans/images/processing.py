"""Ingest uploads into the raw store and run the company's image processor on them."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from clubmart.operators.frames import union_all
from clubmart.operators.per_object import ObjectCode, process_objects
from clubmart.plans.images.attempts import MAX_ATTEMPTS
from clubmart.plans.images.formats import PREPARE_FOR_SHARING
from clubmart.plans.images.stores import ImageStores
from clubmart.plans.images.uploads import MAX_UPLOAD_BYTES, VALID, build_upload_records
from clubmart.sources.tables import list_partitions

# Each outcome is also the name of the store that holds uploads with that outcome.
PROCESSING_OUTCOMES = ("processed", "dead_letter")
OUTCOMES = (*PROCESSING_OUTCOMES, "rejected")

# Upload columns stored alongside the processor output.
UPLOAD_COLUMNS = (
    "upload_id",
    "object_key",
    "uploader_id",
    "channel",
    "retained_from",
    "uploaded_bytes",
)


def ingest_valid_uploads(
    uploads: DataFrame, stores: ImageStores, max_bytes: int = MAX_UPLOAD_BYTES
) -> DataFrame:
    """Append new valid uploads to the 'raw' store and return the stored rows.

    New invalid uploads go to the 'rejected' store with their verdict and null content.
    """
    is_valid = col("verdict") == VALID
    new_uploads = stores.unseen(
        build_upload_records(uploads, max_bytes), "raw", "rejected"
    )
    records = new_uploads.withColumn("content", when(is_valid, col("content")))
    write_id = stores.write(records, {"raw": is_valid, "rejected": ~is_valid})
    return stores.read("raw", stores.writes("raw", write_id=write_id))


def read_pending_images(stores: ImageStores) -> DataFrame:
    """Read the images in the 'raw' store that have no outcome yet.

    Partitions with pending images are found using keys only, to avoid reading the content of
    finished images.
    """
    partitions = stores.days("raw")
    if any(stores.days(name) for name in PROCESSING_OUTCOMES):
        pending = stores.unseen(stores.read("raw", partitions), *PROCESSING_OUTCOMES)
        partitions = sorted(list_partitions(pending, "retained_date", "write"))
    return stores.unseen(stores.read("raw", partitions), *PROCESSING_OUTCOMES)


def transform_images(
    pending: DataFrame,
    stores: ImageStores,
    processor: ObjectCode = PREPARE_FOR_SHARING,
    max_attempts: int = MAX_ATTEMPTS,
) -> None:
    """Run ``processor`` on raw images that have no outcome yet.

    Successful results go to the 'processed' store, with the new image in ``content`` alongside its
    metadata. Images that fail every attempt go to 'dead_letter' with their error. Both stores are
    written in one pass, so each image gets a single outcome even if the processor is flaky or the
    job is interrupted.
    """
    images = pending.select(*UPLOAD_COLUMNS, "content")
    has_error = isnotnull("error")
    results = process_objects(images, processor, max_attempts)
    stores.write(results, {"processed": ~has_error, "dead_letter": has_error})


def read_unresolved_dead_letters(stores: ImageStores) -> DataFrame:
    """Read the dead letters that have not been successfully reprocessed."""
    return stores.unseen(stores.read("dead_letter"), "processed")


def read_outcomes(
    stores: ImageStores, outcomes: Collection[str] = OUTCOMES
) -> DataFrame:
    """Read the uploads with the given outcomes, including ``outcome`` and ``upload_date``."""

    def read_store(name: str) -> DataFrame:
        return (
            read_unresolved_dead_letters(stores)
            if name == "dead_letter"
            else stores.read(name)
        )

    stored = union_all(
        read_store(name).withColumn("outcome", lit(name)) for name in outcomes
    )
    return stored.withColumnRenamed("retained_date", "upload_date").drop("write")
