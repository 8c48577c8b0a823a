"""Validation and reporting for uploaded images.

An upload may be delivered more than once. Reports deduplicate only after reducing the content to a
few derived columns, so they never shuffle image bytes.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    format_string,
    isnull,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    substring,
    substring_index,
    when,
)

from clubmart.functions.amounts import or_zero
from clubmart.functions.text import ascii_lower
from clubmart.functions.times import utc, utc_date
from clubmart.operators.constraints import first_reason
from clubmart.operators.copies import deduplicate_by_key
from clubmart.operators.per_object import ObjectCode, process_objects
from clubmart.operators.tasks import coalesce_small_files
from clubmart.plans.images.formats import READ_METADATA, SIGNATURES
from clubmart.plans.images.stores import RETENTION_DAYS
from clubmart.sources.objects import read_objects, write_objects

MAX_UPLOAD_BYTES = 65_536
VALID = "valid"


def size_bytes() -> Column:
    """Return the byte length of ``content``, or 0 if it is null."""
    return or_zero(octet_length("content")).cast("long")


def with_validation_result(
    uploads: DataFrame, max_bytes: int = MAX_UPLOAD_BYTES
) -> DataFrame:
    """Add size_bytes, detected_type (from the magic bytes) and the verdict of validating both."""
    detected_type = coalesce(
        *(
            when(
                substring("content", 1, len(signature)) == lit(signature),
                f"image/{name}",
            )
            for name, signature in SIGNATURES.items()
        )
    )
    rejection_reason = first_reason(
        {
            "empty": col("size_bytes") == 0,
            "too_large": col("size_bytes") > max_bytes,
            "unsupported": isnull("detected_type"),
            "type_mismatch": ~ascii_lower("content_type").eqNullSafe(
                col("detected_type")
            ),
        }
    )
    enriched = uploads.withColumns(
        {"size_bytes": size_bytes(), "detected_type": detected_type}
    )
    return enriched.withColumn("verdict", coalesce(rejection_reason, lit(VALID)))


def validate_uploads(
    uploads: DataFrame, max_bytes: int = MAX_UPLOAD_BYTES
) -> DataFrame:
    """Validate the size and type of each upload and deduplicate the results."""
    validated = with_validation_result(uploads, max_bytes)
    return validated.select(
        "upload_id", "size_bytes", "detected_type", "verdict"
    ).distinct()


def build_upload_records(
    uploads: DataFrame, max_bytes: int = MAX_UPLOAD_BYTES
) -> DataFrame:
    """Validate and deduplicate uploads. Each version's retention starts at its own upload time."""
    validated = with_validation_result(uploads, max_bytes).withColumnRenamed(
        "size_bytes", "uploaded_bytes"
    )
    return deduplicate_by_key(validated, "upload_id").withColumn(
        "retained_from", col("uploaded_at")
    )


def process_images(
    uploads: DataFrame, processor: ObjectCode = READ_METADATA, max_attempts: int = 1
) -> DataFrame:
    """Process each upload and return upload_id, the processor's columns, attempts and error."""
    results = process_objects(
        uploads.select("upload_id", "content"), processor, max_attempts
    )
    return results.dropDuplicates(["upload_id"])


def rolling_image_analytics(
    uploads: DataFrame, as_of: datetime | str, days: int = RETENTION_DAYS
) -> DataFrame:
    """Aggregate uploads by date, channel and format over the ``days`` ending at ``as_of``."""
    uploaded_at = col("uploaded_at")
    recent = uploads.filter(
        (uploaded_at > utc(as_of) - timedelta(days)) & (uploaded_at <= utc(as_of))
    )
    images = recent.select(
        "upload_id",
        utc_date(uploaded_at).alias("upload_date"),
        "channel",
        "uploader_id",
        "content",
    )
    return (
        process_objects(images, READ_METADATA)
        .distinct()
        .fillna("other", "image_format")
        .groupBy("upload_date", "channel", "image_format")
        .agg(
            count("*").alias("uploads"),
            count_if("readable").alias("readable_uploads"),
            count_distinct("uploader_id").alias("uploaders"),
            F.sum("size_bytes").alias("total_bytes"),
            avg(col("width").cast("long") * col("height")).alias("mean_pixels"),
        )
    )


def export_image_objects(uploads: DataFrame, root: str) -> int:
    """Write each non-empty upload to ``<upload date>/<upload_id>.bin``; return the file count."""
    path = format_string(
        "%s/%d.bin", utc_date("uploaded_at").cast("string"), "upload_id"
    )
    images = deduplicate_by_key(uploads, "upload_id").filter(size_bytes() > 0)
    return write_objects(images.withColumn("object_path", path), root)


def scan_image_objects(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per exported image under ``root``, with its size and checksum."""
    path = col("object_path")
    return coalesce_small_files(read_objects(spark, root)).select(
        regexp_extract(path, r"(-?[0-9]+)\.bin\z", 1)
        .try_cast("long")
        .alias("upload_id"),
        path,
        substring_index(path, "/", 1).try_cast("date").alias("upload_date"),
        "size_bytes",
        sha2("content", 256).alias("sha256"),
    )
