"""Reprocess dead-lettered images after an outage or a processor fix."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnotnull, isnull, lit, xxhash64

from clubmart.functions.times import format_run_stamp, utc_date
from clubmart.operators.constraints import first_reason
from clubmart.operators.joins import lookup_join
from clubmart.operators.per_object import ObjectCode, process_objects
from clubmart.plans.images.attempts import MAX_ATTEMPTS, classify_upload_states
from clubmart.plans.images.formats import PREPARE_FOR_SHARING
from clubmart.plans.images.processing import (
    UPLOAD_COLUMNS,
    read_unresolved_dead_letters,
)
from clubmart.plans.images.retention import build_attempt_records
from clubmart.plans.images.stores import (
    RETENTION_DAYS,
    ImageStores,
    get_retention_cutoff,
)
from clubmart.plans.images.uploads import VALID
from clubmart.scratch import scratch_table, staged
from clubmart.sources.tables import list_partitions


def dead_letter_failed_uploads(
    attempts: DataFrame, uploads: DataFrame, stores: ImageStores
) -> None:
    """Add uploads that exhausted their retries in the attempt log to the 'dead_letter' store."""
    failed = classify_upload_states(attempts).filter("state = 'dead_letter'")
    by_upload = build_attempt_records(attempts, uploads).groupBy("upload_id")
    records = failed.join(
        by_upload.agg(F.min("retained_from").alias("retained_from")), "upload_id"
    )
    error = col("last_error").alias("error")
    stores.add(
        "dead_letter", records.select("upload_id", "retained_from", "attempts", error)
    )


def redrive_dead_letters(
    stores: ImageStores,
    as_of: datetime | str,
    processor: ObjectCode = PREPARE_FOR_SHARING,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Run ``processor`` on unexpired, valid dead letters and report on all unresolved dead letters.

    Successful uploads go to 'processed' under their original upload date, so retention is not
    extended. That single write resolves the dead letter. All others stay dead-lettered: their
    outcome ('missing', 'expired', 'rejected' or 'dead_letter') and any new error go to the
    'redrives' store, where they expire with the upload. Result rows for processed uploads include
    their stored metadata.
    """
    earlier_attempts = col("attempts").cast("long").alias("earlier_attempts")
    dead_letters = scratch_table(
        read_unresolved_dead_letters(stores).select(
            "upload_id", "retained_from", earlier_attempts
        )
    )
    with_date = dead_letters.withColumn("retained_date", utc_date("retained_from"))
    date_partitions = list_partitions(with_date, "retained_date")

    def read_dead_lettered(name: str) -> DataFrame:
        stored = stores.read(
            name, sorted(date_partitions.intersection(stores.days(name)))
        )
        return lookup_join(
            stored, dead_letters.select("upload_id"), "upload_id", "left_semi"
        )

    raw = read_dead_lettered("raw")
    is_expired = col("retained_from") <= get_retention_cutoff(as_of, retention_days)
    eligible = raw.filter(~is_expired & (col("verdict") == VALID)).select(
        *UPLOAD_COLUMNS, "content"
    )
    outcome = first_reason(
        {
            "missing": isnull("verdict"),
            "expired": is_expired,
            "rejected": col("verdict") != VALID,
            "processed": isnull("error"),
            "dead_letter": isnotnull("error"),
        }
    )
    with staged(process_objects(eligible, processor, MAX_ATTEMPTS)) as results:
        stores.write(results.filter("error IS NULL"), {"processed": lit(True)})
        outcomes = scratch_table(
            dead_letters.join(raw.select("upload_id", "verdict"), "upload_id", "left")
            .join(results.select("upload_id", "error"), "upload_id", "left")
            .select(*dead_letters.columns, outcome.alias("outcome"), "error")
        )
    redrive_id = concat_ws(
        " ", "upload_id", lit(format_run_stamp(as_of)), xxhash64("outcome", "error")
    )
    unresolved = outcomes.filter("outcome != 'processed'").withColumn(
        "redrive_id", redrive_id
    )
    stores.add("redrives", unresolved, "redrive_id")

    metadata = read_dead_lettered("processed").drop(
        "content", "retained_from", "error", "write"
    )
    metadata = metadata.withColumnRenamed("retained_date", "upload_date")
    return outcomes.drop("retained_from").join(metadata, "upload_id", "left")
