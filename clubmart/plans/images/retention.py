"""Purge expired images, their metadata and their processing records."""

from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from clubmart.operators.copies import deduplicate_by_key
from clubmart.operators.frames import union_all
from clubmart.operators.joins import lookup_join
from clubmart.plans.images.stores import (
    RETENTION_DAYS,
    ImageStores,
    get_retention_cutoff,
)
from clubmart.plans.images.uploads import build_upload_records
from clubmart.session import run_concurrently
from clubmart.sources import filesystem
from clubmart.sources.tables import partition_folder

DeleteCallback = Callable[[str], None]


class PurgeCount(NamedTuple):
    """Counts of the records that a purge removed and retained in one store."""

    store_name: str
    removed: int
    kept: int


def build_attempt_records(attempts: DataFrame, uploads: DataFrame) -> DataFrame:
    """Deduplicate attempts and set ``retained_from`` to the upload time, or else the start time."""
    upload_times = uploads.select("upload_id", "uploaded_at").distinct()
    return (
        lookup_join(
            attempts.distinct(), upload_times, "upload_id", "left", probe=attempts
        )
        .withColumn("retained_from", coalesce("uploaded_at", "started_at"))
        .drop("uploaded_at")
    )


def store_images(uploads: DataFrame, attempts: DataFrame, stores: ImageStores) -> None:
    """Add uploads to the 'raw' and 'metadata' stores, and the attempt log to 'attempts'."""
    images = build_upload_records(uploads)
    run_concurrently(
        stores.spark,
        [
            partial(stores.add, "raw", images),
            partial(stores.add, "metadata", images.drop("content")),
            partial(
                stores.add,
                "attempts",
                build_attempt_records(attempts, uploads),
                "attempt_id",
            ),
        ],
    )


def read_retained_records(stores: ImageStores) -> DataFrame:
    """List every record in the stores, without filtering."""
    return union_all(
        stores.read(name).select(
            lit(name).alias("store_name"),
            col(stores.key(name)).alias("record_id"),
            "upload_id",
            "retained_from",
        )
        for name in stores.names()
    )


def count_expired_records(
    stores: ImageStores, as_of: datetime | str, retention_days: int = RETENTION_DAYS
) -> dict[str, int]:
    """Count the records that ``purge`` would remove from each partition (dry run)."""
    return {
        f"{stores.folder(name)}/{partition}": count
        for name in stores.names()
        for partition, count in sorted(
            _count_expired_per_folder(
                stores, name, get_retention_cutoff(as_of, retention_days)
            ).items()
        )
    }


def purge(
    stores: ImageStores,
    as_of: datetime | str,
    retention_days: int = RETENTION_DAYS,
    *,
    delete: DeleteCallback,
) -> list[PurgeCount]:
    """Remove records that are at least ``retention_days`` old from every store.

    Deletion is delegated to the owner of the stores: ``delete`` is called with each directory to
    remove, only after its unexpired records have been rewritten elsewhere. An interrupted purge
    therefore loses no data and can be completed by rerunning it. No other job may write to the
    stores during a purge.
    """
    cutoff = get_retention_cutoff(as_of, retention_days)
    purge_jobs = [
        partial(_purge_store, stores, name, cutoff, delete) for name in stores.names()
    ]
    counts = run_concurrently(stores.spark, purge_jobs)
    if counts:
        for staging_dir in filesystem.list_matching_paths(
            stores.spark, stores.root, ".spark-staging-*"
        ):
            delete(f"{stores.root}/{staging_dir}")
    return counts


def _count_expired_per_folder(
    stores: ImageStores, name: str, cutoff: datetime
) -> dict[str, int]:
    date_partitions = [
        day for day in stores.days(name) if day <= f"retained_date={cutoff.date()}"
    ]
    expired = stores.read(name, date_partitions).filter(col("retained_from") <= cutoff)
    return dict(
        expired.groupBy(partition_folder("retained_date", "write")).count().collect()
    )


def _purge_store(
    stores: ImageStores, name: str, cutoff: datetime, delete: DeleteCallback
) -> PurgeCount:
    key = stores.key(name)
    is_expired = col("retained_from") <= cutoff
    cutoff_partition = f"retained_date={cutoff.date()}"
    expired_counts = _count_expired_per_folder(stores, name, cutoff)

    cutoff_paths = stores.writes(name, cutoff_partition)
    paths_to_rewrite = [path for path in cutoff_paths if path in expired_counts]
    if paths_to_rewrite:
        # An interrupted purge may have already rewritten some of the unexpired records.
        existing = stores.read(
            name, [path for path in cutoff_paths if path not in paths_to_rewrite]
        )
        unexpired = deduplicate_by_key(
            stores.read(name, paths_to_rewrite).filter(~is_expired), key
        )
        rows_to_write = lookup_join(
            unexpired, existing.select(key), key, "left_anti"
        ).select(*existing.columns)
        stores.write(rows_to_write, {name: lit(True)}, key)

    for path in (
        *(day for day in stores.days(name) if day < cutoff_partition),
        *paths_to_rewrite,
    ):
        delete(f"{stores.folder(name)}/{path}")
    retained_count = (
        stores.read(name).filter(~is_expired).select(key).distinct().count()
    )
    return PurgeCount(name, sum(expired_counts.values()), retained_count)
