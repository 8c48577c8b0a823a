"""Deduplication of redelivered rows with large payloads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from clubmart.operators.constraints import find_duplicate_keys
from clubmart.operators.sizes import (
    fits_broadcast,
    is_small_input,
    materialize_for_size_stats,
)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per non-null key. Rows that share a key must be identical in all columns.

    If the duplicate keys are few enough to broadcast, only their rows are shuffled. For images,
    this keeps nearly all of the data out of the shuffle.
    """
    if not is_small_input(df):
        duplicate_keys = materialize_for_size_stats(
            find_duplicate_keys(df, [key]).select(key)
        )
        if fits_broadcast(duplicate_keys):
            unique_df = df.join(broadcast(duplicate_keys), key, "left_anti")
            duplicates_df = df.join(broadcast(duplicate_keys), key, "left_semi")
            return unique_df.union(duplicates_df.dropDuplicates([key])).select(
                *df.columns
            )
    return df.dropDuplicates([key])
