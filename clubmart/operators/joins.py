"""Skew-resistant many-to-one joins.

Hot keys are detected by sampling the left side. If it is expensive to compute, pass an upstream
table with the same hot keys as ``probe``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    isnotnull,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from clubmart.operators.ordered import OrderedRows
from clubmart.operators.sizes import fits_broadcast
from clubmart.operators.skew import (
    KeyDistribution,
    KeySampler,
    build_hot_key_predicate,
    estimate_key_distribution,
)
from clubmart.session import shuffle_partitions

LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    probe: DataFrame | KeySampler | None = None,
    small_tasks: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, where ``df`` may be heavily skewed on the join key.

    A lookup table under the broadcast threshold is broadcast. Otherwise hot keys are salted across
    all shuffle partitions, and only the lookup rows with those keys are replicated. For very many
    narrow rows, ``small_tasks`` scales the partition count with the row count.
    """
    if how not in LOOKUP_JOIN_TYPES:
        raise ValueError(f"A lookup cannot be a {how!r} join")
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_keys, how)
    source = df if probe is None else probe
    distribution = (
        estimate_key_distribution(source, join_keys)
        if small_tasks
        else KeyDistribution(build_hot_key_predicate(source, join_keys))
    )
    if distribution.is_hot is None:
        return distribution.deal(df, join_keys).join(lookup_df, join_keys, how)

    # Salt with the input partition ID: it is stable across task retries and, unlike a row hash,
    # it also distributes exact duplicates.
    num_salts = when(
        distribution.is_hot, shuffle_partitions(df.sparkSession)
    ).otherwise(1)
    salted = df.withColumn("_salt", spark_partition_id() % num_salts)
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    salted_keys = [*join_keys, "_salt"]
    return (
        distribution.deal(salted, salted_keys)
        .join(replicated, salted_keys, how)
        .drop("_salt")
    )


def flag_matches(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    flag_col: str,
    probe: DataFrame | KeySampler | None = None,
) -> DataFrame:
    """Add a boolean column for whether the join key exists in ``lookup_df``; false if null."""
    join_keys = [on] if isinstance(on, str) else list(on)
    distinct_keys = lookup_df.groupBy(*join_keys).agg(lit(True).alias(flag_col))
    joined = lookup_join(df, distinct_keys, join_keys, "left", probe)
    return joined.select(*df.columns, isnotnull(flag_col).alias(flag_col))


def as_of_join(
    df: DataFrame,
    changes: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    probe: DataFrame | KeySampler | None = None,
) -> DataFrame:
    """Join each row to its key's latest values in ``changes``, at or before the row in ``order``.

    Every column of ``changes`` outside ``by`` and ``order`` is a value column, in which null means
    unchanged. A key's changes must be unique on ``order``. Both sides are unioned into one timeline
    and forward-filled, so the work is linear even for a key with many rows and many changes.
    """
    value_cols = [name for name in changes.columns if name not in (*by, *order)]
    timeline = df.withColumn("_is_row", lit(True)).unionByName(
        changes.withColumn("_is_row", lit(False)), allowMissingColumns=True
    )
    ordered = OrderedRows.of(timeline, [*order, "_is_row"], by, probe)
    filled = ordered.with_last_before({name: col(name) for name in value_cols}).result()
    return filled.filter("_is_row").select(*df.columns, *value_cols)
