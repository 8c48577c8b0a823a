"""Sampling to detect hot keys and estimate task counts. Affects query plans, never results."""

import math
from collections.abc import Sequence
from functools import cached_property
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    desc,
    monotonically_increasing_id,
    posexplode,
    rand,
    when,
    xxhash64,
)

from clubmart.operators.sizes import is_small_input
from clubmart.scratch import materialize
from clubmart.session import shuffle_partitions

# A key with fewer rows than this threshold is not treated as hot, whatever its share of the data.
HOT_KEY_ROWS_SETTING = "spark.clubmart.hotKeyRows"
HOT_KEY_ROWS = 100_000

# Target row count for a task that must buffer or sort all of its rows.
TASK_ROWS_SETTING = "spark.clubmart.taskRows"
TASK_ROWS = 500_000

# Expected number of sampled rows for a key exactly at the hot key threshold.
_SAMPLED_ROWS_PER_HOT_KEY = 200


class KeySampler:
    """Samples a table with one lazy, column-pruned scan that is shared across several keys."""

    def __init__(self, df: DataFrame, *columns: str):
        self.rows = df.select(*columns)

    @cached_property
    def sample(self) -> DataFrame:
        """The materialized sample."""
        return materialize(_sample(self.rows))

    def top_counts(self, keys: Sequence[str]) -> dict[int | None, int]:
        """Return sample counts for the most frequent key hashes, with the total under None."""
        return _collect_top_key_counts(self.sample, keys)


class MultiKeySampler(KeySampler):
    """A sampler that takes all of its keys up front and counts them in a single job."""

    def __init__(self, df: DataFrame, keys: Sequence[Sequence[str]]):
        super().__init__(df, *dict.fromkeys(chain(*keys)))
        self._keys = [list(key) for key in keys]

    @cached_property
    def sample(self) -> DataFrame:
        """The sample, which is not materialized because it is read only once."""
        return _sample(self.rows)

    def top_counts(self, keys: Sequence[str]) -> dict[int | None, int]:
        """Return the sample counts for one of the configured keys."""
        key_index = self._keys.index(list(keys))
        return {key: count for index, key, count in self._counts if index == key_index}

    @cached_property
    def _counts(self) -> list[Row]:
        hashes = array(*(xxhash64(*key) for key in self._keys))
        hashes_df = self.sample.select(posexplode(hashes).alias("index", "key"))
        # All keys have the same total, so every hot value ranks above every non-hot value.
        max_rows = len(self._keys) * (shuffle_partitions(hashes_df.sparkSession) + 1)
        return (
            hashes_df.rollup("index", "key")
            .count()
            .orderBy(desc("count"))
            .take(max_rows)
        )


class LowerBoundSampler(MultiKeySampler):
    """A sampler for numeric keys that also finds each key's minimum in the same scan."""

    @cached_property
    def sample(self) -> DataFrame:
        """The materialized sample, plus one row with the column minimums of the unsampled rows."""
        sample_row_id = when(
            rand(0) < _get_sample_fraction(self.rows), monotonically_increasing_id()
        )
        min_exprs = (F.min(name).alias(name) for name in self.rows.columns)
        grouped = self.rows.withColumn("_group", sample_row_id).groupBy("_group")
        return materialize(grouped.agg(*min_exprs).drop("_group"))

    def lowest(self, column: str) -> int | None:
        """Return a column's exact minimum over all rows, or None if it has no non-null values."""
        df = self.rows if is_small_input(self.rows) else self.sample
        return df.agg(F.min(column)).first()[0]


class KeyDistribution(NamedTuple):
    """The hot key predicate, if any, and the required task count, if Spark's default is too low."""

    is_hot: Column | None = None
    tasks: int | None = None

    def deal(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition by key, if needed, so that partition size does not grow with the table.

        Spark sizes partitions by compressed bytes, which greatly underestimates the memory used by
        narrow rows. It does not coalesce partitions when their number is set explicitly.
        """
        return df if self.tasks is None else df.repartition(self.tasks, *keys)


def build_hot_key_predicate(
    source: DataFrame | KeySampler, keys: Sequence[str]
) -> Column | None:
    """Build a predicate matching the keys with more than one task's share of the rows, if any."""
    return estimate_key_distribution(source, keys).is_hot


def estimate_key_distribution(
    source: DataFrame | KeySampler, keys: Sequence[str]
) -> KeyDistribution:
    """Estimate the hot keys and the required task count from a single sample.

    There are fewer hot keys than shuffle partitions, and only their hashes are collected.
    """
    is_sampler = isinstance(source, KeySampler)
    df = source.rows if is_sampler else source.select(*keys)
    if is_small_input(df):
        return KeyDistribution()
    min_sample_count = min(_get_hot_key_threshold(df), _SAMPLED_ROWS_PER_HOT_KEY)
    key_hash = xxhash64(*keys)
    num_partitions = shuffle_partitions(df.sparkSession)

    counts = (
        source.top_counts(keys)
        if is_sampler
        else _collect_top_key_counts(_sample(df), keys)
    )
    # Hashes are never null, so the null key identifies the rollup's grand total.
    sample_size = counts.pop(None, 0)
    task_share = sample_size / num_partitions
    hot_hashes = [
        key
        for key, count in counts.items()
        if count >= min_sample_count and count > task_share
    ]
    return KeyDistribution(
        key_hash.isin(hot_hashes) if hot_hashes else None,
        _estimate_task_count(df, sample_size),
    )


def _collect_top_key_counts(
    sample_df: DataFrame, keys: Sequence[str]
) -> dict[int | None, int]:
    counts_df = sample_df.select(xxhash64(*keys).alias("key")).rollup("key").count()
    return dict(
        counts_df.orderBy(desc("count")).take(
            shuffle_partitions(sample_df.sparkSession) + 1
        )
    )


def _estimate_task_count(df: DataFrame, sample_size: int) -> int | None:
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))
    num_tasks = math.ceil(sample_size / _get_sample_fraction(df) / rows_per_task)
    # By default, Spark coalesces to about one task per core.
    default_num_tasks = min(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
    )
    return num_tasks if num_tasks > default_num_tasks else None


def _get_hot_key_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS)))


def _get_sample_fraction(df: DataFrame) -> float:
    return min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / _get_hot_key_threshold(df))


def _sample(df: DataFrame) -> DataFrame:
    return df.sample(_get_sample_fraction(df), seed=0)
