"""Partitioning helpers that keep task and file counts reasonable for reads and writes."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from clubmart.operators.sizes import input_bytes, is_small_input
from clubmart.session import default_setting, shuffle_partitions

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_INPUT_BYTES_PER_PARTITION = 16 * 1024 * 1024
_FULL_TASK_BYTES = 128 * 1024 * 1024
_COALESCED_TASKS = 16
_SMALL_WRITE_TASKS = 32


def coalesce_small_files(df: DataFrame, rebalance: bool = False) -> DataFrame:
    """Coalesce a scan of small files, since Spark packs only a few dozen into each partition.

    The first partitions get the largest files, so set ``rebalance`` if downstream processing is
    expensive per byte.
    """
    num_partitions = df.rdd.getNumPartitions()
    if input_bytes(df) * _COALESCED_TASKS >= _FULL_TASK_BYTES * num_partitions:
        return df
    if rebalance:
        return df.hint("rebalance")
    return df.coalesce(
        max(_get_default_parallelism(df), num_partitions // _COALESCED_TASKS)
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores to parallelize expensive per-row work."""
    num_cores = _get_default_parallelism(df)
    return (
        df.repartition(num_cores)
        if input_bytes(df) < _FULL_TASK_BYTES * num_cores
        else df
    )


def repartition_for_write(
    df: DataFrame, partition_columns: Sequence[str], shuffle_large: bool = True
) -> DataFrame:
    """Repartition for a partitioned write: one file for a small partition, many for a large one.

    Disable ``shuffle_large`` if the rows are wide or already roughly in partition order.
    """
    if is_small_input(df):
        # Opening the files takes longer than writing the rows, so spread them over several tasks.
        return df.repartition(
            min(_get_default_parallelism(df), _SMALL_WRITE_TASKS), *partition_columns
        )
    return df.hint("rebalance", *partition_columns) if shuffle_large else df


def limit_shuffle_partitions(*dfs: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that caps initial shuffle partitions based on the largest input.

    Spark coalesces small partitions only after every task has opened a file for each of them. In a
    job with many small shuffles, that overhead exceeds the cost of moving the rows.
    """
    spark = dfs[0].sparkSession
    num_partitions = max(
        _get_default_parallelism(dfs[0]),
        max(map(input_bytes, dfs)) // _INPUT_BYTES_PER_PARTITION,
    )
    return default_setting(
        spark, _INITIAL_PARTITIONS, min(num_partitions, shuffle_partitions(spark))
    )


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism
