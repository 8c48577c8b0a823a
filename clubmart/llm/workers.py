"""Executor memory management. By default, JVMs and Python workers retain their peak memory."""

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import java_method, lit
from pyspark.sql.types import StructType

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# The executor and its Python worker hold several copies of each batch during transfer.
BATCH_BYTES = 8 << 20

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's maximum Arrow batch size, unless it is already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def release_memory() -> None:
    """Release unused memory held by the Arrow and libc allocators to the operating system."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def trigger_executor_gc(spark: SparkSession) -> None:
    """Request garbage collection on the executors so that their JVMs release unused heap.

    Calling this between a JVM sort and a Python stage frees memory for the Python workers. It is
    best effort and does not affect results.
    """
    num_tasks = spark.sparkContext.defaultParallelism
    gc_call = java_method(lit("java.lang.System"), lit("gc"))
    gc_df = spark.range(num_tasks, numPartitions=num_tasks).select(gc_call)
    gc_df.write.save(format="noop", mode="append")


def map_batches(
    rows: DataFrame, function: BatchFunction, schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` on small batches, and release the task's memory when it ends."""

    def map_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        release_memory()

    limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(map_and_release, schema)
