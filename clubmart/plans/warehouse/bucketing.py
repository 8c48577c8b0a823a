"""Bucketed copies of the two fact tables that can be joined without a shuffle.

Most item reports join every line to its purchase, which is the largest shuffle in the workload.
Bucketing before a batch of these reports incurs that shuffle only once.
"""

from functools import partial

from pyspark.sql import DataFrame

from clubmart.session import run_concurrently, shuffle_partitions
from clubmart.sources import filesystem
from clubmart.sources.warehouse import Snapshot

FACT_TABLES = ("purchases", "purchase_lines")


def write_bucketed_sales(
    snapshot: Snapshot, output_dir: str, prefix: str
) -> list[DataFrame]:
    """Save purchases and lines, bucketed by transaction_id, as new tables named ``<prefix><name>``.

    Files are written under ``output_dir``. Later sessions can use the tables if the Spark catalog
    is persistent.
    """
    spark, key = snapshot.spark, "transaction_id"
    num_buckets = shuffle_partitions(spark)

    def write_table(name: str) -> DataFrame:
        # Rebalancing produces one file per bucket, but skewed buckets are split across tasks.
        writer = (
            snapshot.read(name)
            .hint("rebalance", key)
            .write.bucketBy(num_buckets, key)
            .sortBy(key)
        )
        path = filesystem.qualify_path(spark, f"{output_dir}/{name}")
        writer.saveAsTable(f"{prefix}{name}", "parquet", path=path)
        return spark.table(f"{prefix}{name}")

    return run_concurrently(spark, [partial(write_table, name) for name in FACT_TABLES])
