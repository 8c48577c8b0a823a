"""Exactly-once streaming output on plain Parquet, with support for arbitrarily late data.

A watermark would drop late rows, and without one Spark's state store would retain every key on the
executors indefinitely. State is therefore stored in date-partitioned directories. Each micro-batch
reads and rewrites only the affected partitions, using the adaptive, skew-aware plans of a batch job.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clubmart.scratch import materialize, temporary_scratch
from clubmart.session import default_setting, run_concurrently, shuffle_partitions
from clubmart.sources import filesystem
from clubmart.sources.tables import (
    list_partitions,
    read_partitions,
    read_job_output,
    replace_partitions,
)

Transform = Callable[[DataFrame], DataFrame]


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Cap file listing parallelism so Spark does not launch one task per file in a micro-batch."""
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return default_setting(spark, config_key, shuffle_partitions(spark))


def run_stream(
    rows: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    job_dir: str,
    every: str | None = None,
) -> None:
    """Run ``handle_batch`` on each micro-batch of a stream, checkpointing to ``job_dir``."""

    def handle_batch_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with temporary_scratch(batch.sparkSession):
            handle_batch(batch, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = rows.writeStream.foreachBatch(handle_batch_with_cleanup).trigger(**trigger)
    with limit_listing_parallelism(rows.sparkSession):
        query = writer.option("checkpointLocation", f"{job_dir}/_checkpoint").start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def each_row_once(rows: DataFrame) -> DataFrame:
    """Deduplicate rows. Use as the merge function when identical rows are redeliveries."""
    return rows.distinct()


@dataclass(frozen=True)
class IncrementalTable:
    """A streaming output table in which each date in ``partition`` is computed independently."""

    name: str
    schema: str
    partition: str

    def upsert(
        self,
        job_dir: str,
        batch: DataFrame,
        batch_id: int,
        merge: Transform,
        report: Transform | None = None,
        report_dir: str | None = None,
    ) -> None:
        """Merge a micro-batch into the state and publish the affected date partitions.

        ``merge`` reduces rows to state and must accept its own previous output. ``report``
        transforms state into output rows; if omitted, the state is the output. The table is written
        to ``report_dir``, which defaults to ``job_dir``. Replaying a batch is idempotent.
        """
        table_dir = f"{report_dir or job_dir}/{self.name}"
        state_dir = f"{job_dir}/_state" if report else table_dir
        state = self._next_state(
            state_dir, f"{job_dir}/_next_state", batch, batch_id, merge
        )
        outputs = {state_dir: state, table_dir: report(state) if report else state}
        run_concurrently(
            batch.sparkSession,
            [
                partial(replace_partitions, df, path, self.partition)
                for path, df in outputs.items()
            ],
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the current contents of the table from a job or report directory."""
        return read_job_output(spark, f"{folder}/{self.name}", self.schema)

    def _next_state(
        self,
        state_dir: str,
        staging_dir: str,
        batch: DataFrame,
        batch_id: int,
        merge: Transform,
    ) -> DataFrame:
        """Stage and return the affected partitions' new state, reusing it if already staged.

        The existing state is replaced only after staging completes, so a replay sees either the
        unmodified previous state or the fully staged new state.
        """
        spark, state = batch.sparkSession, merge(batch)
        batch_dir = f"{staging_dir}/batch={batch_id}"
        if not all(
            filesystem.exists(spark, path)
            for path in (batch_dir, f"{staging_dir}/_SUCCESS")
        ):
            if existing_partitions := filesystem.list_matching_paths(
                spark, state_dir, f"{self.partition}=*"
            ):
                updates = materialize(state)
                affected_partitions = sorted(
                    list_partitions(updates, self.partition).intersection(
                        existing_partitions
                    )
                )
                previous_state = read_partitions(
                    spark, state_dir, affected_partitions, updates.schema
                )
                state = merge(previous_state.union(updates))
            (
                state.withColumn("batch", lit(batch_id))
                .write.partitionBy("batch")
                .option("partitionOverwriteMode", "static")
                .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
                .parquet(staging_dir, mode="overwrite")
            )
        return read_job_output(spark, batch_dir, state.schema)
