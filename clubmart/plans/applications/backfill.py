"""Scheduled writes and backfills of validated applications, partitioned by hour and outcome."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from clubmart.functions.times import (
    SECONDS_PER_HOUR,
    in_period,
    parse_run_stamp,
    run_stamp,
    seconds_between,
    utc,
)
from clubmart.plans.applications.cleaning import (
    DEFAULT_RULES,
    SUCCESSFUL_FIELDS,
    ApplicationRules,
    clean_applications,
)
from clubmart.scratch import materialize
from clubmart.sources import filesystem
from clubmart.sources.tables import list_partitions, read_job_output, replace_partitions

STORE_SCHEMA = """
    application_id long, membership_id string, first_name string, last_name string, email string,
    date_of_birth string, mobile_no string, above_18 boolean, run_stamp string, outcome string
"""


def read_hourly_outputs(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read all hourly output partitions."""
    return read_job_output(spark, store_dir, STORE_SCHEMA)


def write_scheduled_outputs(
    applications_df: DataFrame, store_dir: str, rules: ApplicationRules = DEFAULT_RULES
) -> None:
    """Write each hour as its scheduled run would, excluding rows that arrive after the hour ends."""
    on_time_df = applications_df.filter(
        seconds_between("drop_hour", "landed_at") < SECONDS_PER_HOUR
    )
    replace_partitions(
        _build_outputs(on_time_df, rules), store_dir, "run_stamp", "outcome"
    )


def backfill_hours(
    applications_df: DataFrame,
    store_dir: str,
    start: datetime | str,
    end: datetime | str,
    rules: ApplicationRules = DEFAULT_RULES,
) -> None:
    """Reprocess the hours in ``[start, end)``, including late-arriving applications.

    Overwrites both outcome partitions of each hour in the range and leaves other hours untouched.
    The output depends only on the input, so an interrupted backfill can be fixed by rerunning it.
    """
    spark = applications_df.sparkSession
    in_range_df = applications_df.filter(in_period(col("drop_hour"), start, end))
    output_df = materialize(_build_outputs(in_range_df, rules))
    replace_partitions(output_df, store_dir, "run_stamp", "outcome")

    # Clear stale partitions: an outcome that no longer has any rows was not overwritten above.
    written_partitions = list_partitions(output_df, "run_stamp", "outcome")
    empty_df = output_df.drop("run_stamp", "outcome").limit(0)
    for partition in _list_partition_folders(spark, store_dir, utc(start), utc(end)):
        if partition not in written_partitions:
            empty_df.write.parquet(f"{store_dir}/{partition}", mode="overwrite")


def _build_outputs(applications_df: DataFrame, rules: ApplicationRules) -> DataFrame:
    return clean_applications(applications_df, rules).select(
        "application_id",
        *SUCCESSFUL_FIELDS,
        run_stamp("drop_hour").alias("run_stamp"),
        when(col("success"), "successful").otherwise("unsuccessful").alias("outcome"),
    )


def _list_partition_folders(
    spark: SparkSession, store_dir: str, start: datetime, end: datetime
) -> list[str]:
    hour_dirs = filesystem.list_matching_paths(spark, store_dir, "run_stamp=*")
    return [
        partition
        for hour_dir in hour_dirs
        if start <= parse_run_stamp(hour_dir.removeprefix("run_stamp=")) < end
        for partition in filesystem.list_matching_paths(
            spark, store_dir, f"{hour_dir}/outcome=*"
        )
    ]
