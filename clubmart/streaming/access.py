"""Alerts on bursts of denied requests, which indicate a faulty or compromised client."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    exists,
    explode,
    isnull,
    lag,
    lit,
    sequence,
)
from pyspark.sql.types import StructType

from clubmart.functions.times import period_index, shift_timestamp, utc_date
from clubmart.plans.access.policy import TEAM_POLICY, Policy
from clubmart.plans.access.requests import audit_access
from clubmart.scratch import materialize
from clubmart.sources import filesystem
from clubmart.sources.tables import list_partitions, read_partitions
from clubmart.streaming.incremental import IncrementalTable, each_row_once, run_stream

MAX_GAP = timedelta(minutes=10)
MIN_REQUESTS = 5

_BURST_SCHEMA = (
    "user_name string, first_at timestamp, last_at timestamp, denied_requests long"
)
_DAILY_BURSTS = IncrementalTable("_daily_bursts", _BURST_SCHEMA, partition="log_date")
# An alert is stored in every date partition its burst spans, and supersedes the alerts it contains.
_ALERTS = IncrementalTable(
    "alerts", f"{_BURST_SCHEMA}, log_date date", partition="log_date"
)


def _aggregate_bursts(intervals: DataFrame, *group_cols: Column | str) -> DataFrame:
    return intervals.groupBy(*group_cols).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("denied_requests").alias("denied_requests"),
    )


def _sessionize(
    intervals: DataFrame, group_cols: list[str], max_pause: timedelta
) -> DataFrame:
    """Merge non-overlapping request intervals that are at most ``max_pause`` apart."""
    window = Window.partitionBy(*group_cols).orderBy("first_at")
    is_new_burst = col("first_at") > shift_timestamp(
        lag("last_at").over(window), max_pause
    )
    numbered_df = intervals.withColumn("starts_anew", is_new_burst).withColumn(
        "burst_no", count_if("starts_anew").over(window)
    )
    return _aggregate_bursts(numbered_df, *group_cols, "burst_no").drop("burst_no")


def _read_overlapping_bursts(
    spark: SparkSession, job_dir: str, days: list[date], max_pause: timedelta
) -> DataFrame:
    """Read and merge the bursts that overlap ``days``, widening the date range only as needed."""
    folder = f"{job_dir}/{_DAILY_BURSTS.name}"
    margin_days = 1
    all_partitions = set(filesystem.list_matching_paths(spark, folder, "log_date=*"))
    burst_days = sequence(utc_date("first_at"), utc_date("last_at"))
    date_bounds = utc_date(shift_timestamp("first_at", -max_pause)), utc_date(
        shift_timestamp("last_at", max_pause)
    )
    while True:
        offsets = range(-margin_days, margin_days + 1)
        partitions = all_partitions & {
            f"log_date={day + timedelta(offset)}" for day in days for offset in offsets
        }
        daily_bursts = read_partitions(
            spark, folder, sorted(partitions), StructType.fromDDL(_BURST_SCHEMA)
        )
        merged_bursts = _sessionize(daily_bursts, ["user_name"], max_pause)
        bursts = materialize(
            merged_bursts.filter(exists(burst_days, lambda day: day.isin(days)))
        )
        required_days = bursts.select(explode(sequence(*date_bounds)).alias("log_date"))
        if (
            partitions == all_partitions
            or list_partitions(required_days, "log_date") & all_partitions <= partitions
        ):
            return bursts.withColumn("log_date", explode(burst_days))
        margin_days *= 2


def _drop_superseded_alerts(alerts: DataFrame) -> DataFrame:
    """Drop alerts contained in another alert's interval. Bursts only grow, so those are stale."""
    window = Window.partitionBy("log_date", "user_name").orderBy(
        "first_at", desc("last_at"), desc("denied_requests")
    )
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_outermost = isnull("covered") | (col("last_at") > col("covered"))
    return (
        alerts.withColumn("covered", max_previous_end)
        .filter(is_outermost)
        .drop("covered")
    )


def maintain_burst_alerts(
    access_log: DataFrame,
    role_changes: DataFrame,
    job_dir: str,
    policy: Policy = TEAM_POLICY,
    max_pause: timedelta = MAX_GAP,
    min_requests: int = MIN_REQUESTS,
    every: str | None = None,
) -> None:
    """Write an alert for each burst of at least ``min_requests`` denied requests by one user.

    Requests in the same time bucket of length ``max_pause`` always belong to one burst, so they are
    pre-aggregated per bucket before sorting. This bounds the rows per user and day regardless of
    request volume. Each micro-batch rewrites only the alert partitions that its bursts span.
    """
    is_alert = col("denied_requests") >= min_requests

    def build_daily_bursts(denied_df: DataFrame) -> DataFrame:
        logged_at = col("logged_at")
        group_cols = ["log_date", "user_name"]
        requests = denied_df.withColumns(
            {"first_at": logged_at, "last_at": logged_at, "denied_requests": lit(1)}
        )
        buckets = _aggregate_bursts(
            requests,
            *group_cols,
            period_index(logged_at, int(max_pause.total_seconds())),
        )
        # Keep a burst below the alert threshold only if it may continue across midnight.
        date_bounds = utc_date(shift_timestamp("first_at", -max_pause)), utc_date(
            shift_timestamp("last_at", max_pause)
        )
        return _sessionize(buckets, group_cols, max_pause).filter(
            is_alert | (date_bounds[0] != date_bounds[1])
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        denied_df = audit_access(batch, role_changes, policy).filter("NOT allowed")
        log_date = utc_date("logged_at").alias("log_date")
        requests = materialize(
            denied_df.select(log_date, "user_name", "log_id", "logged_at")
        )
        if days := [day for (day,) in requests.select("log_date").distinct().collect()]:
            _DAILY_BURSTS.upsert(
                job_dir, requests, batch_id, each_row_once, build_daily_bursts
            )
            alerts = _read_overlapping_bursts(
                batch.sparkSession, job_dir, days, max_pause
            ).filter(is_alert)
            _ALERTS.upsert(
                f"{job_dir}/_alerts",
                alerts,
                batch_id,
                _drop_superseded_alerts,
                report_dir=job_dir,
            )

    run_stream(access_log, process_batch, job_dir, every)


def read_burst_alerts(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the current alerts, one row per burst."""
    alerts = _ALERTS.read(spark, job_dir)
    return alerts.filter(col("log_date") == utc_date("first_at")).drop("log_date")
