"""Monitoring for the image processing workers, their queue and the message broker."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    when,
)

from clubmart.functions.amounts import or_zero
from clubmart.functions.times import (
    hour_end,
    ceil_to_hour,
    seconds_between,
    utc_date,
    utc_hour,
)
from clubmart.operators.ordered import OrderedRows
from clubmart.operators.periods import HOUR, fill_gaps, running_sum

MAX_ATTEMPTS = 3
ATTEMPT_ORDER = ["started_at", "attempt_id"]


def _deduplicate_and_flag_attempts(
    attempts_df: DataFrame, max_attempts: int, *extra_cols: str
) -> DataFrame:
    """Deduplicate attempts and flag those that ``failed`` or dead-letter the upload (``parks``)."""
    is_failed = (~col("outcome").eqNullSafe("ok")).alias("failed")
    deduped_df = attempts_df.select(
        "upload_id", *ATTEMPT_ORDER, is_failed, *extra_cols
    ).distinct()
    exhausts_retries = (col("attempt_no") == max_attempts) & (
        col("failure_no") == max_attempts
    )
    return (
        OrderedRows.of(deduped_df, ATTEMPT_ORDER, by=["upload_id"], probe=attempts_df)
        .with_running_sums(
            {"attempt_no": lit(1), "failure_no": col("failed").cast("int")}
        )
        .result()
        .withColumn("parks", exhausts_retries)
    )


def classify_upload_states(
    attempts_df: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Classify each attempted upload as 'processed', 'recovered', 'dead_letter' or 'retrying'."""
    has_succeeded = ~bool_and("failed")
    was_dead_lettered = bool_or("parks")
    state = (
        when(has_succeeded & was_dead_lettered, "recovered")
        .when(has_succeeded, "processed")
        .when(was_dead_lettered, "dead_letter")
        .otherwise("retrying")
    )
    last_error = max_by("error_text", when(col("failed"), col("attempt_no")))
    return (
        _deduplicate_and_flag_attempts(attempts_df, max_attempts, "error_text")
        .groupBy("upload_id")
        .agg(
            state.alias("state"),
            count("*").alias("attempts"),
            count_if("failed").alias("failures"),
            last_error.alias("last_error"),
        )
    )


def dead_letter_split(
    attempts_df: DataFrame, output_dir: str, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Write upload states to a new directory in one pass, then read them back.

    Processed and recovered uploads go to the ``store=done`` partition, and the others to
    ``store=dead_letter`` and ``store=retrying``.
    """
    states_df = classify_upload_states(attempts_df, max_attempts)
    store = when(col("state").isin("processed", "recovered"), "done").otherwise(
        col("state")
    )
    routed_df = states_df.withColumn("store", store)
    routed_df.write.partitionBy("store").parquet(output_dir)
    return (
        attempts_df.sparkSession.read.schema(routed_df.schema)
        .parquet(output_dir)
        .drop("store")
    )


def image_processing_health(
    attempts_df: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Compute hourly attempt counts, error rates and counts of newly dead-lettered uploads."""
    return (
        _deduplicate_and_flag_attempts(attempts_df, max_attempts)
        .groupBy(utc_hour("started_at").alias("hour_start"))
        .agg(
            count("*").alias("attempts"),
            count_if("failed").alias("failures"),
            (count_if("failed") / count("*")).alias("error_rate"),
            count_if("parks").alias("dead_letter_arrivals"),
        )
    )


def image_queue_backlog(uploads_df: DataFrame, attempts_df: DataFrame) -> DataFrame:
    """Compute hourly snapshots of queue depth and the age of the oldest queued image.

    Each upload is reduced to its enqueue and dequeue times, rounded up to the hour. The cost per
    image is therefore independent of its wait time, and later steps operate on one row per hour.
    """
    first_attempts_df = attempts_df.groupBy("upload_id").agg(
        F.min("started_at").alias("taken_at")
    )
    dequeued_at = when(isnotnull("taken_at"), greatest("taken_at", "received_at"))
    intervals_df = (
        uploads_df.select("upload_id", "received_at")
        .distinct()
        .join(first_attempts_df, "upload_id", "left")
        .groupBy(
            ceil_to_hour("received_at").alias("enters"),
            ceil_to_hour(dequeued_at).alias("leaves"),
        )
        .agg(
            count("*").alias("images"),
            F.min("received_at").alias("earliest"),
            F.max("received_at").alias("latest"),
        )
    )
    return _backlog_per_hour(intervals_df)


def _backlog_per_hour(intervals_df: DataFrame) -> DataFrame:
    checked_at = col("checked_at")
    is_enqueue_hour = checked_at == col("enters")
    is_dequeue_hour = checked_at == col("leaves")
    boundary_hours = array_distinct(array("enters", "leaves", hour_end("latest")))
    hourly_df = (
        intervals_df.withColumn("checked_at", explode(boundary_hours))
        .dropna(subset="checked_at")
        .groupBy("checked_at")
        .agg(
            F.sum(when(is_enqueue_hour, col("images"))).alias("entered"),
            F.sum(when(is_dequeue_hour, col("images"))).alias("left"),
            F.min(when(is_dequeue_hour, col("earliest"))).alias("oldest_leaving"),
            F.min(when(isnull("leaves"), col("earliest"))).alias("oldest_stuck"),
            F.min("earliest").alias("earliest"),
            F.max("latest").alias("latest"),
        )
    )
    # In a non-empty queue, the oldest image is the earliest of those dequeued later or never.
    desc_window = Window.orderBy(checked_at.desc())
    future_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    oldest_ts = least(
        F.min("oldest_leaving").over(future_window),
        F.min("oldest_stuck").over(full_window),
    )
    queue_depth = running_sum(or_zero("entered") - or_zero("left"), "checked_at")
    start = hour_end(F.min("earliest").over(full_window))
    end = hour_end(F.max("latest").over(full_window))
    snapshots_df = hourly_df.withColumns(
        {"waiting": queue_depth, "oldest": oldest_ts, "first": start, "last": end}
    )
    oldest_age = when(col("waiting") > 0, seconds_between("oldest", checked_at))
    return (
        fill_gaps(
            snapshots_df.filter(checked_at <= col("last")),
            "checked_at",
            HOUR,
            hold=True,
        )
        .filter(checked_at >= col("first"))
        .select(checked_at, "waiting", oldest_age.alias("oldest_age_seconds"))
    )


def broker_consumer_lag(uploads_df: DataFrame) -> DataFrame:
    """Compute consumer lag in seconds and count skipped offsets per topic partition and day."""
    partition_cols = ["topic", "partition_no"]
    messages_df = uploads_df.select(
        "upload_id",
        "broker.*",
        utc_date("received_at").alias("received_date"),
        seconds_between("uploaded_at", "received_at").alias("lag"),
    ).dropna()
    offset = col("offset_no")
    # Messages with a duplicate offset each count the gap computed for the first at that offset.
    offset_gap = when(offset > col("previous"), offset - col("previous") - 1)
    return (
        OrderedRows.of(
            messages_df.distinct(),
            ["offset_no", "upload_id"],
            partition_cols,
            probe=messages_df,
        )
        .with_last_before({"previous": offset})
        .with_last_before({"last_gap": offset_gap})
        .result()
        .groupBy(*partition_cols, "received_date")
        .agg(
            count("*").alias("messages"),
            F.max("lag").alias("max_lag_seconds"),
            avg("lag").alias("mean_lag_seconds"),
            F.max(offset).alias("last_offset"),
            F.sum(coalesce(offset_gap, "last_gap", lit(0))).alias("skipped_offsets"),
        )
    )
