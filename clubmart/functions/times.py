"""UTC date and time arithmetic that is independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Format of the batch timestamp used in output directory names.
RUN_STAMP_FORMAT = "%Y%m%d_%H%M%S"


def utc(moment: datetime | str) -> datetime:
    """Convert a datetime or ISO 8601 string to UTC. Naive values are assumed to be UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def in_period(instant: Column, start: datetime | str, end: datetime | str) -> Column:
    """Check whether ``start <= instant < end``, so adjacent periods have no overlaps or gaps."""
    return (instant >= utc(start)) & (instant < utc(end))


def shift_timestamp(instant: Column | str, delta: timedelta) -> Column:
    """Shift a timestamp by an exact duration."""
    return timestamp_micros(unix_micros(instant) + delta // timedelta.resolution)


def period_index(instant: Column | str, period_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-length period, counted from the Unix epoch."""
    return floor(unix_seconds(instant) / period_seconds)


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(period_index(instant, SECONDS_PER_HOUR) * SECONDS_PER_HOUR)


def hour_end(instant: Column | str) -> Column:
    """Return the exclusive end of the timestamp's UTC hour, i.e. the start of the next hour."""
    return timestamp_seconds(
        (period_index(instant, SECONDS_PER_HOUR) + 1) * SECONDS_PER_HOUR
    )


def ceil_to_hour(instant: Column | str) -> Column:
    """Return the first UTC hour boundary at or after the timestamp."""
    return hour_end(shift_timestamp(instant, -timedelta.resolution))


def utc_date(instant: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(period_index(instant, SECONDS_PER_DAY).cast("int"))


def utc_month(instant: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(instant), "month")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, rounded down using exact integer arithmetic."""
    return unix_seconds(timestamp_micros(micros_between(start, end)))


def format_compact_date(date_col: Column) -> Column:
    """Format a date as YYYYMMDD."""
    return replace(date_col.cast("string"), lit("-"))


def run_stamp(instant: Column | str, zone: str = "UTC") -> Column:
    """Format a timestamp as YYYYMMDD_HHMMSS in the given time zone."""
    local_ts = from_utc_timestamp(instant, zone)
    second_of_day = pmod(unix_seconds(local_ts), lit(SECONDS_PER_DAY))
    hhmmss = (
        floor(second_of_day / 3600) * 10_000
        + floor(second_of_day / 60) % 60 * 100
        + second_of_day % 60
    )
    return concat(
        format_compact_date(utc_date(local_ts)),
        lit("_"),
        lpad(hhmmss.cast("string"), 6, "0"),
    )


def format_run_stamp(moment: datetime | str | None = None) -> str:
    """Format a datetime (default: now) in UTC, using the same format as ``run_stamp``."""
    return utc(moment or datetime.now(timezone.utc)).strftime(RUN_STAMP_FORMAT)


def parse_run_stamp(stamp: str) -> datetime:
    """Parse a run stamp into a UTC datetime."""
    return utc(datetime.strptime(stamp, RUN_STAMP_FORMAT))
