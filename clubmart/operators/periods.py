"""Operations on time series that are already aggregated to one row per day or hour.

Their size depends on the date range rather than the data volume, so an unpartitioned window is safe.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    lead,
    least,
    lit,
    sequence,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import DateType

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_MICROSECOND = timedelta(microseconds=1)
_PERIODS_PER_CHUNK = 1000


def fill_gaps(
    df: DataFrame, period_col: str, step: timedelta, hold: bool = False
) -> DataFrame:
    """Add a row for each missing period between the first and the last.

    ``period_col`` is a date or timestamp column. New rows have null values, or are forward-filled
    if ``hold`` is set. Gaps are expanded in chunks, as one bad date can make them arbitrarily long.
    """
    if isinstance(df.schema[period_col].dataType, DateType):
        start = unix_date(period_col)
        to_period = date_from_unix_date
        stride = step // DAY
    else:
        start = unix_micros(period_col)
        to_period = timestamp_micros
        stride = step // _MICROSECOND
    chunk_span = _PERIODS_PER_CHUNK * stride
    gap_end = coalesce(lead(start).over(Window.orderBy(period_col)) - 1, start)
    chunk_end = least("_gap_end", col("_stretch") + chunk_span - 1)
    has_values = lit(hold) | (col("_period") == start)
    measures = [name for name in df.columns if name != period_col]
    return (
        df.withColumn("_gap_end", gap_end)
        .withColumn("_stretch", explode(sequence(start, "_gap_end", lit(chunk_span))))
        .withColumn("_period", explode(sequence("_stretch", chunk_end, lit(stride))))
        .select(
            to_period("_period").alias(period_col),
            *(when(has_values, col(name)).alias(name) for name in measures),
        )
    )


def running_sum(
    amount: Column | str, period_col: str, last: int | None = None
) -> Column:
    """Return the cumulative sum through this period, or a rolling sum over ``last`` periods."""
    start = Window.unboundedPreceding if last is None else 1 - last
    return F.sum(amount).over(
        Window.orderBy(period_col).rowsBetween(start, Window.currentRow)
    )
