"""Table size checks used to choose between query plans. They never affect results.

This is the only module that reads Spark's plan statistics, for which PySpark has no public API.
"""

from pyspark.sql import DataFrame

from clubmart.scratch import scratch_table


def input_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the files and other sources in the plan of ``rows``."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def is_small_input(rows: DataFrame) -> bool:
    """Return whether the total input size of ``rows`` is within the broadcast threshold."""
    return input_bytes(rows) <= _broadcast_threshold(rows)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= _broadcast_threshold(df)


def needs_shuffle(df: DataFrame, key: str) -> bool:
    """Return whether grouping by ``key`` requires a shuffle, which bucketing by that key avoids."""
    plan = df.groupBy(key).count()._jdf.queryExecution().executedPlan()
    return "Exchange hashpartitioning" in plan.toString()


def materialize_for_size_stats(df: DataFrame) -> DataFrame:
    """Materialize a derived table if needed, so that joins are planned using its actual size.

    Spark estimates a filter or an aggregate to be as large as its input. For a table that is
    usually small, accurate statistics avoid shuffling the other side of the join.
    """
    return df if fits_broadcast(df) else scratch_table(df.hint("rebalance"))


def _broadcast_threshold(rows: DataFrame) -> int:
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()
