"""Top-k selection that never sorts a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, dense_rank, desc, spark_partition_id

from clubmart.scratch import materialize


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark limits every input partition to ``k`` rows per group before the shuffle, as long as ``k``
    is within ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def top_with_ties(df: DataFrame, value_col: str, k: int, rank_col: str) -> DataFrame:
    """Return every row with one of the top ``k`` distinct values, along with its dense rank.

    The input is computed once, and each partition is filtered to its local top ``k`` values. Only
    the final ``k`` values are ranked and broadcast, so any number of rows may tie.
    """
    local_rank = dense_rank().over(Window.partitionBy("_task").orderBy(desc(value_col)))
    locally_ranked = df.withColumn("_task", spark_partition_id()).withColumn(
        rank_col, local_rank
    )
    candidates = materialize(
        locally_ranked.filter(col(rank_col) <= k).select(*df.columns)
    )
    top_values = (
        candidates.select(value_col).distinct().orderBy(desc(value_col)).limit(k)
    )
    ranked = top_values.withColumn(
        rank_col, F.row_number().over(Window.orderBy(desc(value_col)))
    )
    return candidates.join(broadcast(ranked), value_col).select(*df.columns, rank_col)
