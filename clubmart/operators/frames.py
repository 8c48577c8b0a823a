"""General-purpose DataFrame helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from clubmart.functions.amounts import or_zero


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def fill_zeros(df: DataFrame, *columns: str) -> DataFrame:
    """Replace nulls with zero in the given count and decimal columns."""
    return df.withColumns({name: or_zero(name) for name in columns})
