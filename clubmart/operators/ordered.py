"""Running sums, previous values and gapless surrogate keys over groups of any size.

Non-skewed groups use a regular window, which processes a whole group in one task. Hot groups are
instead range-partitioned into contiguous slices. Each slice is windowed independently, then merged
with a carry-over aggregate of the preceding slices. At most one group continues into any slice, so
there are always fewer carry-over rows than shuffle partitions, regardless of data volume.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    last,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from clubmart.functions.amounts import or_zero
from clubmart.operators.frames import union_all
from clubmart.operators.skew import KeySampler, estimate_key_distribution
from clubmart.scratch import materialize, scratch_table

_SLICE = "_slice"


def _sum_preceding(amount: Column | str, window: WindowSpec) -> Column:
    return F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _running_sum(amount: Column, window: WindowSpec) -> Column:
    return or_zero(F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, 0)))


def _last_preceding(value: Column | str, window: WindowSpec) -> Column:
    return last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows in ascending ``order`` within each ``by`` group, with hot groups split into slices."""

    order: Sequence[str]
    by: Sequence[str]
    ordinary: DataFrame | None
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order: Sequence[str],
        by: Sequence[str] = (),
        probe: DataFrame | KeySampler | None = None,
    ) -> OrderedRows:
        """Range-partition the hot groups, detected from ``probe`` or, by default, from ``df``.

        Without ``by``, all rows are treated as a single hot group.
        """
        non_hot_df = None
        if by:
            distribution = estimate_key_distribution(df if probe is None else probe, by)
            if distribution.is_hot is None:
                return cls(order, by, df, None)
        # Avoid recomputing the input for range sampling and for the hot and non-hot branches.
        df = scratch_table(df)
        if by:
            non_hot_df = distribution.deal(df.filter(~distribution.is_hot), by)
            df = df.filter(distribution.is_hot)
        # Break ties by input partition ID, so that rows with equal sort keys can still be split.
        partition_id = spark_partition_id()
        partitioned = df.withColumn(_SLICE, partition_id).repartitionByRange(
            *by, *order, _SLICE
        )
        # Materialize the slices, because Spark picks new range boundaries on every evaluation.
        return cls(
            order,
            by,
            non_hot_df,
            materialize(partitioned.withColumn(_SLICE, partition_id)),
        )

    def with_running_sums(self, amounts: Mapping[str, Column]) -> OrderedRows:
        """Add a column per amount with its running sum in the group, including the current row."""
        return self._with(
            amounts,
            in_window=_running_sum,
            per_slice=F.sum,
            across_slices=_sum_preceding,
            merge=lambda local_sum, carryover: local_sum + or_zero(carryover),
        )

    def with_last_before(self, values: Mapping[str, Column]) -> OrderedRows:
        """Add a column per entry with its last non-null value in the group's preceding rows."""
        sort_key = struct(*self.order)
        return self._with(
            values,
            in_window=_last_preceding,
            per_slice=lambda value: max_by(value, when(value.isNotNull(), sort_key)),
            across_slices=_last_preceding,
            merge=coalesce,
        )

    def result(self) -> DataFrame:
        """Return the rows with the columns added so far."""
        dfs = [df for df in (self.ordinary, self.sliced) if df is not None]
        return union_all(dfs).drop(_SLICE)

    def _with(
        self,
        inputs: Mapping[str, Column],
        in_window: Callable[[Column, WindowSpec], Column],
        per_slice: Callable[[Column], Column],
        across_slices: Callable[[str, WindowSpec], Column],
        merge: Callable[[Column, Column], Column],
    ) -> OrderedRows:
        def build_window_columns(*partition_cols: str) -> dict[str, Column]:
            window = Window.partitionBy(*partition_cols).orderBy(*self.order)
            return {name: in_window(value, window) for name, value in inputs.items()}

        non_hot_df, hot_df = self.ordinary, self.sliced
        if non_hot_df is not None:
            non_hot_df = non_hot_df.withColumns(build_window_columns(*self.by))
        if hot_df is not None:
            aggregates = {name: per_slice(value) for name, value in inputs.items()}
            local_cols = build_window_columns(_SLICE, *self.by)
            carryover = col("_carried")
            hot_df = (
                self._with_carried(aggregates, across_slices)
                .withColumns(
                    {name: merge(local_cols[name], carryover[name]) for name in inputs}
                )
                .drop("_carried")
            )
        return replace(self, ordinary=non_hot_df, sliced=hot_df)

    def _with_carried(
        self,
        aggregates: Mapping[str, Column],
        across_slices: Callable[[str, WindowSpec], Column],
    ) -> DataFrame:
        """Add a ``_carried`` struct with each aggregate over the group's preceding slices."""
        slice_key = struct(_SLICE, *self.by)
        slice_window = Window.partitionBy(*self.by).orderBy(_SLICE)
        carryover_cols = [
            across_slices(name, slice_window).alias(name) for name in aggregates
        ]
        carryover_df = (
            self.sliced.groupBy(_SLICE, *self.by)
            .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
            .select(
                slice_key.alias("_place"),
                struct(*carryover_cols).alias("_carried"),
                row_number().over(slice_window).alias("_slice_no"),
            )
            .filter("_slice_no > 1")
            .drop("_slice_no")
        )
        joined = self.sliced.join(
            broadcast(carryover_df), slice_key == col("_place"), "left"
        )
        return joined.drop("_place")


def get_max_key(column: str, *tables: DataFrame) -> int:
    """Return the maximum value of a key column across the tables, or 0 if all are empty."""
    keys = union_all(table.select(column) for table in tables)
    return keys.agg(F.max(column)).first()[0] or 0


def assign_surrogate_keys(
    df: DataFrame, name: str, order: Sequence[Column | str], after: int = 0
) -> DataFrame:
    """Assign consecutive surrogate keys in ``order``, starting at ``after + 1``.

    The rows are shuffled once and checkpointed with their position in the partition, so keys are
    stable across repeated reads. Only per-partition statistics are collected to the driver.
    """
    indexed = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {_SLICE: spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy(_SLICE).agg(count("*"), F.min("_place")).collect()
    offsets = [0] * (max(partition_stats, default=[0])[0] + 1)
    next_key = after + 1
    for partition_id, row_count, min_row_id in sorted(partition_stats):
        offsets[partition_id] = next_key - min_row_id
        next_key += row_count
    key_expr = (
        f"_place + array({', '.join(f'{offset}L' for offset in offsets)})[{_SLICE}]"
    )
    return indexed.withColumn(name, expr(key_expr)).drop(_SLICE, "_place")
