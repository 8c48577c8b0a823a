"""Best-fit-decreasing packing of document pieces into training sequences.

A segment tree over the remaining capacities finds the best-fitting sequence in logarithmic time
(Ding et al., "Fewer Truncations Improve Language Modeling", 2024). Pieces of equal length are
interchangeable, so the plan is computed from the length histogram, placing many pieces per step.
Spark then ranks the pieces within each length and joins them to the plan. The result matches a
single sequential pass over the corpus and avoids the wasted capacity of per-partition packing.
"""

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
)

from clubmart.llm.columns import unique_column_name
from clubmart.llm.tokens import SEQUENCE_TOKENS
from clubmart.scratch import scratch_table
from clubmart.session import shuffle_partitions
from clubmart.sources.tables import literal_table


class Placement(NamedTuple):
    """An assignment of equal-length pieces in a half-open rank range to consecutive sequences.

    Each sequence receives ``per_sequence`` pieces, starting at token offset ``used``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    used: int


class CapacityTree:
    """A segment tree in which each node holds the largest open capacity in its subtree, or 0."""

    def __init__(self, max_capacity: int):
        self._leaves = 1 << max_capacity.bit_length()
        self._nodes = [0] * (2 * self._leaves)

    def mark(self, capacity: int, is_open: bool) -> None:
        """Record whether any sequence has exactly this remaining capacity."""
        node = self._leaves + capacity
        self._nodes[node] = capacity if is_open else 0
        while node := node // 2:
            self._nodes[node] = max(self._nodes[2 * node], self._nodes[2 * node + 1])

    def tightest(self, length: int) -> int | None:
        """Return the smallest open capacity that fits ``length`` tokens, or None."""
        if self._nodes[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._nodes[2 * node] >= length else 2 * node + 1
        return node - self._leaves


def best_fit_decreasing(
    histogram: Mapping[int, int], max_tokens: int
) -> list[Placement]:
    """Build a best-fit packing plan from a histogram of piece lengths, longest first.

    Each length adds at most three runs of identically filled sequences, and a run holds fewer than
    sqrt(2 * max_tokens) distinct lengths, so the plan size is bounded by ``max_tokens`` alone.
    """
    tree = CapacityTree(max_tokens)
    placements = []
    n_sequences = 0
    runs_by_capacity: dict[int, list[range]] = defaultdict(list)

    def add_open_run(sequences: range, capacity: int) -> None:
        if sequences and capacity:
            runs_by_capacity[capacity].append(sequences)
            tree.mark(capacity, True)

    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            capacity = tree.tightest(length) or max_tokens
            # The chosen sequence remains the best fit for this length until no more pieces fit.
            per_sequence = min(capacity // length, count - rank)
            n_needed = (count - rank) // per_sequence
            if capacity == max_tokens:
                run = range(n_sequences, n_sequences + n_needed)
                n_sequences = n_sequences + n_needed
            else:
                run = runs_by_capacity[capacity].pop()
                tree.mark(capacity, bool(runs_by_capacity[capacity]))
            add_open_run(run[n_needed:], capacity)
            add_open_run(run[:n_needed], capacity - per_sequence * length)
            end_rank = rank + per_sequence * len(run[:n_needed])
            placements.append(
                Placement(
                    length,
                    rank,
                    end_rank,
                    run.start,
                    per_sequence,
                    max_tokens - capacity,
                )
            )
            rank = end_rank
    return placements


def pack_pieces(pieces: DataFrame, max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length``, as returned by ``tokens.token_pieces``.
    Other columns are preserved, but existing ``sequence_id`` and ``offset`` columns are replaced.
    Pieces of equal length are ordered deterministically from their ids. Duplicate rows are all
    packed, and empty input yields no sequences. Raises ``ValueError`` if any length is null or
    outside 1 to ``max_tokens``.
    """
    spark = pieces.sparkSession
    length = col("length")
    pieces = scratch_table(pieces)
    valid_length = when(length.between(1, max_tokens), length)
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have 1 to {max_tokens} tokens"
        )
    schema = ", ".join(f"{name} long" for name in Placement._fields)
    plan = literal_table(spark, best_fit_decreasing(histogram, max_tokens), schema)

    rank_name = unique_column_name(pieces, "rank")
    placement_name = unique_column_name(pieces, "step")
    rank = col(rank_name)
    placement = col(placement_name)
    join_condition = (
        (placement.length == length)
        & (placement.first_rank <= rank)
        & (rank < placement.end_rank)
    )
    relative_rank = rank - placement.first_rank
    position_columns = {
        "sequence_id": placement.first_sequence
        + call_function("div", relative_rank, placement.per_sequence),
        "offset": placement.used + relative_rank % placement.per_sequence * length,
    }
    return (
        _rank_within_length(pieces, rank_name, histogram)
        .join(broadcast(plan.select(struct("*").alias(placement_name))), join_condition)
        .withColumns(position_columns)
        .drop(rank_name, placement_name)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per sequence, without padding.

    ``pieces`` lists ``offset``, ``length``, ``doc_id`` and ``piece`` in order, for attention masks.
    """
    piece_struct = struct("offset", "length", "doc_id", "piece", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        array_sort(collect_list(piece_struct)).alias("parts"),
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def _rank_within_length(
    pieces: DataFrame, name: str, histogram: Mapping[int, int]
) -> DataFrame:
    """Assign a zero-based rank to the pieces of each length, in one shuffle.

    To avoid skew, frequent lengths are salted into buckets of at most a quarter of a task's share.
    That gives at most one bucket per length plus four per task, and only their sizes are collected.
    """
    spark = pieces.sparkSession
    length = col("length").cast("int")
    bucket_size = sum(histogram.values()) // (4 * shuffle_partitions(spark)) + 1
    max_length = max(histogram, default=0)
    buckets_per_length = [
        histogram.get(size, 0) // bucket_size + 1 for size in range(max_length + 1)
    ]
    n_buckets = expr(f"array({', '.join(map(str, buckets_per_length))})")[length]
    salt = pmod(xxhash64("doc_id", "piece"), n_buckets)

    rank_offsets, next_rank = [], defaultdict(int)
    for size, salt_value, count in sorted(
        pieces.groupBy(length, salt).count().collect()
    ):
        rank_offsets.append((size, salt_value, next_rank[size]))
        next_rank[size] += count
    rank_offsets = literal_table(
        spark, rank_offsets, "length int, lane long, first_rank long"
    )
    bucket = col(name)
    bucket_window = Window.partitionBy(bucket.length, bucket.lane).orderBy(
        "doc_id", "piece"
    )
    return pieces.join(
        broadcast(rank_offsets.select(struct("*").alias(name))),
        (bucket.length == length) & (bucket.lane == salt),
    ).withColumn(name, bucket.first_rank + row_number().over(bucket_window) - 1)
