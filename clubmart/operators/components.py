"""Connected components by iterative graph contraction.

In each iteration, every task merges its partition's edges into local components. A node that
appears in several partitions connects their components, and these connections form the next,
smaller graph. Edges are partitioned by one of their endpoints, chosen again in each iteration, so a
path shrinks by about a third each time. The result does not depend on the partitioning, so Spark
can split the edges of a high-degree node across many tasks. Iteration stops when the remaining edge
count fits in a single task.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    when,
    xxhash64,
)

from clubmart.operators.joins import lookup_join
from clubmart.scratch import materialize, scratch_table

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, component), where component is the smallest node ID reachable from the node.

    ``edges`` must have two non-null bigint columns.
    """
    edges = materialize(edges.toDF("a", "b"))
    contractions = []
    while edges.count() > edges_per_task:
        roots = materialize(_find_local_roots(edges, seed=len(contractions)))
        min_root = array_min("roots")
        contractions.append(roots.select("node", min_root.alias("component")))
        root_edges = roots.select(min_root.alias("a"), "roots").select(
            "a", explode("roots").alias("b")
        )
        edges = root_edges.filter(col("a") != col("b"))

    merged = edges.repartition(1).mapInArrow(
        _merge_local_components, "node long, root long"
    )
    labels = scratch_table(merged.toDF("node", "component"))
    for contraction in reversed(contractions):
        merged = lookup_join(
            contraction, labels.toDF("component", "final"), "component", "left"
        )
        labels = scratch_table(
            merged.select("node", coalesce("final", "component").alias("component"))
        )
    return labels


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Collect the roots of each node's local components, at most one per partition."""
    partition_by_a = xxhash64("a", lit(seed)) < xxhash64("b", lit(seed))
    return (
        edges.withColumn("home", when(partition_by_a, col("a")).otherwise(col("b")))
        .hint("rebalance", "home")
        .select("a", "b")
        .mapInArrow(_merge_local_components, "node long, root long")
        .groupBy("node")
        .agg(collect_set("root").alias("roots"))
    )


def _merge_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, indexes = np.unique(np.hstack(endpoints), return_inverse=True)
    edges = indexes.reshape(2, -1)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch({"node": nodes, "root": nodes[root]})
