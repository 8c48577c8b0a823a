"""Near-duplicate detection with MinHash LSH, Bayesian pruning and exact verification.

Candidate pairs are never materialized. Documents with identical shingle sets are reduced to one
representative. Documents that share a band, directly or transitively, form a cluster. A task
verifies a cluster's candidates (see ``minhash``) and returns only the edges needed to connect it.
A cluster too large for one task goes through three more steps, none of which loses a match:

1. Prefix filtering on the rarest shingles separates documents that share only boilerplate.
2. Clusters that are still oversized are hash-partitioned into blocks twice, with different seeds.
   These two linear passes connect a group of true near duplicates of any size.
3. Documents outside the largest component are compared with all others, block by block. Only this
   remainder, made up of texts just below the threshold, needs superlinear work.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from clubmart.llm import minhash
from clubmart.llm.batches import sizes_to_offsets, make_text_udf
from clubmart.llm.columns import encode_utf8, with_struct_fields
from clubmart.llm.minhash import SimilarityConfig
from clubmart.operators.components import connected_components
from clubmart.operators.joins import lookup_join
from clubmart.scratch import scratch_table, staging_area

DEFAULT_SIMILARITY = SimilarityConfig()
# Target block size. A task verifies one or two blocks at a time.
BLOCK_BYTES = 2 << 20
# Per-document overhead on top of the text size. This bounds the number of documents in a block.
_SIGNATURE_BYTES = 2048

Stage = Callable[[DataFrame], DataFrame]


def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest integer id in the connected component, and the document with
    that id is kept. Null texts and texts without words match nothing. Rows with a null id also
    match nothing; they are kept and have a null component. Rows that share an id count as one
    document with the edges of all its texts, and each row is returned. Other columns are ignored.
    """
    texts = documents.select(
        col("doc_id").cast("long"), encode_utf8("text").alias("text")
    )
    with staging_area(documents.sparkSession) as stage:
        sketches = stage(with_struct_fields(texts, _sketch(similarity)).drop("text"))
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        exact_edges = _build_star_edges(
            valid_sketches.select("doc_id", col("digest").alias("bucket")), stage
        )
        representatives = valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), any_value("bands").alias("bands")
        )
        bands = stage(representatives.drop("digest")).select(
            "doc_id", explode("bands").alias("bucket")
        )
        clustered = _assign_clusters(texts, bands, stage)
        near_edges = _find_duplicate_edges(clustered, similarity, block_bytes, stage)
        labelled = _with_components(
            sketches.select("doc_id", "n_shingles"), exact_edges.union(near_edges)
        )
        is_kept = col("doc_id").eqNullSafe(col("component_id"))
        return scratch_table(labelled.withColumn("kept", is_kept))


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep one unmodified document per group, and deduplicate rows on id and text.

    Only rows that share an id (including null) can be exact duplicates, so only those are grouped
    by text. All other rows are filtered by id alone.
    """

    def join_on_id(ids: DataFrame, how: str) -> DataFrame:
        return documents.join(ids, documents["doc_id"].eqNullSafe(ids["doc_id"]), how)

    groups = near_duplicate_groups(documents, similarity, block_bytes)
    rows_per_id = groups.groupBy("doc_id", "kept").count()
    dropped_or_duplicate_ids = scratch_table(
        rows_per_id.filter("NOT kept OR count > 1")
    )
    unique_docs = join_on_id(dropped_or_duplicate_ids, "left_anti")
    duplicate_ids = dropped_or_duplicate_ids.filter("kept")
    if duplicate_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_on_id(duplicate_ids, "left_semi").dropDuplicates(["doc_id", "text"])
    )


def _sketch(similarity: SimilarityConfig) -> Column:
    def compute_sketches(texts: pa.Array) -> dict:
        sets = minhash.shingle_sets(texts, similarity.shingle_words)
        bands = minhash.band_keys(
            minhash.compute_signatures(sets, similarity), similarity
        )
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "bands": pa.FixedSizeListArray.from_arrays(bands.ravel(), bands.shape[1]),
        }

    return make_text_udf(
        "n_shingles long, digest binary, bands array<long>", compute_sketches
    )("text")


def _build_star_edges(doc_buckets: DataFrame, stage: Stage) -> DataFrame:
    """Build edges from the smallest ``doc_id`` in each ``bucket`` to its other documents."""
    id_bounds = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")
    )
    hubs = stage(id_bounds.filter("hub < last").drop("last"))
    return (
        lookup_join(doc_buckets, hubs, "bucket")
        .filter("hub < doc_id")
        .select("hub", "doc_id")
        .distinct()
    )


def _assign_clusters(
    texts: DataFrame, doc_buckets: DataFrame, stage: Stage
) -> DataFrame:
    """Assign a ``cluster`` to texts that share a bucket with another, and drop the rest."""
    clusters = connected_components(_build_star_edges(doc_buckets, stage)).toDF(
        "doc_id", "cluster"
    )
    return stage(texts.select("doc_id", "text").join(clusters, "doc_id").distinct())


def _with_components(df: DataFrame, edges: DataFrame) -> DataFrame:
    components = connected_components(edges).toDF("doc_id", "component_id")
    component_id = coalesce("component_id", "doc_id")
    return df.join(components, "doc_id", "left").withColumn(
        "component_id", component_id
    )


def _estimated_bytes() -> Column:
    return F.sum(length("text") + _SIGNATURE_BYTES)


def _block_id(n_blocks_col: str, *seed: Column | str) -> Column:
    return pmod(xxhash64("doc_id", *seed), n_blocks_col)


def _find_duplicate_edges(
    clustered: DataFrame, similarity: SimilarityConfig, block_bytes: int, stage: Stage
) -> DataFrame:
    def find_oversized_clusters(df: DataFrame) -> DataFrame:
        block_counts = df.groupBy("cluster").agg(
            ceil(_estimated_bytes() / block_bytes).alias("blocks")
        )
        return stage(block_counts.filter("blocks > 1"))

    oversized = find_oversized_clusters(clustered)
    if oversized.isEmpty():
        return _verify_candidates(_assign_cells(clustered), similarity)
    small_cells = _assign_cells(
        lookup_join(clustered, oversized, "cluster", "left_anti")
    )

    skewed_docs = lookup_join(clustered, oversized, "cluster", "left_semi")
    skewed_docs = _assign_clusters(
        skewed_docs, _prefix_filter_buckets(skewed_docs, similarity, stage), stage
    )
    oversized = find_oversized_clusters(skewed_docs)
    salted_cells = _assign_cells_twice(
        lookup_join(skewed_docs, oversized, "cluster", "left").fillna(1, "blocks")
    )
    edges = _verify_candidates(small_cells.union(salted_cells), similarity)
    if oversized.isEmpty():
        return edges

    edges = stage(edges)
    skewed_docs = stage(
        _with_components(
            lookup_join(skewed_docs, oversized, "cluster", "left_semi"), edges
        )
    )
    return edges.union(
        _verify_candidates(
            _pair_remaining_blocks(skewed_docs, block_bytes, stage), similarity
        )
    )


def _prefix_filter_buckets(
    clustered: DataFrame, similarity: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Bucket each text by enough of its rarest shingles that any similar text shares a bucket.

    Similar sets overlap in at least a ``threshold`` fraction of each. Under a global shingle order,
    their first shared shingle therefore has at least that fraction of each set at or after it.
    """

    def compute_shingles(texts: pa.Array) -> dict:
        sets = minhash.shingle_sets(texts, similarity.shingle_words)
        sizes = [len(shingles) for shingles in sets]
        shingles = pa.ListArray.from_arrays(
            sizes_to_offsets(sizes), np.concatenate(sets).view(np.int64)
        )
        return {"size": sizes, "shingles": shingles}

    shingled = with_struct_fields(
        clustered.withColumn("variant", xxhash64("text")),
        make_text_udf("size long, shingles array<long>", compute_shingles)("text"),
    )
    doc_buckets = (
        stage(shingled.drop("text"))
        .withColumn("shingle", explode("shingles"))
        .select(
            "doc_id", "variant", "size", xxhash64("cluster", "shingle").alias("bucket")
        )
    )
    doc_frequencies = stage(doc_buckets.groupBy("bucket").count().filter("count > 1"))
    frequency_window = Window.partitionBy("doc_id", "variant").orderBy(
        "count", "bucket"
    )
    suffix_size = col("size") - row_number().over(frequency_window) + 1
    ratio = similarity.ratio
    return stage(
        lookup_join(doc_buckets, doc_frequencies, "bucket", "left")
        .withColumn(
            "is_rare", suffix_size * ratio.denominator >= col("size") * ratio.numerator
        )
        .filter("is_rare AND count > 1")
        .select("doc_id", "bucket")
    )


def _assign_cells(
    df: DataFrame, *cell_keys: Column | str, group="doc_id", side="doc_id"
) -> DataFrame:
    """Assign each row a ``cell``, the grouping key for comparisons within its cluster."""
    cell = xxhash64("cluster", *cell_keys)
    return df.select(cell, "doc_id", "text", group, side).toDF(
        "cell", "doc_id", "text", "group", "side"
    )


def _assign_cells_twice(clustered: DataFrame) -> DataFrame:
    seeds = sequence(lit(1), least("blocks", lit(2)))
    return _assign_cells(
        clustered.withColumn("deal", explode(seeds)),
        "deal",
        _block_id("blocks", "deal"),
    )


def _pair_remaining_blocks(
    clustered: DataFrame, block_bytes: int, stage: Stage
) -> DataFrame:
    """Pair each block outside a cluster's largest component (by bytes) with every block."""
    largest = F.max(struct("weight", "component_id"))
    block_layout = stage(
        clustered.groupBy("cluster", "component_id")
        .agg(_estimated_bytes().alias("weight"))
        .groupBy("cluster")
        .agg(
            largest.component_id.alias("main"),
            ceil(largest.weight / block_bytes).alias("main_blocks"),
            ceil((F.sum("weight") - largest.weight) / block_bytes).alias("rest_blocks"),
        )
        .filter("rest_blocks > 0")
    )
    is_main = col("component_id") == col("main")
    rest_blocks = col("rest_blocks")
    block_id = when(is_main, rest_blocks + _block_id("main_blocks")).otherwise(
        _block_id("rest_blocks")
    )
    n_pairs = when(is_main, rest_blocks).otherwise(rest_blocks + col("main_blocks"))
    replicated = (
        lookup_join(clustered, block_layout, "cluster")
        .withColumn("own", block_id)
        .withColumn("other", explode(sequence(lit(0), n_pairs - 1)))
    )
    side = when(col("own") == col("other"), col("doc_id")).otherwise(col("own"))
    block_pair = least("own", "other"), greatest("own", "other")
    return _assign_cells(replicated, *block_pair, group="component_id", side=side)


def _verify_candidates(cells: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def verify_cell(cell: pa.Table) -> pa.Table:
        # Sort so that a retried task produces the same edges.
        cell = cell.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids, groups, sides = (
            cell[name].to_numpy() for name in ("doc_id", "group", "side")
        )
        index_pairs = minhash.find_similar_pairs(
            cell["text"].combine_chunks(), groups, sides, similarity
        )
        edges = ids[np.array(index_pairs, np.int64).reshape(-1, 2)]
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    return cells.groupBy("cell").applyInArrow(verify_cell, "a long, b long")
