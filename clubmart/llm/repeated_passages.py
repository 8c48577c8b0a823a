"""Exact substring deduplication using a distributed, depth-limited radix sort of all suffixes.

Suffixes are sorted on their first ``min_bytes`` bytes only, most significant digit first, so the
groups that remain tied are exactly the repeated windows.

1. The leading digit is a window's anchor (see ``suffixes``). Spark sorts by anchor, with each row
   representing a few dozen suffixes and carrying no text. Runs with a unique anchor are skipped.
2. Bytes are fetched for the remaining runs. Identical runs are deduplicated to the earliest one,
   so a passage costs the same to sort whether it has two copies or a billion.
3. Tasks sort the remaining buckets by their bytes. A skewed bucket, such as one at the boundary
   of a very common passage, is first split by a hash of the whole window.

Hashes are used only for partitioning. Window equality is always checked on the bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    sequence,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from clubmart.llm.batches import (
    CHUNK_BYTES,
    to_binary_array,
    sizes_to_offsets,
    chunk_bounds,
    concat_ranges,
    run_starts,
    to_text_bytes,
)
from clubmart.llm.columns import (
    unique_column_name,
    unpack_extra_columns,
    pack_extra_columns,
    encode_utf8,
    with_struct_fields,
)
from clubmart.llm.suffixes import Runs, split_into_anchored_runs, find_first_occurrences
from clubmart.llm.workers import map_batches
from clubmart.operators.joins import lookup_join
from clubmart.scratch import scratch_table, staging_area
from clubmart.session import default_setting

MIN_BYTES = 100
# Approximate number of windows a task sorts at a time. Larger buckets are split.
BUCKET_WINDOWS = 1 << 17

# The text hash (variant) distinguishes and orders texts that share an id.
_TEXT_KEY = ("doc_id", "variant")
_POSITION_SCHEMA = "doc_id long, variant int, start int"
_ANCHOR_CHUNK_BYTES = 16 << 20
_PARQUET_CODEC = "spark.sql.parquet.compression.codec"


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_windows: int = BUCKET_WINDOWS,
) -> DataFrame:
    """Remove the bytes covered by any ``min_bytes``-long substring that also starts earlier.

    Occurrences are ordered by integer ``doc_id``, then by offset. Texts are compared as unmodified
    UTF-8 bytes, and matches never cross text boundaries. Every input row is returned, with these
    columns added or replaced:

    - ``removed_spans``: the maximal removed byte ranges, zero-based and half-open;
    - ``kept_bytes``: the remaining bytes, concatenated;
    - ``kept_text``: the remaining bytes as text, dropping partial characters at span boundaries.

    A null text has no bytes, and its ``kept_text`` is null. Rows with a null id are unchanged and
    do not affect other rows. Rows with the same id and text count as one document and get the same
    result. Different texts that share an id are ordered by their hash.
    """
    if min_bytes < 1:
        raise ValueError("A passage needs at least one byte")
    key = _text_key()
    texts = documents.select(
        key.alias("key"), encode_utf8("text").alias("bytes")
    ).select("key.*", "bytes")
    texts = texts.filter(col("doc_id").isNotNull())
    spark = documents.sparkSession
    with staging_area(spark) as stage, default_setting(spark, _PARQUET_CODEC, "zstd"):
        shared_runs = stage(_find_shared_anchor_runs(texts, min_bytes))
        runs = stage(
            _deduplicate_runs(
                _extract_run_bytes(texts.join(shared_runs, [*_TEXT_KEY]), min_bytes)
            )
        )
        skewed_buckets = stage(_find_skewed_buckets(runs, min_bytes, bucket_windows))
        first_occurrences = _find_first_occurrences(
            _split_skewed_buckets(runs, skewed_buckets, min_bytes),
            min_bytes,
            bucket_windows,
        )
        removals = scratch_table(_cuts(shared_runs, first_occurrences, min_bytes))

    removal_name = unique_column_name(documents, "cut")
    removals = removals.select(struct("*").alias(removal_name))
    removal = col(removal_name)
    join_condition = (removal.doc_id == key.doc_id) & (removal.variant == key.variant)
    cleaned = _make_removal_udf()(
        when(removal.isNotNull(), encode_utf8("text")), removal.spans
    )
    result = struct(
        coalesce(removal.spans, array()).alias("removed_spans"),
        coalesce(cleaned.kept_bytes, encode_utf8("text")).alias("kept_bytes"),
        coalesce(cleaned.kept_text, "text").alias("kept_text"),
    )
    return with_struct_fields(
        documents.join(removals, join_condition, "left"), result
    ).drop(removal_name)


def apply_passage_removal(documents: DataFrame, **options) -> DataFrame:
    """Apply ``remove_repeated_passages`` to ``text``, and update ``n_chars`` if present.

    Other columns are unchanged. A row is dropped if removal leaves only whitespace.
    """
    cleaned = remove_repeated_passages(pack_extra_columns(documents), **options)
    is_unchanged = size("removed_spans") == 0
    result = cleaned.filter(is_unchanged | col("kept_text").rlike(r"\S")).withColumn(
        "text", cleaned.kept_text
    )
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        n_chars = when(is_unchanged, col("others.n_chars")).otherwise(length)
        result = result.withColumn(
            "others", col("others").withField("n_chars", n_chars)
        )
    return unpack_extra_columns(result, documents)


def _text_key() -> Column:
    return struct(
        col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("variant")
    )


def _position_columns(
    batch: pa.RecordBatch, row_indices: np.ndarray, starts: np.ndarray
) -> dict:
    return {name: batch[name].take(row_indices) for name in _TEXT_KEY} | {
        "start": starts.astype(np.int32)
    }


def _find_shared_anchor_runs(texts: DataFrame, width: int) -> DataFrame:
    """Return each text's ``runs`` whose anchor occurs more than once in the corpus."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunk_bounds(
                to_text_bytes(batch["bytes"]).bounds[:-1], _ANCHOR_CHUNK_BYTES
            ):
                parts = list(
                    split_into_anchored_runs(
                        to_text_bytes(batch["bytes"][start:end]), width
                    )
                )
                if parts:
                    runs = Runs(*map(np.concatenate, zip(*parts, strict=True)))
                    positions = _position_columns(batch, start + runs.text, runs.start)
                    yield pa.record_batch(positions | _number_runs_by_anchor(runs))

    schema = (
        f"{_POSITION_SCHEMA}, size int, anchor long, copy_no int, is_shared boolean"
    )
    anchor_count = count("*").over(Window.partitionBy("anchor", "copy_no"))
    return (
        # Sort so that a retried task assigns the same copy_no values.
        texts.sortWithinPartitions(*_TEXT_KEY)
        .transform(map_batches, extract_runs, schema)
        .withColumn("is_shared", col("is_shared") | (anchor_count > 1))
        .filter("is_shared")
        .groupBy(*_TEXT_KEY)
        .agg(collect_set(struct("start", "size", "anchor")).alias("runs"))
    )


def _number_runs_by_anchor(runs: Runs) -> dict:
    """Number a batch's runs within each anchor. Only one per anchor must match across batches."""
    order = np.argsort(runs.anchor)
    counts = np.diff(np.flatnonzero(run_starts(runs.anchor[order])), append=len(order))
    copy_no = np.empty(len(order), np.int32)
    has_duplicates = np.empty(len(order), bool)
    copy_no[order], has_duplicates[order] = concat_ranges(0, counts), np.repeat(
        counts > 1, counts
    )
    return {
        "size": runs.size.astype(np.int32),
        "anchor": runs.anchor,
        "copy_no": copy_no,
        "is_shared": has_duplicates | runs.is_periodic,
    }


def _extract_run_bytes(texts: DataFrame, width: int) -> DataFrame:
    def extract_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = to_text_bytes(batch["bytes"])
            row_indices = batch["runs"].value_parent_indices().to_numpy()
            starts, sizes, anchors = (
                field.to_numpy() for field in batch["runs"].flatten().flatten()
            )
            lengths = sizes + (width - 1)
            for start, end in chunk_bounds(
                sizes_to_offsets(lengths)[:-1], 4 * CHUNK_BYTES
            ):
                chunk_rows = row_indices[start:end]
                chunk_starts = starts[start:end]
                chunk_lengths = lengths[start:end]
                content = to_binary_array(
                    data[
                        concat_ranges(bounds[chunk_rows] + chunk_starts, chunk_lengths)
                    ],
                    sizes_to_offsets(chunk_lengths),
                )
                run_columns = {"bucket": anchors[start:end], "bytes": content}
                yield pa.record_batch(
                    _position_columns(batch, chunk_rows, chunk_starts) | run_columns
                )

    return map_batches(
        texts, extract_bytes, f"{_POSITION_SCHEMA}, bucket long, bytes binary"
    )


def _deduplicate_runs(runs: DataFrame) -> DataFrame:
    first_position = F.min(struct(*_TEXT_KEY, "start")).alias("place")
    return (
        runs.groupBy("bucket", "bytes")
        .agg(first_position)
        .select("place.*", "bucket", "bytes")
    )


def _find_skewed_buckets(runs: DataFrame, width: int, bucket_windows: int) -> DataFrame:
    window_counts = runs.groupBy("bucket").agg(
        F.sum(F.length("bytes") - width + 1).alias("windows")
    )
    return (
        window_counts.filter(col("windows") > bucket_windows)
        .select("bucket")
        .hint("rebalance")
    )


def _split_skewed_buckets(
    runs: DataFrame, skewed_buckets: DataFrame, width: int
) -> DataFrame:
    """Explode the runs in skewed buckets into single windows, rebucketed by window hash."""
    window_bytes = substring("bytes", col("offset") + 1, lit(width))
    windows = (
        lookup_join(runs, skewed_buckets, "bucket", "left_semi")
        .withColumn("offset", explode(sequence(lit(0), F.length("bytes") - width)))
        .withColumns(
            {
                "start": expr("start + offset"),
                "bucket": xxhash64(window_bytes),
                "bytes": window_bytes,
            }
        )
    )
    return lookup_join(runs, skewed_buckets, "bucket", "left_anti").unionByName(
        _deduplicate_runs(windows)
    )


def _find_first_occurrences(
    runs: DataFrame, width: int, bucket_windows: int
) -> DataFrame:
    """Sort each bucket and return, per text, the ranges of windows that are first occurrences."""

    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_bucket(batches, width, bucket_windows):
            buckets = batch["bucket"].to_numpy()
            run_indices, offsets, sizes = find_first_occurrences(
                to_text_bytes(batch["bytes"]), buckets, width
            )
            positions = _position_columns(
                batch, run_indices, batch["start"].to_numpy()[run_indices] + offsets
            )
            yield pa.record_batch(positions | {"size": sizes.astype(np.int32)})

    return (
        runs.repartition("bucket")
        .sortWithinPartitions("bucket", *_TEXT_KEY, "start")
        .transform(map_batches, sort_buckets, f"{_POSITION_SCHEMA}, size int")
        .groupBy(*_TEXT_KEY)
        .agg(collect_list(struct("start", "size")).alias("firsts"))
    )


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch], width: int, target_windows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows at bucket boundaries, with about ``target_windows`` windows per batch."""
    pending_bucket = []
    for batch in batches:
        batch = pa.concat_batches([*pending_bucket, batch])
        bucket_starts = np.flatnonzero(run_starts(batch["bucket"].to_numpy()))
        window_offsets = to_text_bytes(batch["bytes"]).bounds[
            bucket_starts
        ] - bucket_starts * (width - 1)
        for start, end in chunk_bounds(window_offsets[:-1], target_windows):
            yield batch[bucket_starts[start] : bucket_starts[end]]
        pending_bucket = [batch[last_start:] for last_start in bucket_starts[-1:]]
    yield from pending_bucket


def _cuts(
    shared_runs: DataFrame, first_occurrences: DataFrame, width: int
) -> DataFrame:
    """Merge the candidate windows that are not first occurrences into ``spans`` to remove."""

    def subtract_ranges(runs: pa.Array, first_ranges: pa.Array) -> pa.Array:
        positions, deltas = map(
            np.concatenate,
            zip(
                _range_boundary_events(runs, 1),
                _range_boundary_events(first_ranges, -1),
                strict=True,
            ),
        )
        order = np.argsort(positions)
        positions = positions[order]
        coverage = deltas[order].cumsum()
        repeat_indices = np.flatnonzero(
            (coverage[:-1] > 0) & (positions[:-1] < positions[1:])
        )
        starts = positions[repeat_indices]
        ends = positions[repeat_indices + 1] + width - 1
        has_gap = np.ones(len(starts) + 1, bool)
        has_gap[1:-1] = starts[1:] > ends[:-1]
        (row_indices, starts), ends = (
            np.divmod(starts[has_gap[:-1]], 1 << 32),
            ends[has_gap[1:]],
        )
        spans = pa.StructArray.from_arrays([starts, ends % (1 << 32)], ["start", "end"])
        return pa.ListArray.from_arrays(
            np.searchsorted(row_indices, np.arange(len(runs) + 1)), spans
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for the filter.
    spans_udf = arrow_udf(
        subtract_ranges, "array<struct<start: long, end: long>>"
    ).asNondeterministic()
    return (
        shared_runs.join(first_occurrences, [*_TEXT_KEY], "left")
        .select(*_TEXT_KEY, spans_udf("runs", "firsts").alias("spans"))
        .filter(size("spans") > 0)
    )


def _range_boundary_events(
    ranges: pa.Array, sign: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sweep-line events for all rows: ``sign`` at range starts and ``-sign`` at ends."""
    starts, sizes = (
        ranges.flatten().field(name).to_numpy() for name in ("start", "size")
    )
    starts = starts + (ranges.value_parent_indices().to_numpy() << 32)
    return np.concatenate([starts, starts + sizes]), np.repeat(
        [sign, -sign], len(starts)
    )


def _make_removal_udf():
    result_type = pa.struct({"kept_bytes": pa.binary(), "kept_text": pa.string()})

    def remove_spans(content: bytes, spans: list[dict]) -> tuple[bytes, str]:
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), len(content)]
        parts = [content[start:end] for start, end in zip(starts, ends, strict=True)]
        return b"".join(parts), "".join(part.decode(errors="ignore") for part in parts)

    def remove_spans_batch(contents: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(contents, spans.to_pylist(), strict=True)
        return pa.array(
            (
                row_spans and remove_spans(text.as_py(), row_spans)
                for text, row_spans in rows
            ),
            result_type,
        )

    return arrow_udf(remove_spans_batch, "kept_bytes binary, kept_text string")
