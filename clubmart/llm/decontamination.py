"""Detect benchmark contamination in training documents with an Aho-Corasick automaton.

Benchmark items and documents are normalised the same way: A to Z is lowercased, and words (runs of
ASCII letters, digits and non-ASCII characters) are joined by single spaces. The automaton indexes
every word n-gram of the benchmark items. Each document is scanned once, without a shuffle, and
matches are mapped back to offsets in the original text.
"""

import re
from collections.abc import Iterable, Sequence
from math import ceil

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from clubmart.llm.batches import sizes_to_offsets, make_text_udf
from clubmart.llm.columns import (
    unique_column_name,
    unpack_extra_columns,
    pack_extra_columns,
    valid_text,
    with_struct_fields,
)
from clubmart.llm.words import LETTERS_AND_DIGITS, LOWER_ASCII
from clubmart.operators.frames import union_all
from clubmart.scratch import scratch_table

WINDOW_WORDS = 10
# Each n-gram byte needs one automaton state, which takes about 50 bytes in every Python worker.
MAX_STATES = 5_000_000

_NORMALIZATION_TABLE = (
    np.where(LETTERS_AND_DIGITS, LOWER_ASCII, ord(" ")).astype(np.uint8).tobytes()
)
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_SPANS_SCHEMA = (
    "array<struct<start: long, end: long, first_word: long, end_word: long>>"
)
_MATCHES_SCHEMA = f"n_words long, item_ids array<string>, spans {_SPANS_SCHEMA}"


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    text_cols: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    max_states: int = MAX_STATES,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with the benchmark items.

    ``text_cols`` lists the benchmark's text columns, such as question and answer. A text shorter
    than ``window_words`` words is treated as a single n-gram. These columns are added or replaced:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a match;
    - ``item_ids``: the sorted IDs, as strings, of the items with a matching n-gram;
    - ``spans``: the runs of matched words, as zero-based half-open ranges over the original text's
      code points (``start``, ``end``) and words (``first_word``, ``end_word``);
    - ``contaminated``: whether any word matched.

    Null and empty texts have no words, and an empty benchmark matches nothing. Items with a null
    ID still match but are not listed. Benchmark items are deduplicated; documents are not.

    A benchmark that needs more than ``max_states`` states is sharded across several automata of
    about that size, each requiring its own scan. Sharding does not affect the result.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    items_df = benchmark_df.select(
        col("item_id").cast("string"),
        explode(array(*map(valid_text, text_cols))).alias("text"),
    ).distinct()
    estimated_states = window_words * (
        items_df.agg(F.sum(octet_length("text") + 2)).first()[0] or 0
    )
    num_shards = max(1, ceil(estimated_states / max_states))

    def match_shard(shard: int) -> Column:
        shard_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        )
        return _make_scan_udf(shard_df, window_words)(valid_text("text"))

    annotated_df = with_struct_fields(documents_df, match_shard(0))
    if num_shards > 1:
        hit_dfs = (
            _find_contaminated_documents(documents_df, match_shard(shard))
            for shard in range(1, num_shards)
        )
        annotated_df = _merge_hits(annotated_df, union_all(hit_dfs))
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return annotated_df.withColumns({"n_hit": n_hit, "contaminated": size("spans") > 0})


def drop_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, **options
) -> DataFrame:
    """Filter out documents flagged by ``find_contamination``, leaving the rest unchanged."""
    annotated_df = find_contamination(
        pack_extra_columns(documents_df), benchmark_df, **options
    )
    return unpack_extra_columns(annotated_df.filter(~col("contaminated")), documents_df)


def _words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


def _join_with_padding(words: Sequence[bytes]) -> str:
    """Join words and pad both ends with a space so that only whole words match."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def _build_automaton(
    items: Iterable[tuple], window_words: int
) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for item_id, text in items:
        words = _words(text)
        ngram_size = min(window_words, len(words))
        for start in range(len(words) - ngram_size + 1 if words else 0):
            ngram = _join_with_padding(words[start : start + ngram_size])
            _, item_ids = automaton.get(ngram, (ngram_size, set()))
            item_ids.add(item_id)
            automaton.add_word(ngram, (ngram_size, item_ids))
    automaton.make_automaton()
    return automaton


def _make_scan_udf(items_df: DataFrame, window_words: int):
    broadcast_automaton = items_df.sparkSession.sparkContext.broadcast(
        _build_automaton(items_df.collect(), window_words)
    )

    def scan_texts(texts: pa.Array) -> list[tuple]:
        return [
            _find_matches(broadcast_automaton.value, text) for text in texts.to_pylist()
        ]

    return make_text_udf(_MATCHES_SCHEMA, scan_texts)


def _find_matches(automaton: ahocorasick.Automaton, text: str) -> tuple:
    words = _words(text)
    matches = list(automaton.iter(_join_with_padding(words))) if len(automaton) else []
    if not matches:
        return len(words), [], []
    space_offsets = sizes_to_offsets(np.fromiter(map(len, words), np.int64) + 1)
    match_ends = np.searchsorted(
        space_offsets, [end_offset for end_offset, _ in matches]
    )
    coverage_deltas = np.zeros(len(words) + 1, np.int64)
    np.add.at(
        coverage_deltas, match_ends - [ngram_size for _, (ngram_size, _) in matches], 1
    )
    np.add.at(coverage_deltas, match_ends, -1)
    word_ranges = (
        np.flatnonzero(np.diff(coverage_deltas.cumsum() > 0, prepend=False))
        .reshape(-1, 2)
        .tolist()
    )
    char_offsets = np.fromiter(
        (word.span() for word in _WORD.finditer(text)), (np.int64, 2)
    )
    spans = [
        (char_offsets[start, 0], char_offsets[end - 1, 1], start, end)
        for start, end in word_ranges
    ]
    item_ids = set().union(*(item_ids for _, (_, item_ids) in matches))
    return len(words), sorted(item_ids - {None}), spans


def _row_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _find_contaminated_documents(documents_df: DataFrame, matches: Column) -> DataFrame:
    annotated_df = with_struct_fields(
        documents_df.select(_row_key().alias("key"), "text"), matches
    )
    return scratch_table(
        annotated_df.filter(size("spans") > 0).select("key", "item_ids", "spans")
    )


def _merge_hits(annotated_df: DataFrame, hits_df: DataFrame) -> DataFrame:
    hits_alias = unique_column_name(annotated_df, "other_hits")
    aggregated_df = hits_df.groupBy("key").agg(
        *(
            flatten(collect_set(column)).alias(column)
            for column in ("item_ids", "spans")
        )
    )
    hits_col = col(hits_alias)
    joined_df = annotated_df.join(
        aggregated_df.select(struct("*").alias(hits_alias)),
        hits_col.key == _row_key(),
        "left",
    )

    def union_with_hits(column: str) -> Column:
        return array_sort(coalesce(array_union(column, hits_col[column]), column))

    merged_cols = {
        "item_ids": union_with_hits("item_ids"),
        "spans": _merge_spans(union_with_hits("spans")),
    }
    return joined_df.withColumns(merged_cols).drop(hits_alias)


def _merge_spans(sorted_spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        last_span = try_element_at(acc, lit(-1))
        extended_span = last_span.withField("end", span.end).withField(
            "end_word", span.end_word
        )
        merged_spans = array_append(F.slice(acc, 1, size(acc) - 1), extended_span)
        return (
            when(span.end_word <= last_span.end_word, acc)
            .when(span.first_word <= last_span.end_word, merged_spans)
            .otherwise(array_append(acc, span))
        )

    return aggregate(sorted_spans, array().cast(_SPANS_SCHEMA), merge_span)
