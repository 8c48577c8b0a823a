"""Tests for suffix-sort passage deduplication against a brute-force sliding-window scan."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from clubmart.llm import queries
from clubmart.llm.batches import to_text_bytes
from clubmart.llm.repeated_passages import (
    remove_repeated_passages,
    apply_passage_removal,
)
from clubmart.llm.suffixes import split_into_anchored_runs, find_equal_suffixes
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, make_df


def brute_force_dedup(texts, window_size):
    seen = set()
    for text in texts:
        content = (text or "").encode()
        removed_mask = bytearray(len(content))
        for start in range(len(content) - window_size + 1):
            if (window := content[start : start + window_size]) in seen:
                removed_mask[start : start + window_size] = b"\1" * window_size
            seen.add(window)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(content, removed_mask) if not is_removed
        )
        yield [run.span() for run in re.finditer(b"\1+", removed_mask)], kept_bytes


def assert_matches_brute_force(spark, texts, window_size, **options):
    rows_by_id = collect_by_id(
        remove_repeated_passages(make_documents(spark, texts), window_size, **options)
    )
    for doc_id, (spans, kept_bytes) in enumerate(brute_force_dedup(texts, window_size)):
        assert list(map(tuple, rows_by_id[doc_id].removed_spans)) == spans
        assert rows_by_id[doc_id].kept_bytes == kept_bytes


@given(st.lists(st.text("ab\0é", max_size=120), max_size=5), st.integers(1, 40))
@hypothesis_settings(deadline=None)
def test_runs_cover_each_window_once_and_equal_windows_share_their_anchor(
    texts, window_size
):
    contents = [text.encode() for text in texts]
    anchors = {}
    covered = []
    for runs in split_into_anchored_runs(
        to_text_bytes(pa.array(contents, pa.binary())), window_size
    ):
        for text_index, start, size, anchor, is_periodic in zip(*runs):
            windows = [
                contents[text_index][offset : offset + window_size]
                for offset in range(start, start + size)
            ]
            assert all(
                anchors.setdefault(window, anchor) == anchor for window in windows
            )
            assert is_periodic or len(set(windows)) == size
            covered += [(text_index, offset) for offset in range(start, start + size)]
    assert covered == [
        (text_index, offset)
        for text_index, content in enumerate(contents)
        for offset in range(len(content) - window_size + 1)
    ]


@given(st.text("a\0\x7f", min_size=30, max_size=200), st.integers(1, 20))
@hypothesis_settings(deadline=None)
def test_radix_sort_returns_repeated_windows_in_order(text, depth):
    content = (2 * text).encode()
    windows = [
        content[offset : offset + depth] for offset in range(len(content) - depth + 1)
    ]
    suffixes, groups = find_equal_suffixes(
        np.frombuffer(content, np.uint8),
        np.arange(len(windows)),
        np.zeros(len(windows), "u8"),
        depth,
    )
    expected = sorted(
        (window, offset)
        for offset, window in enumerate(windows)
        if windows.count(window) > 1
    )
    assert suffixes.tolist() == [offset for _, offset in expected]
    assert len(set(groups)) == len({window for window, _ in expected})


def test_handles_threshold_length_passages_and_long_or_periodic_texts(spark):
    passage = generate_text(60, 1)
    long_text = generate_text(30_000, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        f"[{passage}]",
        f"({passage[:99]})",
        f"<{passage[:100]}>",
        passage[:50],
        passage[50:130],
        long_text,
        f"{generate_text(9, 3)}{long_text[20_000:150_000]}",
        "a" * 101,
        "z" * 300_000,
        "né 😀 " * 40_000,
    ]
    assert_matches_brute_force(spark, texts, 100)


@pytest.mark.usefixtures("large_scale_plans")
def test_splits_skewed_buckets_without_missing_duplicates(spark):
    rng = random.Random(4)
    shared_text = generate_text(8, 5)

    def generate_noise():
        return "".join(rng.choices("xé", k=rng.randint(0, 30)))

    texts = [
        generate_noise() + shared_text[rng.randint(0, 9) :] + generate_noise()
        for _ in range(300)
    ]
    assert_matches_brute_force(spark, texts, 24, bucket_windows=40)


def test_handles_edge_case_rows_and_clashing_columns(spark):
    shared_text = "ab" + "é" * 3
    digits = "0123456789"
    rows = [
        (None, shared_text),
        (None, shared_text),
        (-5, shared_text + "é"),
        (-5, shared_text + "é"),
        (2**62, f"x{shared_text}è!"),
        (7, f" {shared_text}\n"),
        (8, None),
        (9, ""),
        (10, digits),
        (10, digits.upper() + "?"),
    ]
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, rows).selectExpr("*", "99L AS n_chars")
    docs_df = with_clashing_columns(docs_df)
    deduped_df = apply_passage_removal(docs_df, min_bytes=8)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows(
        deduped_df.filter("doc_id IS DISTINCT FROM 10").select(
            "doc_id", "text", "n_chars", "kept_text"
        ),
        [(*row, 99, "mine") for row in rows[:4] + rows[6:8]]
        + [(2**62, "x!", 2, "mine")],
    )
    assert deduped_df.filter(deduped_df.text.contains(digits)).count() == 1
    assert remove_repeated_passages(docs_df.limit(0)).count() == 0


def test_passage_removal_query_matches_brute_force(spark, small_data_dir):
    docs = (
        spark.read.parquet(f"{small_data_dir}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    )
    rows_by_id = collect_by_id(queries.repeated_passage_removal(spark, small_data_dir))
    for row, (spans, kept_bytes) in zip(
        docs, brute_force_dedup([row.text for row in docs], 100)
    ):
        n_bytes = len(row.text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        assert rows_by_id[row.doc_id][1:5] == (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            digest,
        )
