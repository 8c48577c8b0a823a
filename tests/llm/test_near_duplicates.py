"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from clubmart.llm import minhash, queries
from clubmart.llm.minhash import SimilarityConfig
from clubmart.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, make_df, get_physical_plan


def brute_force_clusters(rows, shingle_size, threshold):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            b" ".join(words[start : start + shingle_size]) for start in starts
        }
    components, min_jaccard = {doc_id: doc_id for doc_id in shingles}, Fraction(
        threshold
    )
    for left_id, right_id in combinations(shingles, 2):
        n_shared = len(shingles[left_id] & shingles[right_id])
        if n_shared and n_shared >= min_jaccard * (
            len(shingles[left_id]) + len(shingles[right_id]) - n_shared
        ):
            low, high = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in components.items()
    ]


def make_numbered_words(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def test_clusters_threshold_pairs_transitive_matches_and_short_texts(spark):
    long_text = generate_text(60_000, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "two one",
        "one\ttwo\n",
        "a a a a a",
        "a a a",
        "a a",
        *(make_numbered_words(0, 102), make_numbered_words(0, 87)),
        *(make_numbered_words(200, 302), make_numbered_words(200, 286)),
        *(
            make_numbered_words(400 + shift, 500 + shift)
            for shift in (21, 0, 14, 7, 28, 40)
        ),
        *(long_text, apply_random_edits(long_text, 500, random.Random(1))),
    ]
    groups_df = near_duplicate_groups(
        make_documents(spark, texts), SimilarityConfig(3, 0.85)
    )
    assert_rows(groups_df, brute_force_clusters(enumerate(texts), 3, "0.85"))


@pytest.mark.usefixtures("large_scale_plans")
def test_large_clusters_match_brute_force(spark):
    rng = random.Random(2)
    base_text = generate_text(120, 2)
    boilerplate = generate_text(90, 3)
    texts = [apply_random_edits(base_text, rng.randint(1, 5), rng) for _ in range(150)]
    texts += [
        apply_random_edits(rng.choice(texts), 1, rng) for _ in range(50)
    ] + 100 * [texts[0]]
    texts += [
        f"{boilerplate} {generate_text(20, seed // 2)} {seed}"
        for seed in range(100, 160)
    ]
    texts += [make_numbered_words(shift, 100 + shift) for shift in range(0, 400, 10)]
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(make_documents(spark, texts), block_bytes=20_000)
    assert_rows(groups_df, brute_force_clusters(enumerate(texts), 5, "0.8"))


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    config = SimilarityConfig(1, 0.8)
    assert config.band_miss(config.band_rows) < 1e-5 < config.band_miss(7)
    assert config.posterior(0, 0) == pytest.approx(0.2)
    similar_texts = [make_numbered_words(shift, 800 + shift) for shift in range(200)]
    dissimilar_texts = [make_numbered_words(shift, 400 + shift) for shift in range(200)]
    shingles = minhash.shingle_sets(
        pa.array([make_numbered_words(0, 1000), *similar_texts, *dissimilar_texts]), 1
    )
    candidates = minhash.prune_candidates(
        minhash.compute_signatures(shingles, config), 0, np.arange(1, 401), config
    )
    assert candidates.tolist() == list(range(1, 201))
    with pytest.raises(ValueError, match="miss probability"):
        SimilarityConfig(threshold=0.1, hashes=32)


def test_minhash_match_counts_follow_binomial_distribution():
    texts = [
        make_numbered_words(base + shift, base + shift + 90)
        for base in range(0, 90_000, 100)
        for shift in (0, 10)
    ]
    signatures = minhash.compute_signatures(
        minhash.shingle_sets(pa.array(texts), 1), SimilarityConfig()
    )
    match_counts = (signatures[0::2] == signatures[1::2]).sum(axis=1)
    assert match_counts.mean() == pytest.approx(256 * 0.8, abs=1)
    assert match_counts.var() == pytest.approx(256 * 0.8 * 0.2, rel=0.2)


def test_handles_edge_case_rows_and_clashing_columns(spark):
    text = generate_text(50, 4)
    other_text = generate_text(50, 5)
    rows = [
        (None, text),
        (-1, text),
        (-1, text),
        (2**62, text.upper()),
        (4, None),
        (5, None),
    ]
    rows += [(6, other_text), (6, text + " more"), (7, other_text)]
    docs_df = with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [(None, text), (-1, text), (4, None), (5, None)]
    assert_rows(
        deduped_df.select("doc_id", "text", "cluster"),
        [(*row, "mine") for row in expected],
    )
    assert near_duplicate_groups(docs_df.limit(0)).count() == 0


@pytest.mark.usefixtures("large_scale_plans")
def test_deduplication_keeps_distinct_texts_with_the_same_id(spark):
    text_a, text_b, text_c = (generate_text(50, seed) for seed in (6, 7, 8))
    distinct_rows = [
        (None, text_a),
        (None, text_b),
        (None, None),
        (1, text_a),
        (1, text_b),
        (2, None),
        (3, text_c),
    ]
    rows = [*distinct_rows, *40 * distinct_rows[:-1], (4, text_c), (4, text_c)]
    assert_rows(
        drop_near_duplicates(make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)),
        distinct_rows,
    )


def test_skips_aggregation_when_ids_are_unique(spark):
    text_a = generate_text(50, 9)
    text_b = generate_text(50, 10)
    deduped_df = drop_near_duplicates(make_documents(spark, [text_a, text_b, text_a]))
    assert "Aggregate" not in get_physical_plan(deduped_df)
    assert_rows(deduped_df, [(0, text_a), (1, text_b)])


def test_near_duplicate_query_matches_brute_force(spark, small_data_dir):
    docs_df = spark.read.parquet(f"{small_data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    result_df = queries.near_duplicate_components(spark, small_data_dir)
    assert_rows(result_df, brute_force_clusters(docs_df.collect(), 3, "0.85"))
