"""Tests for maximal segment search against brute force and the toxicity model against labels."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from clubmart.llm import queries
from clubmart.llm.segments import fit_extreme_values, maximal_segments
from clubmart.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    held_out_f1,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, make_df

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic placeholders for toxic words.
INSULTS = ["zzyxwq", "qwvvjz", "jjxzyw"]


def find_max_scoring_segments(scores, low, high):
    """Select the shortest maximum-scoring segment, then recurse to its left and right."""
    spans = [
        (start, stop)
        for start in range(low, high)
        for stop in range(start + 1, high + 1)
    ]
    start, stop = max(
        spans, key=lambda s: (sum(scores[slice(*s)]), s[0] - s[1]), default=(0, 0)
    )
    if (score := sum(scores[start:stop])) <= 0:
        return []
    return [
        *find_max_scoring_segments(scores, low, start),
        (start, stop, score),
        *find_max_scoring_segments(scores, stop, high),
    ]


@given(st.lists(st.integers(-5, 4), max_size=25))
@hypothesis_settings(deadline=None, max_examples=400)
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(np.array(scores, float)) == find_max_scoring_segments(
        scores, 0, len(scores)
    )


def test_extreme_value_fit_recovers_gumbel_parameters():
    rng = np.random.default_rng(1)
    lengths = rng.integers(10, 3000, 20_000)
    max_scores = np.maximum(rng.gumbel((np.log(lengths) - 6) / 0.4, 1 / 0.4), 0)
    assert fit_extreme_values(max_scores, lengths) == pytest.approx((-6, 0.4), rel=0.03)


def test_locates_separate_toxic_passages_in_long_text(spark):
    rng = random.Random(1)
    texts = [
        " ".join(
            [
                generate_text(25, seed),
                *rng.sample(INSULTS, 2 * (seed % 4 == 0)),
                generate_text(25, -seed - 999),
            ]
        )
        for seed in range(400)
    ]
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(seed, int(seed % 4 == 0)) for seed in range(400)]
    )
    model = train_toxicity(make_documents(spark, texts), labels_df)

    toxic_passages = ["ZZYXWQ, you qwvvjz—jjxzyw", "jjxzywing zzyxwqs and qwvvjzes"]
    text = f"İ😀 {generate_text(30_000, 1)} “{toxic_passages[0]}” {generate_text(30_000, 2)} {toxic_passages[1]}."
    rows_by_id = collect_by_id(
        score_toxicity(
            make_documents(spark, [text, generate_text(60_000, 3), *EDGE_CASE_TEXTS]),
            model,
        )
    )
    assert [
        text[span.start : span.end] for span in rows_by_id[0].toxic_passages
    ] == toxic_passages
    assert all(span.p_value < 0.01 for span in rows_by_id[0].toxic_passages)
    assert [doc_id for doc_id, row in rows_by_id.items() if row.toxicity >= 0.5] == [0]


def test_detects_held_out_toxic_documents(spark, large_data_dir):
    scores_df = queries.toxicity_scores(spark, large_data_dir)
    assert held_out_f1(spark, scores_df, large_data_dir, "toxic", 1) > 0.93


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.5), ([(1, 0), (3, 0), (4, None)], 0.25)]
)
def test_handles_edge_case_rows_with_empty_or_single_class_labels(spark, marks, score):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "two")]
    docs_df = with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    model = train_toxicity(docs_df, make_df(spark, LABELS_SCHEMA, marks))
    scored_df = score_toxicity(docs_df, model).select(
        "doc_id", "toxicity", "toxic_passages", "score"
    )
    assert_rows(scored_df, [(doc_id, score, [], "mine") for doc_id, _ in rows])
    assert score_toxicity(docs_df.limit(0), model).count() == 0
