"""Tests for text statistics against a Python reference and both quality models against labels."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from clubmart.llm import queries, text_statistics
from clubmart.llm.isolation_forest import (
    DEFAULT_THRESHOLD,
    apply_quality_rules,
    fit_isolation_forest,
)
from clubmart.llm.learning import (
    fit_logistic,
    in_fold,
    sample_labelled_documents,
    sigmoid,
)
from clubmart.llm.rule_ensemble import (
    Condition,
    RuleEnsemble,
    score_quality,
    train_rule_ensemble,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    held_out_f1,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, make_df, get_physical_plan

LABELS_SCHEMA = "doc_id long, quality int"
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def base_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


TEXT_FRAGMENTS = st.sampled_from(
    ["a ", "a a a a ", "b\n", "\n", " ", "\r", "é\xa0", "#", "\0", "long" * 5]
)


@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=30).map("".join), min_size=1, max_size=5)
)
@hypothesis_settings(deadline=None, max_examples=300)
def test_counts_do_not_leak_between_texts(texts):
    counts = text_statistics.count(pa.array(texts))
    assert list(zip(*(counts[name] for name in BASE_COUNTS))) == list(
        map(base_counts, texts)
    )


def test_computes_additional_counts():
    counts = text_statistics.count(pa.array(["Hi Hi there 42!?\n\n| The end.", ""]))
    additional_names = [
        name for name in text_statistics.COUNTS if name not in BASE_COUNTS
    ]
    assert [counts[name].tolist() for name in additional_names] == [
        [n, 0] for n in (2, 6, 1, 4, 5, 3, 2, 2, 1)
    ]


def test_lasso_selects_informative_features():
    rng = np.random.default_rng(1)
    features = (rng.random((6000, 30)) < 0.5).astype(float)
    labels = rng.random(6000) < sigmoid(-1 + 2 * features[:, 3] - 1.5 * features[:, 7])
    intercept, weights = fit_logistic(features, labels)
    assert (intercept, weights[3], weights[7]) == pytest.approx((-1, 2, -1.5), abs=0.4)
    assert np.flatnonzero(fit_logistic(features, labels, lasso=60)[1]).tolist() == [
        3,
        7,
    ]


def test_sampling_limits_rows_and_skips_invalid_labels(spark):
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 5),
        (None, 1),
        (4, 0),
        (99, 1),
    ]
    docs_df = make_documents(spark, "abcdef")
    labels_df = make_df(spark, LABELS_SCHEMA, label_rows)
    assert_rows(
        sample_labelled_documents(docs_df, labels_df, "quality", 9),
        [(0, "a", 1), (4, "e", 0)],
    )
    assert sample_labelled_documents(docs_df, labels_df, "quality", 1).count() == 1


class TestRuleEnsemble:
    def test_rules_compile_into_one_expression(self, spark):
        rule = Condition("n_words", True, 1), Condition("symbols_per_word", False, 0.5)
        model = RuleEnsemble(-1.0, {rule: 3.0, rule[:1]: -0.5})
        rows = [(0, "a #"), (1, "# #"), (2, "a"), (3, None)]
        scored_df = score_quality(make_df(spark, DOCUMENTS_SCHEMA, rows), model)
        scores = [row.quality_score for row in scored_df.collect()]
        assert scores == pytest.approx(sigmoid(np.array([1.5, -1.5, -1, -1])))
        assert "Exchange" not in get_physical_plan(scored_df)
        assert "+3.000 if n_words > 1 and symbols_per_word <= 0.5" in str(model)

    def test_detects_held_out_low_quality_documents(self, spark, large_data_dir):
        scores_df = queries.quality_scores(spark, large_data_dir)
        assert held_out_f1(spark, scores_df, large_data_dir, "quality", 0) > 0.97

    @pytest.mark.parametrize(("marks", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
    def test_handles_edge_case_rows_with_empty_or_single_class_labels(
        self, spark, marks, score
    ):
        rows = [*enumerate(EDGE_CASE_TEXTS), (1, ""), (None, generate_text(60_000, 1))]
        docs_df = with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
        model = train_rule_ensemble(docs_df, make_df(spark, LABELS_SCHEMA, marks))
        scored_df = score_quality(docs_df, model).select(
            "doc_id", "quality_score", "score"
        )
        assert_rows(scored_df, [(doc_id, score, "mine") for doc_id, _ in rows])
        assert score_quality(docs_df.limit(0), model).count() == 0


class TestIsolationForest:
    def test_outliers_have_high_anomaly_scores(self):
        features = np.random.default_rng(1).normal(size=(1000, 3))
        features[:10, 1] += 12
        scores = fit_isolation_forest(features, 50, 256).scores(features)
        assert scores[:10].min() > np.quantile(scores[10:], 0.99)
        for n_rows in (0, 1, 40):
            assert fit_isolation_forest(np.ones((n_rows, 3)), 5, 16).scores(
                features
            ) == pytest.approx(0.5)

    def test_quality_rules_query_matches_reference_counts_and_labels(
        self, spark, large_data_dir
    ):
        result_df = queries.quality_rule_verdicts(spark, large_data_dir)
        rows_by_id = collect_by_id(result_df)
        for row in spark.read.parquet(f"{large_data_dir}/documents.parquet").take(1500):
            n_words, *_, n_repeat_words = counts = base_counts(row.text)
            assert rows_by_id[row.doc_id][1:7] == (
                *counts,
                n_words < 20 or 100 * n_repeat_words > 30 * n_words,
            )
        assert not any(row.kept and row.base_failed for row in rows_by_id.values())
        predictions_df = result_df.filter("NOT base_failed").withColumns(
            {"held_out": in_fold(0, 5), "predicted": col("kept").cast("int")}
        )
        assert held_out_f1(spark, predictions_df, large_data_dir, "quality", 0) > 0.95

    def test_handles_edge_case_rows_without_labels(self, spark):
        rows = [
            *enumerate(EDGE_CASE_TEXTS),
            *2 * [(None, generate_text(60_000, 1))],
            (9, generate_text(19, 2)),
        ]
        docs_df = with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
        labels_df = make_df(spark, LABELS_SCHEMA, [])
        result_df = apply_quality_rules(docs_df, labels_df).select(
            "doc_id", "kept", "anomaly_threshold"
        )
        assert_rows(
            result_df,
            [(doc_id, doc_id is None, DEFAULT_THRESHOLD) for doc_id, _ in rows],
        )
        assert apply_quality_rules(docs_df.limit(0), labels_df).count() == 0
