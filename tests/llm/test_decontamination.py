"""Tests for benchmark decontamination against a brute-force n-gram comparison."""

import hashlib
import random
import re

import pytest

from clubmart.llm import queries
from clubmart.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_multiset, make_df, get_physical_plan

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_contamination(texts, items, window_words=10):
    item_ids_by_ngram = {}
    for item_id, item_text in items:
        words = tokenize(item_text)
        for start in range(max(len(words) - window_words + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window_words]), set()
            ).add(item_id)
    for text in texts:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("max_states", [1_000_000, 150])
def test_finds_overlapping_ngrams_with_single_or_multiple_automata(spark, max_states):
    rng = random.Random(1)

    def random_text(n_words):
        return "".join(
            rng.choice(["a ", "B, ", "É_", "é\n", "ab-", "7 "]) for _ in range(n_words)
        )

    items = [(item_id, random_text(rng.randint(2, 7))) for item_id in range(5, 14)]
    items += [items[0], (None, random_text(5)), (20, None), (21, " ... "), (22, "ONE")]
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng.randint(0, 90)) for _ in range(60)),
        random_text(5_000),
    ]
    docs_df = make_documents(spark, texts)
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, items)
    rows_by_id = collect_by_id(
        find_contamination(docs_df, benchmark_df, window_words=4, max_states=max_states)
    )
    for doc_id, expected in enumerate(brute_force_contamination(texts, items, 4)):
        row = rows_by_id[doc_id]
        assert (row.n_words, row.n_hit, row.item_ids) == expected
        assert row.contaminated == (row.n_hit > 0)
        words = tokenize(row.text)
        for span, next_span in zip(row.spans, [*row.spans[1:], None]):
            passage = row.text[span.start : span.end]
            assert tokenize(passage) == words[span.first_word : span.end_word]
            assert next_span is None or span.end_word < next_span.first_word


def test_questions_and_answers_are_found_at_their_original_offsets(spark):
    benchmark_df = make_df(
        spark,
        "item_id string, question string, answer string",
        [("q", "Who am I?", "Nobody, sir")],
    )
    text = (
        "😀 -- WHO,\n am   i?! " + generate_text(60_000, 1) + " nobody sir, nobody sirs"
    )
    result_df = find_contamination(
        make_df(spark, DOCUMENTS_SCHEMA, [(1, text)]),
        benchmark_df,
        ["question", "answer"],
    )
    assert [text[span.start : span.end] for span in result_df.first().spans] == [
        "WHO,\n am   i",
        "nobody sir",
    ]
    assert (
        get_physical_plan(result_df.filter("contaminated")).count("ArrowEvalPython")
        == 1
    )


def test_preserves_clean_rows_and_clashing_columns(spark):
    rows = [(None, "fine"), (1, "fine"), (1, "fine"), (2, None), (3, "a leak here")]
    docs_df = with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, [(1, "Leak")])
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_multiset(clean_df) == collect_multiset(
        docs_df.filter("doc_id IS DISTINCT FROM 3")
    )
    assert (
        find_contamination(docs_df, benchmark_df.limit(0))
        .filter("NOT contaminated")
        .count()
        == 5
    )
    assert drop_contaminated(docs_df.limit(0), benchmark_df).count() == 0


def test_contamination_query_matches_brute_force(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet").collect()
    rows_by_id = collect_by_id(queries.benchmark_contamination(spark, data_dir))
    for row, (n_words, n_hit, item_ids) in zip(
        docs, brute_force_contamination([row.text for row in docs], items)
    ):
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert rows_by_id[row.doc_id][1:6] == (
            n_words,
            n_hit,
            len(item_ids),
            digest,
            n_hit > 0,
        )
    assert any(row.contaminated for row in rows_by_id.values())
