"""Tests for the corpus pipeline on synthetic documents with defects targeting each stage."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from clubmart.llm.tokens import tokenizer_file
from clubmart.scratch import scratch_table
from tests.llm.support import generate_text, with_clashing_columns
from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, corpus_dir, rows, benchmark_items):
    docs_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, lang, None, None) for doc_id, text, lang in rows],
    )
    with_clashing_columns(docs_df).write.parquet(f"{corpus_dir}/documents.parquet")
    make_df(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_applies_every_stage_and_preserves_clean_text(spark, tmp_path):
    passage = generate_text(60, 1)
    question = generate_text(12, 2)
    original = generate_text(200, 3)
    clean_texts = {
        None: generate_text(30, 4),
        1: original,
        2: f"{generate_text(90, 5)}[{passage}]",
        3: generate_text(20_000, 6),
    }
    rows = [(doc_id, text, "en") for doc_id, text in clean_texts.items()]
    rows += [(1, original, "en"), (4, None, None), (5, "", "en"), (6, "12 + 34", "en")]
    rows += [
        (7, f"{original} again", None),
        (8, f"{generate_text(90, 7)}({passage})", "en"),
    ]
    rows += [(9, f"{generate_text(50, 8)} {question.upper()}", "en")]
    corpus_dir = write_corpus(spark, tmp_path, rows, [(1, question), (None, None)])

    token_ids_by_doc = {}
    for piece in corpus_pipeline.run(spark, corpus_dir).orderBy("piece").collect():
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(tokenizer_file())
    decoded_texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert decoded_texts == clean_texts | {8: f"{generate_text(90, 7)}()"}


def test_preserves_schema_of_empty_input_until_last_stage(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, [], [])
    docs_df = input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = scratch_table(stage(spark, docs_df, corpus_dir))
    assert docs_df.count() == 0
