"""Tests for language identification on held-out texts."""

from clubmart.llm import queries
from clubmart.llm.language import (
    identify_languages,
    keep_identified,
    train_language_model,
)
from tests.llm.support import make_documents, generate_text, with_clashing_columns
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_rows,
    collect_multiset,
    make_df,
    get_physical_plan,
    settings,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Alphabets for synthetic languages. The first three differ in one letter only.
ALPHABETS = {
    "da": "aeiklnrstø",
    "nb": "aeiklnrstå",
    "sv": "aeiklnrstö",
    "ru": "аеиклнрст",
    "xx": "bdgou",
}


def test_distinguishes_similar_languages_within_a_family(spark):
    rows = [
        (0, generate_text(40, seed, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(90)
    ]
    model = train_language_model(
        make_df(spark, LABELLED_SCHEMA, rows + 900 * rows[:1]), max_rows=200
    )
    assert {family.name: len(family.duels) for family in model.families} == {
        "germanic": 3,
        "slavic": 0,
        "xx": 0,
    }

    texts = [generate_text(30, 99, alphabet).upper() for alphabet in ALPHABETS.values()]
    texts.append(
        generate_text(300, 1, ALPHABETS["xx"])
        + generate_text(40_000, 2, ALPHABETS["ru"])
    )
    docs_df = make_documents(spark, texts)
    predictions_df = identify_languages(docs_df, model).select("doc_id", "lang_pred")
    assert_rows(predictions_df, enumerate([*ALPHABETS, "ru"]))
    russian_df = keep_identified(docs_df, model, ["ru"])
    assert get_physical_plan(russian_df).count("ArrowEvalPython") == 1
    assert_rows(russian_df.select("doc_id"), [(3,), (5,)])


def test_model_is_independent_of_partitioning(spark):
    rows = [
        (0, generate_text(20, seed, ALPHABETS[lang]), lang)
        for lang in ("da", "nb")
        for seed in range(60)
    ]
    docs_df = make_df(spark, LABELLED_SCHEMA, rows)

    def fit_weights(df):
        (family,) = train_language_model(df, max_rows=50).families
        return family.duels[0, 1].weights.tolist()

    single_partition_weights = fit_weights(docs_df.coalesce(1))
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert fit_weights(docs_df.repartition(5)) == single_partition_weights


def test_handles_edge_case_rows_with_single_language_or_empty_model(spark):
    rows = [
        (None, "a", "en"),
        *2 * [(1, "語", None)],
        (2, None, "fr"),
        (3, "", "fr"),
        (4, "1 €😀", "de"),
    ]
    docs_df = with_clashing_columns(make_df(spark, LABELLED_SCHEMA, rows))
    english_model = train_language_model(docs_df)
    empty_model = train_language_model(docs_df.limit(0))
    predictions_df = identify_languages(docs_df, english_model).select(
        "lang_pred", "lang_score", "score"
    )
    assert_rows(predictions_df, 3 * [("en", 1.0, "mine")] + 3 * [("und", 0.0, "mine")])
    assert_rows(
        identify_languages(docs_df, empty_model).select("lang_pred"), 6 * [("und",)]
    )
    for model in (english_model, empty_model):
        assert collect_multiset(keep_identified(docs_df, model)) == collect_multiset(
            docs_df.filter("nvl(doc_id, 1) = 1")
        )
    assert identify_languages(docs_df.limit(0), english_model).count() == 0


def test_accuracy_on_held_out_documents(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows = (
        queries.predicted_languages(spark, data_dir).join(docs_df, "doc_id").collect()
    )
    assert len(rows) == docs_df.count()
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(is_correct) > 250
    assert sum(is_correct) > 0.98 * len(is_correct)
