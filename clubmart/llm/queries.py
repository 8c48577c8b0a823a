"""Queries that run the corpus operators on a directory of tables, one result row per input row.

Queries that train a model hold out a fixed fold of the documents, so the scores can be evaluated
against unseen labels.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from clubmart.llm.columns import encode_utf8
from clubmart.llm.decontamination import find_contamination
from clubmart.llm.isolation_forest import apply_quality_rules
from clubmart.llm.language import identify_languages, train_language_model
from clubmart.llm.learning import in_fold
from clubmart.llm.main_text import extract_main_text
from clubmart.llm.minhash import SimilarityConfig
from clubmart.llm.near_duplicates import near_duplicate_groups
from clubmart.llm.packing import pack_pieces
from clubmart.llm.repeated_passages import remove_repeated_passages
from clubmart.llm.rule_ensemble import score_quality, train_rule_ensemble
from clubmart.llm.tokens import token_pieces, tokenizer_file
from clubmart.llm.toxicity import score_toxicity, train_toxicity
from clubmart.sources.tables import table_path

MIN_QUALITY_SCORE = 0.3
MIN_TOXIC_SCORE = 0.5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``pages`` with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good quality, using a sparse rule ensemble."""
    texts = _read_texts(spark, data_dir)
    model = train_rule_ensemble(texts, _read_training_labels(spark, data_dir))
    return score_quality(texts, model).select(
        *_prediction_columns("quality_score", MIN_QUALITY_SCORE)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic, along with its toxic passages."""
    texts = _read_texts(spark, data_dir)
    scored = score_toxicity(
        texts, train_toxicity(texts, _read_training_labels(spark, data_dir))
    )
    return scored.select(
        *_prediction_columns("toxicity", MIN_TOXIC_SCORE), "toxic_passages"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the fixed rules and isolation forest."""
    evaluated = apply_quality_rules(
        _read_texts(spark, data_dir), _read_training_labels(spark, data_dir)
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly_score"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals when each 100-byte substring keeps only its first occurrence."""
    n_bytes = length(encode_utf8("text")).cast("long")
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        "removed_spans",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    similarity = SimilarityConfig(shingle_words=3, threshold=0.85)
    return near_duplicate_groups(_read_texts(spark, data_dir), similarity)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return their positions and checksums."""
    pieces = token_pieces(_read_texts(spark, data_dir), tokenizer_file())
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the two thirds that are not held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(1, folds=3)
    model = train_language_model(documents.filter(~held_out))
    return identify_languages(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
        "lang_family",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return in_fold(0, folds=5)


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())


def _prediction_columns(score_col: str, threshold: float) -> list[Column]:
    return [
        col("doc_id"),
        _is_held_out().alias("held_out"),
        col(score_col).alias("score"),
        (col(score_col) >= threshold).cast("int").alias("predicted"),
    ]
