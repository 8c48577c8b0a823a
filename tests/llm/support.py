"""Test helpers for generating synthetic text and small document DataFrames."""

import random

from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "\x00\x1c\x85\xa0 x\u2028y",
    "é😀É İß " * 3,
    "?! 12 ...",
]

# Names that the operators use for output or intermediate columns.
_CLASHING_NAMES = (
    "anchor bucket bytes cell cluster contaminated count cut key label lang_pred length n_words "
    "offset other_hits others rank score spans step toxicity variant kept_text"
).split()


def generate_text(num_words, seed, alphabet="abcdefghiklmnoprstu"):
    """Generate random words separated by spaces, punctuation and line breaks."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=num_words)
    return "".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) + separator
        for separator in separators
    ).strip()


def make_documents(spark, texts, num_partitions=3):
    """Create a documents DataFrame with sequential IDs from 0 and ``num_partitions`` partitions."""
    return make_df(spark, DOCUMENTS_SCHEMA, list(enumerate(texts))).repartition(
        num_partitions
    )


def with_clashing_columns(df):
    """Add columns, all set to "mine", whose names may collide with an operator's own columns."""
    names = [*_CLASHING_NAMES, "odd.name"]
    return df.select("*", *(lit("mine").alias(name) for name in names))


def collect_by_id(result):
    """Collect rows into a dict keyed by ``doc_id``, asserting that IDs are unique."""
    rows = result.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def held_out_f1(spark, result, data_dir, label_col, positive_label):
    """Compute the F1 score of ``predicted`` for ``positive_label`` on labelled held-out rows."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    pairs = (
        result.filter("held_out")
        .join(labels, "doc_id")
        .select("predicted", label_col)
        .collect()
    )
    true_positives = sum(
        predicted == label == positive_label for predicted, label in pairs
    )
    return (
        2
        * true_positives
        / sum(
            (predicted == positive_label) + (label == positive_label)
            for predicted, label in pairs
        )
    )
