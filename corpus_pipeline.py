"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last preserve their input columns, including any extra ones. Empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from clubmart.llm.decontamination import drop_contaminated
from clubmart.llm.language import keep_identified, train_language_model
from clubmart.llm.near_duplicates import drop_near_duplicates
from clubmart.llm.packing import pack_pieces
from clubmart.llm.queries import read_corpus_table
from clubmart.llm.repeated_passages import apply_passage_removal
from clubmart.llm.tokens import token_pieces, tokenizer_file
from clubmart.llm.workers import trigger_executor_gc
from clubmart.scratch import scratch_table, staging_area


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no ``lang`` language confidently."""
    return keep_identified(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (80% five-word shingle similarity)."""
    trigger_executor_gc(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each 100-byte substring and drop documents left empty."""
    trigger_executor_gc(spark)
    return apply_passage_removal(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token IDs, checksum and position in a packed 2,048-token sequence."""
    trigger_executor_gc(spark)
    chunks = token_pieces(docs, tokenizer_file())
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("language_id", filter_by_language),
    ("minhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing the output to Parquet between stages."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage_fn for _, stage_fn in STAGES)
    with staging_area(spark) as materialize:
        for stage_fn in filter_stages:
            docs = materialize(stage_fn(spark, docs, sf_dir))
        return scratch_table(final_stage(spark, docs, sf_dir))
