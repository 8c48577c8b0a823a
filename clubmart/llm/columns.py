"""Helpers for adding result columns to DataFrames with arbitrary schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
)

from clubmart.llm.workers import limit_arrow_batch_size


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def valid_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 so Python can decode the text; null becomes the empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    The struct is evaluated once per row, regardless of downstream projections or filters.
    """
    limit_arrow_batch_size(df.sparkSession)
    fields = inline(array(struct_col))
    passthrough_cols = df.drop(*df.select(fields).columns).columns
    return df.select(
        *("`" + name.replace("`", "``") + "`" for name in passthrough_cols), fields
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to a lowercase name until it does not collide with a column of ``df``."""
    while name in {column.lower() for column in df.columns}:
        name += "_"
    return name


def pack_extra_columns(documents_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, and pack all columns but ``text`` into struct ``others``."""
    return documents_df.select(
        "doc_id", "text", struct("*").dropFields("text").alias("others")
    )


def unpack_extra_columns(packed_df: DataFrame, documents_df: DataFrame) -> DataFrame:
    """Reverse ``pack_extra_columns``, restoring the original columns of ``documents_df``."""
    extra_struct = col("others")
    columns = (
        name if name == "text" else extra_struct[name].alias(name)
        for name in documents_df.columns
    )
    return packed_df.select(*columns)
