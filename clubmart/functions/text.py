"""Normalisation of user-entered text."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_like,
    regexp_replace,
    translate,
    trim,
    when,
)

# Matches a Unicode White_Space character or one of the separators U+001C to U+001F.
SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def normalize_text(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace; null becomes the empty string."""
    return coalesce(
        regexp_extract(text, rf"(?s)\A{SPACE}*+(.*(?!{SPACE}).)", 1), lit("")
    )


def single_spaced(text: Column | str) -> Column:
    """Trim the text and collapse each run of whitespace to one space; nulls are preserved."""
    return trim(regexp_replace(text, f"{SPACE}++", " "))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only A to Z, so distinct non-ASCII letters remain distinct."""
    text = col(text) if isinstance(text, str) else text
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # translate() is slow, and most addresses are already lowercase.
    return when(text.rlike("[A-Z]"), lowercased).otherwise(text)


def is_digits(text: Column | str, length: int) -> Column:
    """Check whether the text is exactly ``length`` ASCII digits; nulls are preserved."""
    return regexp_like(text, lit(rf"\A[0-9]{{{length}}}\z"))
