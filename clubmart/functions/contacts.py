"""Validation and masking of email addresses and mobile numbers."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    endswith,
    instr,
    lit,
    right,
    substring_index,
    when,
)

from clubmart.functions.text import is_digits, normalize_text

# Allowed email suffixes and the required mobile number length.
EMAIL_ENDINGS = (".com", ".net")
MOBILE_DIGITS = 8


def valid_mobile(mobile_no: Column | str, digits: int = MOBILE_DIGITS) -> Column:
    """Check whether the trimmed number is exactly ``digits`` ASCII digits; false for null."""
    return is_digits(normalize_text(mobile_no), digits)


def valid_email(email: Column | str, endings: Sequence[str] = EMAIL_ENDINGS) -> Column:
    """Check whether the address has text before the first '@' and ends with an allowed suffix.

    The address is not normalised, so case and trailing whitespace matter. Returns false for null.
    """
    has_allowed_suffix = reduce(
        or_, (endswith(email, lit(suffix)) for suffix in endings)
    )
    return coalesce(has_allowed_suffix & (instr(email, "@") > 1), lit(False))


def mask_email(email: Column) -> Column:
    """Mask everything except the domain after the last '@'."""
    domain = when(email.contains("@"), substring_index(email, "@", -1))
    return concat_ws("@", lit("***"), domain)


def mask_mobile(mobile_no: Column) -> Column:
    """Mask all but the last two characters, using a fixed-width mask to hide the length."""
    return concat(lit("******"), right(mobile_no, lit(2)))
