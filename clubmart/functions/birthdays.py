"""Mixed-format birth date parsing and age calculation."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat_ws,
    dayofmonth,
    lit,
    month,
    nullif,
    regexp_replace,
    substring,
    when,
    year,
)

from clubmart.functions.text import SPACE

# Accepted formats. When the year is last, slashes mean month first and dashes mean day first.
BIRTHDAY_FORMATS = ("Y-M-D", "Y/M/D", "M/D/Y", "D-M-Y")

# Applicants must have reached the minimum age by the cutoff date.
MINIMUM_AGE = 18
AGE_CUTOFF = date(2022, 1, 1)

_PART_PATTERNS = {
    "Y": "((?!0000)[0-9]{4})",
    "M": "(1[0-2]|0?[1-9])",
    "D": "([12][0-9]|3[01]|0?[1-9])",
}


def parse_birthday(
    text: Column | str, formats: Sequence[str] = BIRTHDAY_FORMATS
) -> Column:
    """Parse a date with the first matching format; null if none matches or the date is invalid.

    In a format, Y matches four ASCII digits, and M and D match one or two. Leading and trailing
    whitespace is ignored.
    """
    if any(fmt.count(part) != 1 for fmt in formats for part in _PART_PATTERNS):
        raise ValueError(f"Every format needs one Y, one M and one D: {formats}")
    format_patterns = (
        "".join(_PART_PATTERNS.get(s, re.escape(s)) for s in fmt) for fmt in formats
    )
    pattern = rf"(?s)\A{SPACE}*+(?:{'|'.join(format_patterns)}|.*+){SPACE}*+\z"

    # Capture groups of unmatched formats are empty, so a single replacement handles every format.
    groups = list(
        enumerate((s for fmt in formats for s in fmt if s in _PART_PATTERNS), 1)
    )
    iso_template = "-".join(
        "".join(f"${n}" for n, symbol in groups if symbol == part) for part in "YMD"
    )
    return nullif(regexp_replace(text, pattern, iso_template), lit("--")).try_cast(
        "date"
    )


def parse_compact_date(text: Column) -> Column:
    """Parse an eight-digit YYYYMMDD date; null for any other input."""
    parts = substring(text, 1, 4), substring(text, 5, 2), substring(text, 7, 2)
    return when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), concat_ws("-", *parts)).try_cast(
        "date"
    )


def is_of_age(
    birthday: Column, as_of: date = AGE_CUTOFF, min_age: int = MINIMUM_AGE
) -> Column:
    """Check whether a person is at least ``min_age`` years old on ``as_of``; false for null.

    Subtracting the years from ``as_of``, rather than adding them to the birthday, treats
    29 February as 1 March in non-leap years.
    """
    return coalesce(birthday <= add_months(lit(as_of), -12 * min_age), lit(False))


def age_on(birthday: Column | str, as_of: date) -> Column:
    """Return the age in completed years on ``as_of``."""
    is_before_birthday = (
        month(birthday) * 100 + dayofmonth(birthday) > as_of.month * 100 + as_of.day
    )
    return as_of.year - year(birthday) - is_before_birthday.cast("int")
