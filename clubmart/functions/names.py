"""Personal name parsing and membership ID generation."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    instr,
    lit,
    regexp_extract,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from clubmart.functions.text import single_spaced

# Leading titles and trailing degree or generational suffixes to strip from names.
HONORIFICS = ("mr", "mrs", "ms", "miss", "dr")
SUFFIXES = ("md", "dds", "dvm", "phd", "jr", "sr", "ii", "iii", "iv", "v")

ID_HASH_DIGITS = 5


def _build_word_pattern(words: Sequence[str]) -> str:
    """Build a regex matching any of ``words``, optional dots, then a space or the end of input."""
    alternatives = "|".join(map(re.escape, words)) or "(?!)"
    return rf"(?:{alternatives})\.*+(?: |\z)"


def strip_name_titles(
    name: Column | str,
    honorifics: Sequence[str] = HONORIFICS,
    suffixes: Sequence[str] = SUFFIXES,
) -> Column:
    """Collapse whitespace in a name and strip leading honorifics and trailing suffixes.

    Matching ignores ASCII case and trailing dots. A name containing only titles becomes ''.
    """
    # Skip the honorifics, then capture through the last non-suffix word. Possessive quantifiers
    # keep matching time linear in the length of the name.
    pattern = rf"(?is)\A(?:{_build_word_pattern(honorifics)})*+((?:.* )?(?!{_build_word_pattern(suffixes)})[^ ]++)"
    return regexp_extract(single_spaced(name), pattern, 1)


def split_name(cleaned_name: Column) -> tuple[Column, Column]:
    """Split the output of ``strip_name_titles`` into first and last name at the first space.

    Both parts are null if the name has fewer than two words.
    """
    space_pos = instr(cleaned_name, " ")
    first_name = when(space_pos > 0, substring_index(cleaned_name, " ", 1))
    last_name = when(space_pos > 0, substr(cleaned_name, space_pos + 1))
    return first_name, last_name


def membership_id(last_name: Column | str, birthday: Column | str) -> Column:
    """Build an ID from the last name and a hex prefix of the YYYYMMDD birthday's SHA-256 hash.

    People with the same last name and birthday get the same ID, so it is not a unique key.
    """
    return concat(
        last_name, lit("_"), substring(sha2(birthday, 256), 1, ID_HASH_DIGITS)
    )
