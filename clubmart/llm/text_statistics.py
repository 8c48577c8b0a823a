"""Text counts and ratios used to define and train quality rules.

Words are delimited by ASCII whitespace, and lines by line feeds.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, lit

from clubmart.llm.batches import (
    TextBytes,
    sizes_to_offsets,
    parent_indices,
    run_starts,
    to_text_bytes,
    make_text_udf,
)
from clubmart.llm.columns import valid_text
from clubmart.llm.words import (
    GOLDEN_RATIO_64,
    LETTERS,
    Words,
    byte_class,
    hash_ranges,
    hash_windows,
    hash_words,
    split_words,
)

REPEAT_WINDOW_WORDS = 8

COUNTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines that have a word and equal an earlier line",
    "n_repeat_words": "words in any window of eight words that the text has more than once",
    "n_lines": "lines that have a word",
    "n_distinct_words": "different words",
    "n_echoes": "words that equal the word before",
    "n_short_words": "words of at most three bytes",
    "n_lettered_words": "words that have a letter",
    "n_capitals": "letters A to Z",
    "n_digits": "digits 0 to 9",
    "n_exclamations": "exclamation and question marks",
    "n_stops": "words that end in a full stop",
}

# Maps each ratio to its (numerator, denominator). For prose, all ratios lie between 0 and 1.
RATIOS = {
    "words_per_char": ("n_words", "word_chars"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_lines_per_word": ("n_dup_lines", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "lines_per_word": ("n_lines", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "echo_share": ("n_echoes", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "lettered_word_share": ("n_lettered_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
}

_COUNTED_BYTES = {
    "n_spaces": byte_class(b" \t\n\v\f\r"),
    "n_symbols": byte_class(b"#*$%&|<>"),
    "n_capitals": byte_class(bytes(range(ord("A"), ord("Z") + 1))),
    "n_digits": byte_class(b"0123456789"),
    "n_exclamations": byte_class(b"!?"),
}


def text_counts(text: Column | str) -> Column:
    """Return a struct with the ``COUNTS`` of the full text. All counts are zero for null text."""
    schema = ", ".join(f"{name} long" for name in COUNTS)
    return make_text_udf(schema, count)(valid_text(text))


def statistic(name: str) -> Column:
    """Compute one of the ``RATIOS`` or ``COUNTS`` from count columns, treating 0 / 0 as 0."""
    if name in COUNTS:
        return col(name).cast("double")
    numerator, denominator = RATIOS[name]
    return col(numerator) / greatest(denominator, lit(1))


def count(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``COUNTS`` of non-null strings. Words and lines are compared by 64-bit hash."""
    text_bytes = to_text_bytes(texts)
    words = split_words(text_bytes)
    n_words = np.diff(words.bounds)
    word_text_idx = parent_indices(n_words)
    # Salt with the text index so that hashes only match within the same text.
    hashes = hash_words(words) + word_text_idx.view(np.uint64) * GOLDEN_RATIO_64

    def count_words_where(mask: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(mask)[words.bounds])

    bin_idx = parent_indices(np.diff(text_bytes.bounds)) * 256 + text_bytes.data
    histograms = np.bincount(bin_idx, minlength=256 * len(texts)).reshape(-1, 256)
    counts = {
        name: histograms[:, mask].sum(axis=1) for name, mask in _COUNTED_BYTES.items()
    }
    n_lines, n_distinct_lines = _count_lines(text_bytes, words, word_text_idx)
    return counts | {
        "n_words": n_words,
        "word_chars": pc.utf8_length(texts).to_numpy() - counts["n_spaces"],
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": count_words_where(
            _in_repeated_window(hashes, words.bounds[1:][word_text_idx])
        ),
        "n_lines": n_lines,
        "n_distinct_words": _count_distinct(hashes, word_text_idx, len(texts)),
        "n_echoes": count_words_where(~run_starts(hashes)),
        "n_short_words": count_words_where(words.sizes <= 3),
        "n_lettered_words": count_words_where(
            np.logical_or.reduceat(LETTERS.take(words.data), words.starts)
        ),
        "n_stops": count_words_where(
            words.data[words.starts + words.sizes - 1] == ord(".")
        ),
    }


def _count_distinct(hashes: np.ndarray, text_idx: np.ndarray, texts: int) -> np.ndarray:
    order = np.argsort(hashes)
    return np.bincount(text_idx[order[run_starts(hashes[order])]], minlength=texts)


def _count_lines(
    text_bytes: TextBytes, words: Words, word_text_idx: np.ndarray
) -> tuple:
    newlines = np.flatnonzero(text_bytes.data == ord("\n"))
    starts = np.sort(np.concatenate([text_bytes.bounds[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([text_bytes.bounds[1:], newlines]))
    first_word = np.searchsorted(words.starts, starts)
    has_word = first_word < np.searchsorted(words.starts, ends)
    line_text_idx = word_text_idx[first_word[has_word]]
    n_texts = len(text_bytes.bounds) - 1
    hashes = hash_ranges(text_bytes.data, starts[has_word], (ends - starts)[has_word])
    hashes += line_text_idx.view(np.uint64) * GOLDEN_RATIO_64
    return np.bincount(line_text_idx, minlength=n_texts), _count_distinct(
        hashes, line_text_idx, n_texts
    )


def _in_repeated_window(hashes: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(np.arange(len(hashes)) + REPEAT_WINDOW_WORDS <= text_ends)
    window_hashes = hash_windows(hashes, REPEAT_WINDOW_WORDS)[starts]
    sorted_hashes = np.sort(window_hashes)
    is_repeated = pc.is_in(
        window_hashes, pa.array(sorted_hashes[~run_starts(sorted_hashes)])
    )
    starts = starts[is_repeated.to_numpy(zero_copy_only=False)]
    coverage_deltas = np.zeros(len(hashes) + 1, np.int8)
    coverage_deltas[starts] += 1
    coverage_deltas[starts + REPEAT_WINDOW_WORDS] -= 1
    return coverage_deltas[:-1].cumsum() > 0
