"""Vectorized word splitting and 64-bit hashing of words and word n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clubmart.llm.batches import (
    TextBytes,
    sizes_to_offsets,
    concat_ranges,
    to_text_bytes,
)

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# BYTE_MASKS[n] keeps the first n bytes (0 to 8) of a little-endian 64-bit integer.
BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(members: bytes) -> np.ndarray:
    """Build a boolean lookup table that is true for the given bytes."""
    return np.isin(np.arange(256), list(members))


LOWER_ASCII = np.frombuffer(bytes(range(256)).lower(), np.uint8)
NOT_SPACE = ~byte_class(b" \t\n\v\f\r")
# Every byte of a non-ASCII character counts as a letter.
LETTERS = np.array([value > 127 or chr(value).isalpha() for value in range(256)])
LETTERS_AND_DIGITS = LETTERS | byte_class(b"0123456789")


class Words(NamedTuple):
    """Words as byte ranges of ``data``. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray


def lower_ascii(texts: pa.Array) -> TextBytes:
    """Return the text bytes with only ASCII letters lowercased."""
    data, bounds = to_text_bytes(texts)
    return TextBytes(LOWER_ASCII.take(data), bounds)


def lower_unicode(texts: pa.Array) -> TextBytes:
    """Return the text bytes with all Unicode letters lowercased."""
    return to_text_bytes(pc.utf8_lower(texts))


def split_words(texts: TextBytes, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """Split texts into maximal runs of ``word_bytes``. Words never cross text boundaries."""
    is_word_byte = np.append(word_bytes.take(texts.data), False)
    is_continuation = np.append(False, is_word_byte[1:] & is_word_byte[:-1])
    is_continuation[texts.bounds] = False
    starts = np.flatnonzero(is_word_byte & ~is_continuation)
    sizes = np.flatnonzero(is_word_byte[:-1] & ~is_continuation[1:]) + 1 - starts
    return Words(texts.data, starts, sizes, np.searchsorted(starts, texts.bounds))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_int_view(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return a strided view with one integer at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=1)


def hash_ranges(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash variable-length byte ranges in 8-byte blocks."""
    n_blocks = sizes // 8 + 1
    offsets = 8 * concat_ranges(0, n_blocks)
    remaining = np.repeat(sizes, n_blocks) - offsets
    blocks = (
        sliding_int_view(data)[np.repeat(starts, n_blocks) + offsets]
        & BYTE_MASKS[np.minimum(remaining, 8)]
    )
    block_hashes = mix64(
        mix64(blocks) + (remaining + 1).view(np.uint64) * GOLDEN_RATIO_64
    )
    return np.add.reduceat(block_hashes, sizes_to_offsets(n_blocks)[:-1])


def hash_words(words: Words) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return hash_ranges(words.data, words.starts, words.sizes)


def hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` words starting at each word, truncated at the end of the array."""
    window_hashes = word_hashes.copy()
    for step in range(1, width):
        window_hashes[:-step] = (
            window_hashes[:-step] * GOLDEN_RATIO_64 + word_hashes[step:]
        )
    return mix64(window_hashes)
