"""Running array code over a text column, a bounded number of bytes at a time."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from clubmart.llm.workers import release_memory

# Array code needs several times the memory of its text, and is fastest while that stays in cache.
CHUNK_BYTES = 1 << 18


class TextBytes(NamedTuple):
    """Texts laid end to end: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray


def to_text_bytes(texts: pa.Array) -> TextBytes:
    """View the bytes of a string or binary array, in which a null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data or b"", np.uint8)
    return TextBytes(data[bounds[0] : bounds[-1]], bounds - bounds[0])


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Cut bytes at the given bounds without copying them."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return where each of the parts with these sizes starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with these starts and sizes."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return, for each element of the parts with these sizes, the number of its part."""
    return np.repeat(np.arange(len(sizes)), sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Flag the first element of each run of equal neighbours."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return is_first


def chunk_bounds(starts: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Gather the elements whose ascending ``starts`` fall into one stretch of ``size``."""
    return pairwise([*np.flatnonzero(run_starts(starts // size)).tolist(), len(starts)])


def make_text_udf(
    schema: str, apply: Callable[[pa.Array], dict | list]
) -> Callable[..., Column]:
    """Make a column function that maps each text to a struct with the fields of ``schema``.

    ``apply`` gets a chunk of texts, and returns either one array for each field or a list with one
    tuple for each text.
    """
    fields = StructType.fromDDL(schema)
    struct = to_arrow_type(fields)

    def as_struct(result: dict | list) -> pa.Array:
        if isinstance(result, list):
            return pa.array(result, struct)
        columns = [pa.array(result[field.name]).cast(field.type) for field in struct]
        return pa.StructArray.from_arrays(columns, fields=list(struct))

    def over_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = chunk_bounds(to_text_bytes(texts).bounds[:-1], CHUNK_BYTES)
            results = [as_struct(apply(texts[first:end])) for first, end in chunks]
            yield pa.concat_arrays(results or [as_struct([])])
        release_memory()

    return arrow_udf(over_texts, fields)
