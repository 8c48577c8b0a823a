"""Task-local steps of the depth-limited suffix sort.

A window is the first ``width`` bytes of a suffix. Its anchor (minimizer) is its lowest-hashing
substring of a third of that length, so equal windows have equal anchors. Adjacent windows usually
share an anchor and are shuffled as a single run whose bytes are stored once.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from clubmart.llm.batches import (
    TextBytes,
    sizes_to_offsets,
    chunk_bounds,
    parent_indices,
    concat_ranges,
    run_starts,
)
from clubmart.llm.words import BYTE_MASKS, GOLDEN_RATIO_64, sliding_int_view, mix64

# Maximum windows per slice and per run. Longer texts are processed in overlapping slices, and
# longer runs are split.
_SLICE_WINDOWS = 1 << 15
_RUN_WINDOWS = 1 << 10
_POSITION_MASK = np.uint64((1 << 24) - 1)


class Runs(NamedTuple):
    """Runs of ``size`` consecutive windows sharing an anchor, at byte offset ``start`` of a text."""

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    # True if the anchor repeats within the run, so the run itself may contain duplicate windows.
    is_periodic: np.ndarray


def split_into_anchored_runs(texts: TextBytes, width: int) -> Iterator[Runs]:
    """Split the windows of each text into runs. Run boundaries do not depend on other texts."""
    text_idx, offsets, sizes = _split_ranges(
        np.maximum(np.diff(texts.bounds) - width + 1, 0), _SLICE_WINDOWS
    )
    starts = texts.bounds[text_idx] + offsets
    ends = starts + sizes + width - 1
    for chunk_start, chunk_end in chunk_bounds(
        sizes_to_offsets(ends - starts)[:-1], _SLICE_WINDOWS
    ):
        slices = zip(
            starts[chunk_start:chunk_end], ends[chunk_start:chunk_end], strict=True
        )
        data = np.concatenate([texts.data[start:end] for start, end in slices])
        runs = _slices_to_runs(data, sizes[chunk_start:chunk_end], width)
        slice_idx = chunk_start + runs.text
        yield runs._replace(
            text=text_idx[slice_idx], start=offsets[slice_idx] + runs.start
        )


def find_first_occurrences(
    runs: TextBytes, buckets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the first occurrences of distinct windows as (run index, offset, size) ranges.

    Runs in the same bucket must be contiguous and in corpus order.
    """
    sizes = np.diff(runs.bounds) - width + 1
    suffixes = concat_ranges(runs.bounds[:-1], sizes)
    group_ids = np.repeat(np.cumsum(run_starts(buckets), dtype=np.uint64), sizes)
    is_first = np.zeros(len(runs.data) + 1, bool)
    is_first[suffixes] = True
    suffixes, group_ids = find_equal_suffixes(runs.data, suffixes, group_ids, width)
    is_first[suffixes[~run_starts(group_ids)]] = False

    is_continuation = np.append(False, is_first[1:] & is_first[:-1])
    is_continuation[runs.bounds] = False
    starts = np.flatnonzero(is_first & ~is_continuation)
    ends = np.flatnonzero(is_first[:-1] & ~is_continuation[1:]) + 1
    run_idx = np.searchsorted(runs.bounds, starts, "right") - 1
    return run_idx, starts - runs.bounds[run_idx], ends - starts


def find_equal_suffixes(
    data: np.ndarray, suffixes: np.ndarray, group_ids: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix sort suffixes by their first ``depth`` bytes within ascending ``group_ids``.

    Each pass refines the groups by the next digit, most significant first. A digit has as many
    bytes as fit into 64 bits alongside the group id. Singleton groups are dropped after each pass.
    Returns the remaining groups of duplicate windows, each in its original order.
    """
    digit_view = sliding_int_view(data, ">u8")
    sorted_bytes = 0
    while sorted_bytes < depth and len(suffixes):
        digit_bytes = min(
            depth - sorted_bytes, (63 - int(group_ids[-1]).bit_length()) // 8
        )
        digits = digit_view[sorted_bytes:][suffixes] >> (64 - 8 * digit_bytes)
        keys = group_ids << (8 * digit_bytes) | digits
        order = np.argsort(keys, kind="stable")
        is_group_start = run_starts(keys[order])
        has_duplicate = ~(is_group_start & np.append(is_group_start[1:], True))
        suffixes = suffixes[order[has_duplicate]]
        group_ids = np.cumsum(is_group_start[has_duplicate], dtype=np.uint64)
        sorted_bytes += digit_bytes
    return suffixes, group_ids


def _split_ranges(
    sizes: np.ndarray, max_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges into chunks of at most ``max_size``, returned as (range index, offset, size)."""
    n_chunks = -(-sizes // max_size)
    range_idx = parent_indices(n_chunks)
    offsets = max_size * concat_ranges(0, n_chunks)
    return range_idx, offsets, np.minimum(sizes[range_idx] - offsets, max_size)


def _slices_to_runs(data: np.ndarray, sizes: np.ndarray, width: int) -> Runs:
    anchor_bytes = max(width // 3, 1)
    hashes = _substring_hashes(data, anchor_bytes)
    # Pack the position into the low bits so the minimum key identifies the leftmost lowest hash.
    keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    min_keys = _sliding_minimum(keys, width - anchor_bytes + 1)

    slice_starts = sizes_to_offsets(sizes + width - 1)[:-1]
    is_new_anchor = run_starts(min_keys)
    is_new_anchor[slice_starts] = True
    starts = np.flatnonzero(is_new_anchor)
    slice_idx = np.searchsorted(slice_starts, starts, "right") - 1
    in_bounds = starts < (slice_starts + sizes)[slice_idx]
    starts = starts[in_bounds]
    slice_idx = slice_idx[in_bounds]
    anchors = mix64(hashes[min_keys[starts] & _POSITION_MASK]).view(np.int64)

    first_idx = np.flatnonzero(run_starts(anchors) | run_starts(slice_idx))
    is_periodic = np.diff(first_idx, append=len(starts)) > 1
    starts = starts[first_idx]
    slice_idx = slice_idx[first_idx]
    anchors = anchors[first_idx]
    ends = np.minimum(
        np.append(starts[1:], len(data)), (slice_starts + sizes)[slice_idx]
    )
    run_idx, offsets, run_sizes = _split_ranges(ends - starts, _RUN_WINDOWS)
    relative_starts = (starts - slice_starts[slice_idx])[run_idx] + offsets
    return Runs(
        slice_idx[run_idx],
        relative_starts,
        run_sizes,
        anchors[run_idx],
        is_periodic[run_idx],
    )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    span = min(length, 8)
    hashes = (
        sliding_int_view(data)[: len(data) - span + 1] & BYTE_MASKS[span]
    ) * GOLDEN_RATIO_64
    while span < length:
        step = min(span, length - span)
        prefix_hashes = hashes[:-step]
        hashes = (prefix_hashes ^ (prefix_hashes >> 32)) * GOLDEN_RATIO_64 + hashes[
            step:
        ]
        span += step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values
