"""MinHash signatures, LSH banding, and sequential Bayesian verification of candidate pairs.

Verification follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012). It runs within a single task
on a bounded number of documents.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise
from math import comb

import numpy as np
import pyarrow as pa

from clubmart.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
)
from clubmart.llm.words import (
    Words,
    hash_windows,
    hash_words,
    lower_ascii,
    mix64,
    split_words,
)

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Each text is ASCII-lowercased, split on ASCII whitespace and turned into a set of shingles of
    ``shingle_words`` words. A shorter text is a single shingle. Two texts are near duplicates if
    their Jaccard similarity is at least ``threshold``. The ``miss_probability`` budget is split
    evenly between LSH banding of the ``hashes`` and pruning after each ``batch`` of them.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5
    hashes: int = 256
    batch: int = 32

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and self.shingle_words > 0):
            raise ValueError(
                "The threshold must lie in (0, 1], and a shingle needs a word"
            )
        if self.hashes % self.batch or self.band_miss(1) > self.miss_probability / 2:
            raise ValueError(
                "Give whole batches of hashes, enough for the miss probability"
            )

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def band_miss(self, band_rows: int) -> float:
        """Return the probability that a pair at the threshold shares no band of this size."""
        return (1 - self.threshold**band_rows) ** (self.hashes // band_rows)

    @cached_property
    def band_rows(self) -> int:
        """The largest (most selective) band size within the false-negative budget."""
        sizes = range(1, self.hashes + 1)
        return max(
            rows for rows in sizes if self.band_miss(rows) <= self.miss_probability / 2
        )

    def posterior(self, matches: int, compared: int) -> float:
        """Return the posterior probability that a pair meets the threshold, given its matches.

        Under a uniform prior, the similarity follows Beta(matches + 1, mismatches + 1). The tail
        of that distribution is a binomial sum.
        """
        trials, threshold = compared + 1, self.threshold
        return sum(
            comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
            for k in range(matches + 1)
        )

    @cached_property
    def matches_needed(self) -> list[int]:
        """The minimum cumulative hash matches needed to avoid pruning after each batch."""
        sample_sizes = range(self.batch, self.hashes + 1, self.batch)
        alpha = self.miss_probability / 2 / len(sample_sizes)
        return [
            next(
                (k for k in range(compared) if self.posterior(k, compared) >= alpha),
                compared,
            )
            for compared in sample_sizes
        ]

    @cached_property
    def multipliers(self) -> np.ndarray:
        """One odd 64-bit multiplier per hash function."""
        return mix64(np.arange(1, self.hashes + 1, dtype=np.uint64)) | 1


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    return _shingle_sets(split_words(lower_ascii(texts)), width)


def compute_signatures(
    sets: list[np.ndarray], similarity: SimilarityConfig
) -> np.ndarray:
    """Return one MinHash signature per set: its minimum value under each hash function."""
    signatures = np.full(
        (len(sets), similarity.hashes), np.iinfo(np.uint32).max, np.uint32
    )
    multipliers = similarity.multipliers.astype(np.uint32)
    for signature, shingles in zip(signatures, sets, strict=True):
        values = shingles.astype(np.uint32) | 1
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = values[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
            np.minimum(signature, permuted.min(axis=0), out=signature)
    return signatures


def band_keys(signatures: np.ndarray, similarity: SimilarityConfig) -> np.ndarray:
    """Hash each band of each signature to an LSH key. Different bands have unrelated keys."""
    band_rows = similarity.band_rows
    n_bands = similarity.hashes // band_rows
    terms = mix64(signatures + similarity.multipliers)[:, : n_bands * band_rows]
    return terms.reshape(len(signatures), n_bands, band_rows).sum(axis=2).view(np.int64)


def find_similar_pairs(
    texts: pa.Array, groups: np.ndarray, sides: np.ndarray, similarity: SimilarityConfig
) -> list[tuple[int, int]]:
    """Return index pairs of similar texts, omitting pairs that are already connected.

    Texts with the same value in ``groups`` are known to be connected, and those with the same
    value in ``sides`` are compared elsewhere. Any other pair that shares a band is a candidate.
    Candidates are pruned batch by batch, then verified by exact Jaccard similarity.
    """
    words = split_words(lower_ascii(texts))
    signatures = compute_signatures(
        _shingle_sets(words, similarity.shingle_words), similarity
    )
    bands = band_keys(signatures, similarity)
    exact_sets = _ExactShingleSets(words, similarity.shingle_words)
    groups, edges = groups.copy(), []
    for idx in range(len(texts) - 1):
        is_eligible = (groups[idx:] != groups[idx]) & (sides[idx:] != sides[idx])
        candidates = idx + np.flatnonzero(is_eligible)
        candidates = candidates[(bands[candidates] == bands[idx]).any(axis=1)]
        candidates = prune_candidates(signatures, idx, candidates, similarity)
        if len(candidates):
            candidates = candidates[exact_sets.reach(idx, candidates, similarity.ratio)]
            matched_groups, first_indices = np.unique(
                groups[candidates], return_index=True
            )
            edges.extend(
                (idx, match_idx) for match_idx in candidates[first_indices].tolist()
            )
            groups[np.isin(groups, matched_groups)] = groups[idx]
    return edges


def prune_candidates(
    signatures: np.ndarray,
    idx: int,
    candidates: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Compare signatures batch by batch, pruning candidates unlikely to meet the threshold."""
    matches = np.zeros(len(candidates), np.int64)
    for batch_idx, min_matches in enumerate(similarity.matches_needed):
        if not len(candidates):
            break
        batch = slice(batch_idx * similarity.batch, (batch_idx + 1) * similarity.batch)
        matches += (signatures[candidates, batch] == signatures[idx, batch]).sum(axis=1)
        has_enough_matches = matches >= min_matches
        candidates = candidates[has_enough_matches]
        matches = matches[has_enough_matches]
    return candidates


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_starts(values)]


def _shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    word_hashes = hash_words(words)
    window_hashes = hash_windows(word_hashes, width)
    return [
        (
            _distinct(window_hashes[start : end - width + 1])
            if end - start >= width
            else hash_windows(word_hashes[start:end], width)[:1]
        )
        for start, end in pairwise(words.bounds.tolist())
    ]


class _ExactShingleSets:
    """Dictionary-encoded shingle sets, so hash collisions cannot cause false positives."""

    def __init__(self, words: Words, width: int):
        word_bytes = words.data[concat_ranges(words.starts, words.sizes)]
        word_ids = np.append(
            _dictionary_encode(
                to_binary_array(word_bytes, sizes_to_offsets(words.sizes))
            )
            + 1,
            0,
        )
        n_words = np.diff(words.bounds)
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        starts = concat_ranges(words.bounds[:-1], n_shingles)
        ends = np.repeat(words.bounds[1:], n_shingles)
        shingles = np.empty((len(starts), width), np.int32)
        for offset in range(width):
            shingles[:, offset] = word_ids[
                np.where(starts + offset < ends, starts + offset, -1)
            ]
        shingle_ids = _dictionary_encode(
            to_binary_array(shingles, np.arange(len(starts) + 1) * 4 * width)
        )
        text_indices, self._members = np.divmod(
            _distinct(parent_indices(n_shingles) << 32 | shingle_ids), 1 << 32
        )
        self._bounds = np.searchsorted(text_indices, np.arange(len(n_shingles) + 1))
        self._sizes = np.diff(self._bounds)
        self._is_marked = np.zeros(len(starts), bool)

    def reach(
        self, idx: int, candidates: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return a mask of the candidates that meet the Jaccard threshold against set ``idx``.

        Candidate sets must be non-empty.
        """
        shingle_ids = self._members[self._bounds[idx] : self._bounds[idx + 1]]
        sizes = self._sizes[candidates]
        self._is_marked[shingle_ids] = True
        is_shared = self._is_marked[
            self._members[concat_ranges(self._bounds[candidates], sizes)]
        ]
        self._is_marked[shingle_ids] = False
        n_shared = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return threshold.denominator * n_shared >= threshold.numerator * (
            len(shingle_ids) + sizes - n_shared
        )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy()
