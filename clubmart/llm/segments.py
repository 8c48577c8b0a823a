"""Find all maximal-scoring segments of a sequence and estimate their statistical significance."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """The elements ``start:end`` and the sum of their scores."""

    start: int
    end: int
    score: float


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Find the highest-scoring segment and, recursively, those on either side of it.

    Uses the linear-time algorithm of Ruzzo and Tompa (1999), visiting only the positive scores.
    """
    positions = np.flatnonzero(scores > 0)
    if not len(positions):
        return []
    prefix_sums = np.append(0, scores.cumsum())
    return _merge_segments(
        zip(
            positions.tolist(),
            prefix_sums[positions].tolist(),
            prefix_sums[positions + 1].tolist(),
        )
    )


def _merge_segments(candidates: Iterable[tuple[int, float, float]]) -> list[Segment]:
    # Entries are (start, end, start_sum, end_sum, index of the nearest entry with a lower start_sum).
    stack: list[tuple[int, int, float, float, int]] = []
    for position, start_sum, end_sum in candidates:
        start, lower_idx = position, len(stack) - 1
        while True:
            while lower_idx >= 0 and stack[lower_idx][2] >= start_sum:
                lower_idx = stack[lower_idx][4]
            if lower_idx < 0 or stack[lower_idx][3] >= end_sum:
                break
            start, _, start_sum, _, prev_idx = stack[lower_idx]
            del stack[lower_idx:]
            lower_idx = prev_idx
        stack.append((start, position + 1, start_sum, end_sum, lower_idx))
    return [
        Segment(start, end, end_sum - start_sum)
        for start, end, start_sum, end_sum, _ in stack
    ]


class ExtremeValueDistribution(NamedTuple):
    """The null distribution of segment scores (Karlin and Altschul, 1990).

    A random sequence of length ``n`` is expected to contain ``K * n * exp(-decay * s)`` segments
    scoring at least ``s``, so its maximum score follows a Gumbel distribution.
    """

    log_k: float
    decay: float

    def surprise(
        self, score: float | np.ndarray, length: int | np.ndarray
    ) -> float | np.ndarray:
        """Return the negative log E-value (expected count of random segments reaching ``score``)."""
        return self.decay * score - self.log_k - np.log(np.maximum(length, 1))


def fit_extreme_values(
    max_scores: np.ndarray, lengths: np.ndarray
) -> ExtremeValueDistribution:
    """Fit the distribution to the top scores of background sequences by maximum likelihood.

    A top score of zero is treated as censored: it only shows that no segment scored higher. True
    log-odds have a decay of 1, which is used as a prior with the weight of a few sequences.
    """
    n_observed = (max_scores > 0).sum()
    prior_weight = 5
    decays = np.geomspace(0.05, 4, 200)
    exposure = np.array([lengths @ np.exp(-decay * max_scores) for decay in decays])
    log_k = np.log((n_observed + 1) / (exposure + 1))
    objective = (n_observed + 1) * log_k + (n_observed + prior_weight) * np.log(decays)
    objective -= decays * (max_scores.sum() + prior_weight)
    return ExtremeValueDistribution(
        float(log_k[objective.argmax()]), float(decays[objective.argmax()])
    )
