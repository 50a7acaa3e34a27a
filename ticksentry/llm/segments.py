"""Find maximal scoring segments of token sequences and estimate their statistical significance."""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from ticksentry.llm.arrays import find_true_runs


def _merge_positive_runs(
    runs: Iterable[tuple[int, int, int, float, float]],
) -> list[tuple]:
    """Merge runs of positive scores into all maximal segments in linear time (Ruzzo and Tompa, 1999).

    Each run is (text index, start token, end token, prefix sum before, prefix sum after). Each segment also stores a
    back pointer to the nearest earlier segment with a lower starting prefix sum, so searches never rescan segments.
    """
    segments, stack_base = [], 0
    for text_idx, start, end, start_sum, end_sum in runs:
        if segments and segments[-1][0] != text_idx:
            stack_base = len(segments)
        prev_idx = len(segments) - 1
        while True:
            while prev_idx >= stack_base and segments[prev_idx][3] >= start_sum:
                prev_idx = segments[prev_idx][5]
            if prev_idx < stack_base or segments[prev_idx][4] >= end_sum:
                break
            _, start, _, start_sum, _, back_pointer = segments[prev_idx]
            del segments[prev_idx:]
            prev_idx = back_pointer
        segments.append((text_idx, start, end, start_sum, end_sum, prev_idx))
    return segments


def find_maximal_segments(
    scores: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start token, end token and score of each maximal segment, in order.

    Texts are delimited by ``offsets``. A segment is maximal if it scores higher than all of its proper subsegments and
    is not contained in a longer segment with that property.
    """
    start, end = find_true_runs(scores > 0, offsets)
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    runs = (
        np.searchsorted(offsets, start, "right") - 1,
        start,
        end,
        prefix_sums[start],
        prefix_sums[end],
    )
    segments = np.array(
        _merge_positive_runs(zip(*(column.tolist() for column in runs)))
    ).reshape(-1, 6)
    return *segments[:, :3].astype(np.int64).T, segments[:, 4] - segments[:, 3]


@dataclass(frozen=True)
class ChanceSegments:
    """The null model for segment scores in clean text (Karlin and Altschul, 1990 and 1993).

    A text of ``n`` tokens is expected to have ``rate * n * exp(-decay * s)`` maximal segments that score ``s`` or
    more, so the maximum score follows a Gumbel extreme-value distribution.
    """

    rate: float
    decay: float

    @classmethod
    def fit(
        cls, num_tokens: int, num_segments: int, total_score: float
    ) -> "ChanceSegments":
        """Fit to clean text by maximum likelihood, with one pseudo-count at the mean score implied by true log-odds."""
        return cls(
            (num_segments + 1) / (num_tokens + 1),
            (num_segments + 1) / (total_score + 1),
        )

    def surprise(self, scores: np.ndarray, num_tokens: np.ndarray | int) -> np.ndarray:
        """Return the negative log E-value (expected segment count) of each score in clean text of the given length."""
        return self.decay * scores - np.log(self.rate * num_tokens)

    @staticmethod
    def p_value(normalised_score: np.ndarray) -> np.ndarray:
        """Return the probability that a clean text has a segment with at least this :meth:`surprise` score."""
        return -np.expm1(-np.exp(-normalised_score))

    def evidence(self, scores: np.ndarray, num_tokens: int) -> float:
        """Return a text's negative log p-value under the null model, using the sum statistic of its top segments."""
        if not len(scores):
            return 0.0
        normalised_scores = np.sort(self.surprise(scores, num_tokens))[::-1]
        if normalised_scores[0] < 1:
            return -math.log(self.p_value(normalised_scores[0]))
        ranks = np.arange(1, (normalised_scores >= 1).sum() + 1)
        cum_scores = np.cumsum(normalised_scores[: len(ranks)])
        log_factorial = np.cumsum(np.log(ranks))
        return float(
            (
                cum_scores
                - (ranks - 1) * np.log(cum_scores)
                + 2 * log_factorial
                - np.log(ranks)
            ).max()
        )
