"""Verify that two shingle sequences share a passage, and select probe shingles for candidate lookup."""

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np

from ticksentry.llm.arrays import lengths_to_offsets, run_offsets, find_true_runs
from ticksentry.llm.compact_windows import PassageRule

_EPSILON = 1e-7


def _find_farthest_ends(start_scores: np.ndarray, end_scores: np.ndarray) -> np.ndarray:
    """For each start score, return the last index whose end score is at least as high, or -1 if there is none."""
    return (
        np.searchsorted(
            -np.maximum.accumulate(end_scores[::-1])[::-1],
            _EPSILON - start_scores,
            "right",
        )
        - 1
    )


def _places(values: np.ndarray, reference: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's first position and occurrence count in ``reference``."""
    distinct, first_pos, counts = np.unique(
        reference, return_index=True, return_counts=True
    )
    nearest = np.minimum(np.searchsorted(distinct, values), len(distinct) - 1)
    return first_pos[nearest], np.where(distinct[nearest] == values, counts[nearest], 0)


def _find_common_runs(
    query: np.ndarray, reference: np.ndarray, first_pos: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the start, end and shift into ``reference`` of each run of shared shingles.

    A shingle that occurs more than once in ``reference`` is aligned using the nearest unique match on either side.
    """
    positions = np.arange(len(query))
    anchors = np.flatnonzero(counts == 1)
    shift = first_pos - positions
    matched = counts == 1
    if len(anchors) and len(ambiguous := np.flatnonzero(counts > 1)):
        for step in (0, 1):
            anchor_shift = shift[
                anchors.take(np.searchsorted(anchors, ambiguous) - step, mode="clip")
            ]
            ref_pos = ambiguous + anchor_shift
            is_match = (
                (ref_pos >= 0)
                & (ref_pos < len(reference))
                & (reference.take(ref_pos, mode="clip") == query[ambiguous])
            )
            shift[ambiguous[is_match]], matched[ambiguous[is_match]] = (
                anchor_shift[is_match],
                True,
            )
    starts, ends = find_true_runs(matched, run_offsets(shift))
    return starts, ends, shift[starts]


def _chain_runs(
    starts: np.ndarray, ends: np.ndarray, shifts: np.ndarray, rule: PassageRule
) -> Iterator[tuple]:
    """Yield the longest chains of runs that have the same order in both sequences and meet the similarity threshold."""
    gaps = np.stack(
        [starts[1:] - ends[:-1], (starts + shifts)[1:] - (ends + shifts)[:-1]]
    )
    boundaries = [
        0,
        *(np.flatnonzero(((gaps < 0) | (gaps >= rule.span)).any(axis=0)) + 1),
        len(starts),
    ]
    cum_shared = lengths_to_offsets(ends - starts)
    # Express shared / (query length + reference length - shared) >= similarity as a difference of prefix sums.
    start_scores = (1 + rule.similarity) * cum_shared[:-1] - rule.similarity * (
        2 * starts + shifts
    )
    end_scores = (1 + rule.similarity) * cum_shared[1:] - rule.similarity * (
        2 * ends + shifts
    )
    last_emitted = -1
    for begin, stop in zip(boundaries, boundaries[1:]):
        if begin == stop or ends[stop - 1] - starts[begin] < rule.span:
            continue
        for first, last in enumerate(
            (
                begin
                + _find_farthest_ends(start_scores[begin:stop], end_scores[begin:stop])
            ).tolist(),
            begin,
        ):
            if (
                last > last_emitted
                and (length := ends[last] - starts[first]) >= rule.span
            ):
                num_shared = cum_shared[last + 1] - cum_shared[first]
                last_emitted = last
                similarity = num_shared / (
                    2 * length + shifts[last] - shifts[first] - num_shared
                )
                yield starts[first], ends[last], starts[first] + shifts[
                    first
                ], similarity


def _find_verbatim_passages(
    query: np.ndarray, reference: np.ndarray, span: int
) -> Iterator[tuple]:
    """Yield a small set of exact matches covering every window of ``span`` shingles also found in ``reference``."""
    prefix_sums = (
        np.append(np.uint64(0), np.cumsum(shingles)) for shingles in (query, reference)
    )
    first_pos, counts = _places(*(sums[span:] - sums[:-span] for sums in prefix_sums))
    for start, stop in zip(*find_true_runs(counts > 0)):
        end = start
        while end < stop + span - 1:
            start = min(end, stop - 1)
            aligned = reference[first_pos[start] :][: stop + span - 1 - start]
            end = (
                start
                + span
                + np.append(
                    query[start:][span : len(aligned)] == aligned[span:], False
                ).argmin()
            )
            yield start, end, first_pos[start], 1.0


def find_shared_passages(
    query: np.ndarray, reference: np.ndarray, rule: PassageRule
) -> Iterator[tuple]:
    """Yield (start, end, start in ``reference``, similarity) for each near-duplicate passage in ``query``.

    A passage starts and ends with a shared shingle. Shingles only count as shared if they appear in the same order.
    """
    if len(query) >= rule.span and len(reference):
        first_pos, counts = _places(query, reference)
        yield from _chain_runs(
            *_find_common_runs(query, reference, first_pos, counts), rule
        )
        # Repetitive text can't be aligned on individual shingles, so also match whole windows.
        if (counts > 1).any() and len(reference) >= rule.span:
            yield from _find_verbatim_passages(query, reference, rule.span)


def min_shared_fraction(rule: PassageRule) -> float:
    """Return the minimum fraction of shingles a passage shares with a near duplicate of equal or greater length."""
    return 2 * rule.similarity / (1 + rule.similarity)


def _candidate_shingle_mask(positions: np.ndarray, rule: PassageRule) -> np.ndarray:
    """Flag the known shingles, at ascending ``positions``, that lie in a passage with enough of them to match."""
    min_fraction = min_shared_fraction(rule)
    index = np.arange(len(positions))
    last = _find_farthest_ends(
        index - min_fraction * positions, index + 1 - min_fraction * (positions + 1)
    )
    return (
        np.maximum.accumulate(
            np.where(positions[last] - positions + 1 >= rule.span, last, -1)
        )
        >= index
    )


def choose_probes(
    positions: np.ndarray,
    frequencies: np.ndarray,
    max_frequency: int,
    rule: PassageRule,
) -> np.ndarray:
    """Select probes for candidate lookup from a sequence's known shingles, given at ascending ``positions``.

    This is prefix filtering: the rarest shingles are taken until the rest can't form a passage, so any match must
    contain one of them. Of those above ``max_frequency``, only the least and most frequent per passage-length window
    are returned.
    """
    candidates = np.flatnonzero(_candidate_shingle_mask(positions, rule))
    ranked = candidates[np.argsort(frequencies[candidates], kind="stable")]
    prefix_len = bisect_left(
        range(len(ranked)),
        True,
        key=lambda n: not _candidate_shingle_mask(
            np.sort(positions[ranked[n:]]), rule
        ).any(),
    )
    rare, common = np.split(
        ranked[:prefix_len],
        [np.searchsorted(frequencies[ranked[:prefix_len]], max_frequency, "right")],
    )
    extremes = [
        order[np.unique(positions[order] // rule.span, return_index=True)[1]]
        for order in (common, common[::-1])
    ]
    return np.unique(np.concatenate([rare, *extremes]))
