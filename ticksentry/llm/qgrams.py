"""Lossless approximate multi-pattern search: a q-gram filter on diagonal bands, followed by banded alignment.

By the q-gram lemma (Jokinen and Ukkonen, 1991), a pattern of ``w`` characters that occurs with at most ``k`` edits
shares at least ``w + 1 - q(k + 1)`` q-grams with that occurrence, and they lie on ``k + 1`` adjacent diagonals. Bands
overlap by ``k`` diagonals, so one band contains all of those q-grams as well as the whole alignment.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ticksentry.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    chunk_runs,
    concat_ranges,
)
from ticksentry.llm.words import (
    SPACE,
    to_code_points,
    letters_only,
    repeated_space_mask,
)

_HITS_PER_STEP = 1 << 20
_ALIGNMENTS_PER_STEP = 1 << 12


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching text against part of a benchmark item. Case, punctuation and spacing are ignored.

    Attributes:
        window: Window length in characters, about thirteen words by default. Items are split into windows that overlap
            enough for any verbatim passage of this length to match one of them. A shorter item is a single window.
        error_rate: Maximum fraction of a window's characters that may be inserted, deleted or substituted. The number
            of edits is capped so that at least one q-gram stays intact.
        q: The q-gram length.
        min_chars: Minimum item length. Shorter items are skipped because they would match by chance.
    """

    window: int = 80
    error_rate: float = 0.1
    q: int = 8
    min_chars: int = 32

    def __post_init__(self) -> None:
        if (
            not 1 <= self.q <= self.min_chars <= self.window <= 10_000
            or not 0 <= self.error_rate < 0.5
        ):
            raise ValueError(
                "need 1 <= q <= min_chars <= window <= 10000, and an error rate below a half"
            )

    def edit_budget(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed for a window of the given length."""
        return np.minimum(
            np.int64(self.error_rate * length + 1e-9), length // self.q - 1
        )


@dataclass(frozen=True)
class Strip:
    """Normalised texts concatenated into one buffer, separated by padding that never matches."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    _kept: np.ndarray
    _raw_offsets: np.ndarray
    _filler: int

    @classmethod
    def of(cls, texts: pa.Array, padding: int) -> "Strip":
        """Lowercase and concatenate the texts, collapsing each run of non-alphanumeric characters to one space."""
        codes, raw_offsets = to_code_points(texts, letters_only)
        kept_indices = np.flatnonzero(~repeated_space_mask(codes, raw_offsets))
        offsets = np.searchsorted(kept_indices, raw_offsets)
        shift = padding * np.arange(1, len(texts) + 1)
        padded = np.insert(codes.take(kept_indices), np.repeat(offsets, padding), 0)
        return cls(
            padded,
            offsets[:-1] + shift,
            offsets[1:] + shift,
            kept_indices,
            raw_offsets,
            padding,
        )

    def text_ending_at(self, end: np.ndarray) -> np.ndarray:
        """Return the text index of a match ending at ``end``, which may extend into the padding but never past it."""
        return np.searchsorted(self.starts, end) - 1

    def raw_position(self, text: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Map a buffer position, clamped to the given text, to its offset in that text before normalisation."""
        clamped = np.clip(position, self.starts[text], self.ends[text] - 1)
        return self._kept[clamped - self._filler * (text + 1)] - self._raw_offsets[text]


def _hash_qgrams(codes: np.ndarray, q: int) -> np.ndarray:
    count = max(0, len(codes) - q + 1)
    hashes = np.zeros(count, np.uint32)
    for offset in range(q):
        hashes += codes[offset : offset + count]
        hashes *= np.uint32(0x9E3779B1)
    return hashes


class QGramIndex:
    """A hash index of the q-grams in the items' windows. Hash collisions only add false positives to the filter.

    Window ``i`` covers ``length[i]`` characters of item ``item[i]`` and allows up to ``budget[i]`` edits.
    """

    def __init__(self, items: pa.Array, rule: MatchRule):
        self._rule = rule
        self._overlap = int(rule.edit_budget(rule.window))
        self._band_bits = self._overlap.bit_length()
        strip = Strip.of(items, 1)
        self._codes = strip.codes
        starts = strip.starts + (strip.codes[strip.starts] == SPACE)
        sizes = strip.ends - (strip.codes[strip.ends - 1] == SPACE) - starts
        sizes[sizes < rule.min_chars] = 0

        stride = 2 * self._overlap + 1
        max_offset = np.maximum(sizes - rule.window, 0)
        self.windows_of_item = np.where(sizes > 0, 1 - (-max_offset // stride), 0)
        self.item = lengths_to_run_ids(self.windows_of_item)
        self.length = np.minimum(sizes, rule.window)[self.item]
        self.budget = rule.edit_budget(self.length)
        self._start = starts[self.item] + np.minimum(
            stride * concat_ranges(0, self.windows_of_item), max_offset[self.item]
        )

        positions = concat_ranges(starts, np.maximum(sizes - rule.q + 1, 0))
        min_hits = self.length + 1 - rule.q * (self.budget + 1)
        self._needed = np.zeros(len(strip.codes), np.int16)
        self._needed[positions] = min_hits[
            np.searchsorted(self._start, positions, "right") - 1
        ]
        hashes = _hash_qgrams(strip.codes, rule.q)[positions]
        order = np.argsort(hashes, kind="stable")
        self._grams = hashes[order]
        self._places = positions[order].astype(np.int32)
        slot_bits = len(positions).bit_length() + 2
        self._slot_shift = np.uint32(32 - slot_bits)
        slot_counts = np.bincount(
            self._grams >> self._slot_shift, minlength=1 << slot_bits
        )
        self._slots = lengths_to_offsets(slot_counts).astype(np.int32)
        self._in_use = slot_counts > 0

    def strip_of(self, texts: pa.Array) -> Strip:
        """Prepare texts for :meth:`search`, with enough padding that no alignment spans two texts."""
        return Strip.of(texts, self._overlap + 1)

    def _hits(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield shared q-grams as (text position, item position), in bounded batches that overlap by one window."""
        hashes = _hash_qgrams(codes, self._rule.q)
        slots = hashes >> self._slot_shift
        text_pos = np.flatnonzero(self._in_use.take(slots))
        hashes = hashes.take(text_pos)
        slots = slots.take(text_pos).astype(np.intp)
        slot_starts = self._slots.take(slots)
        counts = self._slots.take(slots + 1) - slot_starts
        for start, stop in chunk_runs(lengths_to_offsets(counts), _HITS_PER_STEP):
            stop = np.searchsorted(
                text_pos, text_pos[stop - 1] + self._rule.window + self._overlap
            )
            entry_idx = concat_ranges(slot_starts[start:stop], counts[start:stop])
            probe_idx = start + lengths_to_run_ids(counts[start:stop])
            matched = np.flatnonzero(
                self._grams.take(entry_idx) == hashes.take(probe_idx)
            )
            yield text_pos.take(probe_idx.take(matched)), self._places.take(
                entry_idx.take(matched)
            )

    def candidates(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (window, band start) pairs that meet the q-gram lemma's lower bound."""
        size = len(self._codes)
        pos_bits = len(self._codes).bit_length() + 1
        for text_pos, item_pos in self._hits(codes):
            diagonal = text_pos - item_pos + size + (1 << self._band_bits)
            hit_keys = (diagonal >> self._band_bits << pos_bits) | item_pos
            overlap_keys = hit_keys[
                diagonal & ((1 << self._band_bits) - 1) < self._overlap
            ] - (1 << pos_bits)
            hit_keys = np.sort(np.concatenate([hit_keys, overlap_keys]))
            item_pos = hit_keys & ((1 << pos_bits) - 1)
            # A window has the required n hits in a band if it spans both hit i and hit i + n - 1.
            end_keys = np.append(hit_keys, 1 << 62).take(
                np.arange(len(hit_keys)) + self._needed.take(item_pos) - 1, mode="clip"
            )
            dense = np.flatnonzero(
                end_keys - hit_keys <= min(self._rule.window - self._rule.q, size)
            )
            first = item_pos[dense]
            last = item_pos[dense] + end_keys[dense] - hit_keys[dense]
            first_window = np.searchsorted(
                self._start + self.length - self._rule.q, last
            )
            num_windows = np.maximum(
                np.searchsorted(self._start, first, "right") - first_window, 0
            )
            candidate_keys = np.unique(
                np.repeat(hit_keys[dense] - first, num_windows)
                | concat_ranges(first_window, num_windows)
            )
            window = candidate_keys & ((1 << pos_bits) - 1)
            band = candidate_keys >> pos_bits
            yield window, ((band - 1) << self._band_bits) - size + self._start[window]

    def _align(
        self, codes: np.ndarray, window: np.ndarray, band_start: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Run a banded semi-global alignment of each window, pruning those that exceed their edit budget."""
        diagonals = np.arange((1 << self._band_bits) + self._overlap, dtype=np.int16)
        edits = np.zeros((len(window), len(diagonals)), np.int16)
        row = 0
        while len(window):
            text_codes = codes.take(band_start[:, None] + row + diagonals, mode="clip")
            costs = edits + (text_codes != self._codes[self._start[window] + row, None])
            np.minimum(costs[:, :-1], edits[:, 1:] + 1, out=costs[:, :-1])
            edits = np.minimum.accumulate(costs - diagonals, axis=1) + diagonals
            row = row + 1
            min_edits = edits.min(axis=1)
            within_budget = min_edits <= self.budget[window]
            finished = self.length[window] == row
            if (matched := within_budget & finished).any():
                yield np.stack(
                    [
                        window[matched],
                        band_start[matched] + row + edits[matched].argmin(axis=1),
                        min_edits[matched],
                    ]
                )
            if not (active := within_budget & ~finished).all():
                window = window[active]
                band_start = band_start[active]
                edits = edits[active]

    def search(self, codes: np.ndarray) -> np.ndarray:
        """Return the matches in a :class:`Strip` as three rows: window, end position and edits. May contain duplicates."""
        matches = [np.zeros((3, 0), np.int64)]
        for window, band_start in self.candidates(codes):
            for start in range(0, len(window), _ALIGNMENTS_PER_STEP):
                batch = slice(start, start + _ALIGNMENTS_PER_STEP)
                matches += self._align(codes, window[batch], band_start[batch])
        return np.hstack(matches)
