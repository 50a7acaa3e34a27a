"""Compact windows (Peng, Wang and Deng, SIGMOD 2023): the min-hashes of all long subsequences, in linear space.

In the Cartesian tree over a text's shingle hashes, each node is the minimum of its subtree's span. All subsequences
that lie within that span and contain the node therefore have the same min-hash, so a single *window* represents them.
Only nodes that span at least the minimum passage length are needed, which leaves about two per passage length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksentry.llm.arrays import (
    batch_by_weight,
    lengths_to_offsets,
    overlap_group_starts,
    concat_ranges,
    run_offsets,
    slice_batches_by_bytes,
)
from ticksentry.llm.words import Words, caseless, to_code_points, mix64, hash_shingles

# A bucket holds the windows for about this much text. Each task writes to at most 2 ** FAN_OUT_BITS buckets.
BUCKET_TEXT_BYTES = 8 << 20
FAN_OUT_BITS = 10
_DEAL_WINDOWS = 1 << 19
# A key with more windows than this in one batch is hot: its first window is the leader and the rest are salted.
CROWD = 32
_LEADING, _SCATTERED = 1, 2
# A min-hash, its first position, the distance to its last repeat, and how far the span extends on either side.
WINDOW = np.dtype(
    [
        ("key", "i8"),
        ("doc", "i8"),
        ("at", "i4"),
        ("ties", "i4"),
        ("before", "i4"),
        ("after", "i4"),
        ("role", "i1"),
    ]
)
_MESSAGES = "bucket long, count long, windows binary"


@dataclass(frozen=True)
class PassageRule:
    """Criteria for near-duplicate passages. Words are split on whitespace and compared case-insensitively.

    Attributes:
        min_words: Minimum passage length in words.
        shingle_words: Number of words per shingle.
        similarity: Minimum multiset Jaccard similarity of the passages' shingles.
        hashes: Number of min-hash functions.
        min_agreeing: Number of matching min-hashes required to compare two passages. With 5 of 8, identical passages
            are always compared; the probability is at least 0.94 at a similarity of 0.8 and 0.995 at 0.9.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 8
    min_agreeing: int = 5

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.min_words
            and 1 <= self.min_agreeing <= self.hashes
        ):
            raise ValueError(
                "need 1 <= shingle_words <= min_words and 1 <= min_agreeing <= hashes"
            )
        if not 0 < self.similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")

    @property
    def span(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


def tokenize_and_hash(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Split the texts into words and return the words with their 32-bit hashes."""
    words = Words.of(*to_code_points(texts, caseless))
    return words, words.hashes().astype(np.uint32)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _left_ancestors(values: np.ndarray, lookback: int) -> np.ndarray:
    """Return each element's previous smaller value index, searching at least ``lookback`` back; -1 at the boundary."""
    minima = [values]
    while (step := 1 << len(minima) - 1) * 2 <= lookback:
        minima.append(
            np.append(
                minima[-1][:step], np.minimum(minima[-1][step:], minima[-1][:-step])
            )
        )
    ancestors = np.arange(len(values)) - 1
    for power in reversed(range(len(minima))):
        ancestors -= (minima[power].take(ancestors, mode="clip") > values) << power
    return np.maximum(ancestors, -1)


def compact_windows(
    tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Compute the windows for all hash functions. ``starts`` and ``ends`` delimit each text's shingle hashes.

    The nodes with a long enough span are exactly the minima of the minimum-length passages, and a node's span ends at
    the nearest smaller nodes, its ancestors. Consecutive equal minima form one node. ``doc`` is the index of the text.
    """
    passage_starts = concat_ranges(starts, np.maximum(ends - starts - rule.span + 1, 0))
    positions = np.arange(len(tokens), dtype=np.uint64)
    results = [np.zeros(0, WINDOW)]
    for multiplier in (
        mix64(np.arange(1, rule.hashes + 1, dtype=np.uint64)) | 1
        if len(passage_starts)
        else ()
    ):
        hashes = tokens * multiplier
        minima = _sliding_minimum(
            hashes & np.uint64(0xFFFFFFFF00000000) | positions, rule.span
        ).take(passage_starts)
        minima = minima[run_offsets(minima)[:-1]]
        min_pos = (minima & 0xFFFFFFFF).astype(np.int64)
        doc = np.searchsorted(starts, min_pos, "right") - 1
        nodes = run_offsets(minima >> 32, doc)
        minima = minima[nodes[:-1]]
        doc = doc[nodes[:-1]]
        first = min_pos[nodes[:-1]]
        last = min_pos[nodes[1:] - 1]

        lookback = np.bincount(doc).max()
        left = np.append(last + 1, 0)[_left_ancestors(minima, lookback)]
        right = np.append(first[::-1], len(tokens))[
            _left_ancestors(minima[::-1].copy(), lookback)
        ][::-1]
        windows = np.zeros(len(first), WINDOW)
        windows["key"], windows["doc"], windows["at"] = (
            mix64(hashes[first]),
            doc,
            first - starts[doc],
        )
        windows["ties"], windows["before"] = last - first, first - np.maximum(
            left, starts[doc]
        )
        windows["after"] = np.minimum(right, ends[doc]) - 1 - last
        results.append(windows)
    return np.concatenate(results)


def find_matching_intervals(
    windows: dict[str, np.ndarray], origin: np.ndarray, rule: PassageRule, margin: int
) -> np.ndarray:
    """Return the intervals covered by subsequences that lie in at least ``min_agreeing`` windows (an interval join).

    Windows are grouped by ``origin``, and their positions are relative to it. Subsequence lengths start at the minimum
    and double on each pass. For a given length, a window is an interval of start positions, and the intervals of one
    hash function never overlap. The result has two rows, starts and ends, padded by ``margin`` and merged where they
    touch.
    """
    first = origin + windows["at"]
    last = first + windows["ties"]
    left = first - windows["before"]
    end = last + windows["after"] + 1
    length = rule.span
    intervals = [np.zeros((2, 0), np.int64)]
    while (long_enough := end - left >= length).sum() >= rule.min_agreeing:
        first = first[long_enough]
        last = last[long_enough]
        left = left[long_enough]
        end = end[long_enough]
        lower = np.sort(np.maximum(left, first - length + 1))[rule.min_agreeing - 1 :]
        upper = np.sort(np.minimum(last, end - length))[: len(lower)]
        intervals.append(
            np.stack([lower - margin, upper + length + margin])[:, lower <= upper]
        )
        length *= 2
    starts, ends = np.sort(np.hstack(intervals))
    group_starts = overlap_group_starts(starts, ends)
    return np.stack([starts[group_starts], np.maximum.reduceat(ends, group_starts)])


def _find_hot_key_windows(
    windows: np.ndarray, threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the unsalted windows whose key occurs more than ``threshold`` times and in multiple documents.

    Returns their indices and, for each, the index of the first window with the same key.
    """
    indices = np.flatnonzero(windows["role"] != _SCATTERED)
    indices = indices[np.argsort(windows["key"][indices])]
    sizes = np.diff(run_offsets(windows["key"][indices]))
    indices, sizes = (
        indices[np.repeat(sizes > threshold, sizes)],
        sizes[sizes > threshold],
    )
    docs = windows["doc"][indices]
    starts = lengths_to_offsets(sizes)[:-1]
    min_doc, max_doc = (
        ufunc.reduceat(docs, starts).repeat(sizes) for ufunc in (np.minimum, np.maximum)
    )
    ranks = np.where(
        docs == min_doc,
        windows["at"][indices].astype(np.int64) << 31 | indices,
        1 << 62,
    )
    first = np.minimum.reduceat(ranks, starts).repeat(sizes) & (1 << 31) - 1
    return indices[min_doc != max_doc], first[min_doc != max_doc]


def _decompress_windows(messages: pa.RecordBatch | pa.Table) -> Iterator[np.ndarray]:
    for count, payload in zip(messages["count"].to_pylist(), messages["windows"]):
        planes = np.frombuffer(
            pa.decompress(payload.as_buffer(), count * WINDOW.itemsize, "zstd"),
            np.uint8,
        )
        yield planes.reshape(-1, count).T.copy().view(WINDOW).ravel()


def _partition_windows(
    windows: Iterator[np.ndarray], bits: int
) -> Iterator[pa.RecordBatch]:
    """Partition windows into buckets by the top ``bits`` of their keys, serialized as compressed byte planes.

    Only the first window of a hot key must be colocated with the key's other occurrences. The rest are already known
    to be shared and are salted, so even a key that occurs in a third of all documents does not skew a bucket.
    """
    for batch in batch_by_weight(filter(len, windows), len, _DEAL_WINDOWS):
        batch = np.concatenate(batch)
        hot, leaders = _find_hot_key_windows(batch, CROWD)
        batch["role"][hot], batch["role"][leaders] = _SCATTERED, _LEADING
        key = batch["key"].astype(np.uint64)
        doc = batch["doc"].astype(np.uint64)
        bucket = (
            np.where(batch["role"] == _SCATTERED, mix64(key ^ doc), key) >> 64 - bits
        ).astype(np.int64)
        order = np.argsort(bucket * len(batch) + np.arange(len(batch)))
        offsets = run_offsets(bucket[order])
        parts = np.split(
            batch.view(np.uint8).reshape(len(batch), -1).take(order, axis=0),
            offsets[1:-1],
        )
        payloads = [
            pa.compress(part.T.tobytes(), "zstd", asbytes=True) for part in parts
        ]
        yield pa.record_batch(
            {
                "bucket": bucket[order[offsets[:-1]]],
                "count": np.diff(offsets),
                "windows": payloads,
            }
        )


def _repartition_windows(messages: DataFrame, bits: int) -> DataFrame:
    def rebucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _partition_windows(
            (windows for batch in batches for windows in _decompress_windows(batch)),
            bits,
        )

    return (
        messages.hint("rebalance", "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(rebucket, _MESSAGES)
    )


def _filter_shared_windows(messages: pa.Table) -> pa.Table:
    windows = np.concatenate(list(_decompress_windows(messages)))
    shared, first = _find_hot_key_windows(windows, 1)
    source_idx = np.arange(len(windows))
    keep_mask = windows["role"] > 0
    source_idx[shared], keep_mask[shared] = first, True
    windows, sources = windows.compress(keep_mask), windows.take(source_idx[keep_mask])
    is_salted = windows["role"] == _SCATTERED
    columns = {
        "source": pa.array(sources["doc"].copy(), mask=is_salted),
        "source_at": pa.array(sources["at"].copy(), mask=is_salted),
        "leading": windows["role"] == _LEADING,
    }
    return pa.table(
        {name: windows[name].copy() for name in WINDOW.names[:-1]} | columns
    )


def find_shared_windows(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Return the windows of the (``doc``, ``text``) rows whose min-hash also occurs in another document.

    ``source`` and ``source_at`` locate the first occurrence of the min-hash. They are null for most windows of a hot
    key and must be looked up from that key's ``leading`` windows.

    Most windows are unique and never become rows: they are shuffled as compressed messages into buckets of bounded
    size and dropped there. If there are so many buckets that messages would be too small, the shuffle runs in several
    stages.
    """
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(
        text_bytes // BUCKET_TEXT_BYTES,
        texts.sparkSession.sparkContext.defaultParallelism,
    ).bit_length()
    first_stage_bits, *later_stage_bits = reversed(range(bits, 0, -FAN_OUT_BITS))

    def compute_windows(batch: pa.RecordBatch) -> np.ndarray:
        words, hashes = tokenize_and_hash(batch["text"])
        starts = words.offsets[:-1]
        ends = words.offsets[1:] - rule.shingle_words + 1
        windows = compact_windows(
            hash_shingles(hashes, rule.shingle_words), starts, ends, rule
        )
        windows = windows.take(np.argsort(windows["doc"], kind="stable"))
        windows["doc"] = batch["doc"].to_numpy()[windows["doc"]]
        return windows

    messages = texts.mapInArrow(
        lambda batches: _partition_windows(
            map(compute_windows, slice_batches_by_bytes(batches)), first_stage_bits
        ),
        _MESSAGES,
    )
    for stage_bits in later_stage_bits:
        messages = _repartition_windows(messages, stage_bits)
    schema = "key long, doc long, at int, ties int, before int, after int, source long, source_at int, leading boolean"
    return messages.groupBy("bucket").applyInArrow(_filter_shared_windows, schema)
