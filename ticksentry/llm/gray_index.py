"""An exact Hamming-distance self-join on a Gray-order hierarchical index (based on Tang et al., EDBT 2015).

Fingerprints that are close in Gray order share many bits. They are sorted in that order and grouped into a tree, and
the bits common to a group are stored in its node as a mask and a pattern. A search accumulates the Hamming distance to
the patterns as it descends and prunes a subtree as soon as the total exceeds the threshold.

To distribute the work, the 64 bits are split into more blocks than the number of bits allowed to differ. Two
fingerprints within the threshold match on some combination of the surplus number of blocks, so they share that
combination's *cell* (hash bucket). Each cell's index is stored as *pages* of bounded size. Levels above the pages are
rows joined by Spark and levels within a page are arrays in a task, so a skewed cell is spread across many tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksentry.llm.arrays import (
    flatten_lists,
    batch_by_weight,
    to_list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    chunk_runs,
    concat_ranges,
    run_offsets,
)
from ticksentry.operators.components import compute_star_edges
from ticksentry.operators.frames import literal_array
from ticksentry.workspace import materialize

PAGE_SIZE = 1 << 15
_FAN_OUT = 4
_UPPER_FAN_OUT_BITS = 5
_SEARCH_BATCH_SIZE = 1 << 17
_PAGES_SCHEMA = (
    "cell long, first_rank long, all_set long, any_set long, fingerprints array<long>"
)


@dataclass(frozen=True)
class _TreeLevel:
    """One tree level: the bits each node fixes beyond its ancestors, its first leaf, and its parent's child range."""

    mask: np.ndarray
    pattern: np.ndarray
    first_leaf: np.ndarray
    children_of: np.ndarray


class GrayForest:
    """A forest with one index tree per non-empty list of Gray-ordered unsigned fingerprints."""

    def __init__(self, fingerprints: np.ndarray, offsets: np.ndarray):
        all_set = fingerprints
        any_set = fingerprints
        first_leaf = np.arange(len(fingerprints))
        self._levels = []
        while offsets[-1] >= len(offsets):
            num_parents = -(-np.diff(offsets) // _FAN_OUT)
            child_offsets = np.append(
                np.repeat(offsets[:-1], num_parents)
                + _FAN_OUT * concat_ranges(0, num_parents),
                offsets[-1],
            )
            parent_all_set = np.bitwise_and.reduceat(all_set, child_offsets[:-1])
            parent_any_set = np.bitwise_or.reduceat(any_set, child_offsets[:-1])
            parent_free_bits = np.repeat(
                parent_all_set ^ parent_any_set, np.diff(child_offsets)
            )
            self._levels.append(
                _TreeLevel(
                    ~(all_set ^ any_set) & parent_free_bits,
                    all_set,
                    first_leaf,
                    child_offsets,
                )
            )
            all_set = parent_all_set
            any_set = parent_any_set
            first_leaf = first_leaf[child_offsets[:-1]]
            offsets = lengths_to_offsets(num_parents)
        self._levels.append(
            _TreeLevel(~(all_set ^ any_set), all_set, first_leaf, offsets)
        )

    def search(
        self,
        queries: np.ndarray,
        tree_ids: np.ndarray,
        leaf_limits: np.ndarray,
        distance: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the (query, leaf) index pairs within ``distance``, in batches of bounded size.

        Each query searches only its own tree, and only the leaves whose index is below its limit.
        """
        stack = [
            (
                len(self._levels) - 1,
                np.arange(len(queries)),
                tree_ids,
                np.zeros(len(queries), np.uint8),
            )
        ]
        while stack:
            height, *frontier = stack.pop()
            if len(frontier[0]) > _SEARCH_BATCH_SIZE:
                stack.append(
                    (height, *(column[_SEARCH_BATCH_SIZE:] for column in frontier))
                )
            level, (query, parent, mismatches) = self._levels[height], (
                column[:_SEARCH_BATCH_SIZE] for column in frontier
            )
            num_children = level.children_of[parent + 1] - level.children_of[parent]
            node = concat_ranges(level.children_of[parent], num_children)
            query = np.repeat(query, num_children)
            mismatches = np.repeat(mismatches, num_children)
            mismatches += np.bitwise_count(
                (queries[query] ^ level.pattern[node]) & level.mask[node]
            )
            in_range = (mismatches <= distance) & (
                level.first_leaf[node] < leaf_limits[query]
            )
            if height:
                stack.append(
                    (height - 1, query[in_range], node[in_range], mismatches[in_range])
                )
            else:
                yield query[in_range], node[in_range]


def build_cell_masks(distance: int, matching_blocks: int) -> list[int]:
    """Return a signed bit mask for each choice of ``matching_blocks`` out of ``distance + matching_blocks`` blocks."""
    num_blocks = distance + matching_blocks
    blocks = [
        (1 << 64 * (block + 1) // num_blocks) - (1 << 64 * block // num_blocks)
        for block in range(num_blocks)
    ]
    return [
        (sum(subset) + (1 << 63)) % (1 << 64) - (1 << 63)
        for subset in combinations(blocks, matching_blocks)
    ]


def _choose_matching_block_count(
    fingerprints: int, distance: int, page_size: int
) -> int:
    """Return the fewest matching blocks (up to three) for which an average cell fills at most a quarter of a page."""
    bits = math.log2(max(1, 4 * fingerprints / page_size))
    return next(
        (count for count in (1, 2) if 64 * count / (distance + count) >= bits), 3
    )


def with_gray_rank(df: DataFrame) -> DataFrame:
    """Add a ``rank`` column: the position of ``fingerprint`` in the reflected Gray code, minus 2^63."""
    df = df.withColumn("rank", F.col("fingerprint"))
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn(
            "rank", F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift))
        )
    return df.withColumn("rank", F.col("rank").bitwiseXOR(F.lit(-(1 << 63))))


def _build_pages(
    fingerprints: DataFrame, masks: list[int], page_size: int
) -> DataFrame:
    def paginate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buffered in batch_by_weight(batches, len, 4 * page_size):
            cell, rank, values = (
                column.to_numpy() for column in pa.concat_batches(buffered).columns
            )
            offsets = run_offsets(
                cell, concat_ranges(0, np.diff(run_offsets(cell))) // page_size
            )
            page_starts = offsets[:-1]
            columns = {
                "cell": cell[page_starts],
                "first_rank": rank[page_starts],
                "all_set": np.bitwise_and.reduceat(values, page_starts),
                "any_set": np.bitwise_or.reduceat(values, page_starts),
                "fingerprints": to_list_array(values, offsets),
            }
            yield pa.record_batch(columns)

    exploded = with_gray_rank(fingerprints).withColumn(
        "mask", F.explode(literal_array(masks, "long"))
    )
    cell = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
        "cell"
    )
    entries = exploded.select(cell, "rank", "fingerprint").repartitionByRange(
        "cell", "rank"
    )
    pages = entries.sortWithinPartitions("cell", "rank").mapInArrow(
        paginate, _PAGES_SCHEMA
    )
    return materialize(pages)


def _find_candidate_page_pairs(pages: DataFrame, distance: int) -> DataFrame:
    """Return the page pairs in each cell that the upper levels cannot prune, as first ranks ``a <= b``."""
    page_number = F.expr(
        "row_number() OVER (PARTITION BY cell ORDER BY first_rank) - 1"
    )
    headers = materialize(pages.drop("fingerprints").withColumn("page", page_number))
    page_bits = (headers.agg(F.max("page")).first()[0] or 1).bit_length()
    min_distance = F.expr("bit_count(a.all_set & ~b.any_set | b.all_set & ~a.any_set)")
    pairs = None
    for shift in reversed(range(0, page_bits, _UPPER_FAN_OUT_BITS)):
        nodes = headers.groupBy("cell", F.shiftright("page", shift).alias("node")).agg(
            F.bit_and("all_set").alias("all_set"),
            F.bit_or("any_set").alias("any_set"),
            F.min("first_rank").alias("rank"),
        )
        parent, node = F.shiftright("node", _UPPER_FAN_OUT_BITS), F.struct(
            "node", "rank", "all_set", "any_set"
        )
        left, right = (
            nodes.select("cell", parent.alias(f"above_{side}"), node.alias(side))
            for side in "ab"
        )
        if pairs is None:
            child_pairs = left.join(right, "cell")
        else:
            parent_pairs = pairs.select(
                "cell",
                F.col("a.node").alias("above_a"),
                F.col("b.node").alias("above_b"),
            )
            child_pairs = parent_pairs.join(left, ["cell", "above_a"]).join(
                right, ["cell", "above_b"]
            )
        pairs = child_pairs.filter(
            (F.col("a.node") <= F.col("b.node")) & (min_distance <= distance)
        )
    return pairs.select("cell", F.col("a.rank").alias("a"), F.col("b.rank").alias("b"))


def _match_page_pairs(pairs: pa.RecordBatch, distance: int) -> pa.RecordBatch:
    (indexed, offsets), (queries, query_offsets) = flatten_lists(
        pairs["indexed"]
    ), flatten_lists(pairs["queries"])
    tree_ids = lengths_to_run_ids(np.diff(query_offsets))
    # When a page is paired with itself, compare each fingerprint only with earlier ones.
    same_page = pairs["own_page"].to_numpy(zero_copy_only=False)[tree_ids]
    leaf_limits = np.where(
        same_page, concat_ranges(offsets[:-1], np.diff(query_offsets)), len(indexed)
    )
    a = b = np.zeros(0, np.int64)
    forest = GrayForest(indexed.view(np.uint64), offsets)
    for query, leaf in forest.search(
        queries.view(np.uint64), tree_ids, leaf_limits, distance
    ):
        a, b = compute_star_edges(
            np.append(a, queries[query]), np.append(b, indexed[leaf])
        )
    return pa.record_batch({"a": a, "b": b})


def find_hamming_edges(
    fingerprints: DataFrame, distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all distinct fingerprint pairs within ``distance``.

    Every such pair is found, but each task keeps only a spanning forest of its pairs, so dense clusters give few edges.
    """
    if not 0 <= distance < 32:
        raise ValueError(f"the distance must be from 0 to 31 bits, not {distance}")
    masks = build_cell_masks(
        distance,
        _choose_matching_block_count(fingerprints.count(), distance, page_size),
    )
    pages = _build_pages(fingerprints.select("fingerprint"), masks, page_size)
    contents = pages.select("cell", "first_rank", "fingerprints")
    pairs = _find_candidate_page_pairs(pages, distance).join(
        contents.toDF("cell", "a", "indexed"), ["cell", "a"]
    )
    pairs = pairs.join(contents.toDF("cell", "b", "queries"), ["cell", "b"])

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = (
                flatten_lists(batch["indexed"])[1] + flatten_lists(batch["queries"])[1]
            )
            yield from (
                _match_page_pairs(batch[start:stop], distance)
                for start, stop in chunk_runs(offsets, _SEARCH_BATCH_SIZE)
            )

    return pairs.selectExpr("indexed", "queries", "a = b AS own_page").mapInArrow(
        find_edges, "a long, b long"
    )
