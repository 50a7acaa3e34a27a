"""Detect exact and approximate matches of benchmark passages in a corpus and remove the contaminated documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksentry.llm.arrays import (
    overlap_group_starts,
    lengths_to_run_ids,
    slice_batches_by_bytes,
)
from ticksentry.llm.corpus import DOC_KEY_TYPE, doc_key, sanitized_text
from ticksentry.llm.qgrams import MatchRule, QGramIndex
from ticksentry.operators.frames import union_by_name
from ticksentry.operators.running import (
    RunningFrame,
    running_sum,
    with_running_aggregates,
)
from ticksentry.workspace import Snapshot, materialize

BLOCK_CHARS = 2_000_000
_LEAKS_SCHEMA = f"doc {DOC_KEY_TYPE}, item_id long, start long, end long, edits long, item_share double"


def _match_passages(
    batch: pa.RecordBatch, index: QGramIndex, item_ids: pa.Array
) -> pa.RecordBatch:
    """Find the matching windows in a batch and merge overlapping ones into passages, per document and item."""
    packed = index.strip_of(batch["text"])
    window, end, edits = index.search(packed.codes)
    row = packed.text_ending_at(end)
    start, end = (
        packed.raw_position(row, end - index.length[window]),
        packed.raw_position(row, end - 1) + 1,
    )
    pair_key = (
        np.unique(row * len(item_ids) + index.item[window], return_inverse=True)[1]
        << 32
    )
    order = np.argsort(pair_key + start)
    window, row, start, end, edits, pair_key = (
        column[order] for column in (window, row, start, end, edits, pair_key)
    )
    first = overlap_group_starts(pair_key + start, pair_key + end)
    passage = lengths_to_run_ids(np.diff(first, append=len(window)))
    item = index.item[window[first]]
    columns = {
        "doc": batch["doc"].take(row[first]),
        "item_id": item_ids.take(item),
        "start": start[first],
        "end": np.maximum.reduceat(end, first),
        "edits": np.minimum.reduceat(edits, first),
        "item_share": np.bincount(np.unique(passage << 32 | window) >> 32)
        / index.windows_of_item[item],
    }
    return pa.record_batch(columns)


def _iter_index_blocks(
    benchmark: DataFrame, rule: MatchRule, block_chars: int
) -> Iterator[tuple[QGramIndex, pa.Array]]:
    """Yield the q-gram index and item ids of each benchmark block. An empty benchmark yields one empty block."""
    items = benchmark.select(F.col("item_id").cast("long"), sanitized_text()).distinct()
    hashed = items.withColumns(
        {"everything": F.lit(0), "hash": F.xxhash64("item_id", "text")}
    )
    char_offset = running_sum(F.length("text"), RunningFrame.BEFORE)
    with_offsets = with_running_aggregates(
        hashed, ["everything"], ["hash"], F.shiftright("hash", 54), before=char_offset
    )
    with Snapshot(
        with_offsets.select(
            "item_id", "text", F.floor(F.col("before") / block_chars).alias("block")
        )
    ) as blocks:
        for block_id in range(1 + (blocks.agg(F.max("block")).first()[0] or 0)):
            block = blocks.filter(F.col("block") == block_id).toArrow()
            yield QGramIndex(block["text"].combine_chunks(), rule), block[
                "item_id"
            ].combine_chunks()


def _scan_for_leaks(
    docs: DataFrame, index: QGramIndex, item_ids: pa.Array
) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _match_passages(batch, index, item_ids)
            for batch in slice_batches_by_bytes(batches)
        )

    return materialize(docs.mapInArrow(search, _LEAKS_SCHEMA))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per document passage that matches a benchmark item (``item_id``, ``text``) under ``rule``.

    Each row has the document key (``doc``), the ``item_id``, ``start`` and ``end`` in code points (accurate to within
    the edit budget), the minimum ``edits`` over its windows, and the fraction of the item's windows that match
    (``item_share``).

    The benchmark is sent to the executors in blocks of at most ``block_chars`` characters plus one item, and the corpus
    is scanned once per block, without a shuffle. Null and empty texts on either side never match. Duplicate items count
    once, duplicate documents each report their passages, and ids may be null. Other columns are ignored.
    """
    texts = docs.select(doc_key(), sanitized_text())
    return union_by_name(
        *(
            _scan_for_leaks(texts, *block)
            for block in _iter_index_blocks(benchmark, rule, block_chars)
        )
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the :func:`find_leaks` ``passages`` for each input row."""
    passage = F.struct("start", "end", "item_id", "edits", "item_share")
    leaks = (
        find_leaks(docs, benchmark, rule)
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set(passage)).alias("passages"))
    )
    passages = F.coalesce("passages", F.array())
    return (
        docs.select(doc_key())
        .join(leaks, "doc", "left")
        .select(
            "doc.doc_id",
            F.isnotnull("passages").alias("contaminated"),
            F.size(F.array_distinct(passages["item_id"])).alias("n_items"),
            passages.alias("passages"),
        )
    )


def _is_clean(index: QGramIndex) -> Column:
    @F.arrow_udf("boolean")
    def is_clean(texts: pa.Array) -> pa.Array:
        clean_mask = np.ones(len(texts), bool)
        for batch in slice_batches_by_bytes(
            [pa.record_batch({"text": texts, "row": np.arange(len(texts))})]
        ):
            packed = index.strip_of(batch["text"])
            clean_mask[
                batch["row"].to_numpy()[
                    packed.text_ending_at(index.search(packed.codes)[1])
                ]
            ] = False
        return pa.array(clean_mask)

    return is_clean(sanitized_text())


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return the unmodified rows for which :func:`find_leaks` finds no match. An empty benchmark keeps every row.

    Each benchmark block is applied as a filter on the scan, so no join is needed. The remaining rows are materialized
    between blocks.
    """
    for block_id, (index, _) in enumerate(
        _iter_index_blocks(benchmark, rule, block_chars)
    ):
        docs = (materialize(docs) if block_id else docs).filter(_is_clean(index))
    return docs
