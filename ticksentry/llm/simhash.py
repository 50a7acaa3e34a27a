"""Near-duplicate detection with SimHash (Charikar, 2002): cluster fingerprints within a small Hamming distance."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ticksentry.llm.arrays import (
    lengths_to_run_ids,
    concat_ranges,
    slice_batches_by_bytes,
)
from ticksentry.llm.corpus import (
    DOC_KEY_TYPE,
    doc_key,
    filter_by_doc_key,
    sanitized_text,
)
from ticksentry.llm.gray_index import PAGE_SIZE, find_hamming_edges
from ticksentry.llm.words import Words, collapse_whitespace
from ticksentry.operators.components import connected_components
from ticksentry.operators.joins import salted_join
from ticksentry.workspace import materialize

SEED = 42
_BYTE_TO_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.float64)


def _majority_vote_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of hashes, return the bits that are set in more than half of them."""
    row_offsets = lengths_to_run_ids(counts) << 8
    histograms = (
        np.bincount(row_offsets | byte, minlength=len(counts) << 8)
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )
    return (
        np.packbits(2 * bit_counts > counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.of(*collapse_whitespace(pc.ascii_lower(texts)))
    lengths = np.diff(words.offsets)
    counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
    first = concat_ranges(words.offsets[:-1], counts)
    last = first + np.repeat(np.minimum(lengths, shingle_words), counts) - 1
    data = words.codes.tobytes()
    spans = zip(words.starts[first].data, words.ends[last].data)
    return _majority_vote_bits(
        np.fromiter(
            (xxh64_intdigest(data[start:end], SEED) for start, end in spans),
            "<u8",
            len(first),
        ),
        counts,
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's document key (``doc``) and 64-bit SimHash ``fingerprint``.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in more than half of the XXH64
    hashes of the space-joined shingles, including duplicates. A text shorter than ``shingle_words`` is a single
    shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "fingerprint": _fingerprints(batch["text"], shingle_words),
                }
            )

    return docs.select(doc_key(), sanitized_text()).mapInArrow(
        fingerprint_batches, f"doc {DOC_KEY_TYPE}, fingerprint long"
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, page_size: int
) -> DataFrame:
    """Return each row's ``doc`` and ``fingerprint``, with its component's representative ``doc`` as ``keeper``."""
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    sort_key = F.struct(F.isnull("doc.doc_id").alias("no_id"), "doc")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = connected_components(
        find_hamming_edges(distinct, max_distance, page_size)
    ).toDF("fingerprint", "root")
    members = roots.union(roots.select("root", "root").distinct())
    component_mins = (
        members.join(distinct, "fingerprint")
        .groupBy("root")
        .agg(F.min("first").alias("group_first"))
    )
    members_with_min = salted_join(
        members, component_mins, ["root"], salt_by=["fingerprint"]
    )
    representative = F.coalesce("group_first", "first")["doc"].alias("keeper")
    representatives = distinct.join(members_with_min, "fingerprint", "left").select(
        "fingerprint", representative
    )
    return salted_join(
        fingerprints, materialize(representatives), ["fingerprint"], salt_by=["doc"]
    )


def find_simhash_components(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, with no false negatives.
    Fingerprints are deduplicated before indexing, and text is never shuffled.

    Null and empty texts have fingerprint 0 and are matched like any other. Each row is fingerprinted from its own
    text, even if its id is duplicated or null; a component whose ids are all null has a null id. Empty input gives an
    empty result, and other columns are ignored.
    """
    grouped = _with_representatives(docs, shingle_words, max_distance, page_size)
    return grouped.select(
        "doc.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one unmodified row per component of :func:`find_simhash_components`: the smallest id, with nulls last.

    Ties between different texts with that id are broken by lowest hash. Exact duplicates of the kept row are dropped.
    """
    grouped = _with_representatives(docs, shingle_words, max_distance, PAGE_SIZE)
    key_counts = grouped.groupBy(
        "doc", (F.col("doc") == F.col("keeper")).alias("stays")
    ).count()
    duplicate_keys = materialize(
        key_counts.filter(~F.col("stays") | (F.col("count") > 1))
    )
    unique_docs = filter_by_doc_key(docs, duplicate_keys, "left_anti")
    duplicated_representatives = duplicate_keys.filter("stays")
    if duplicated_representatives.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_doc_key(docs, duplicated_representatives, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )
