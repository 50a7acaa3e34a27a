"""Exact deduplication that shuffles only the texts that may be duplicates.

Based on Sanders, Schlag and Mueller, "Communication Efficient Algorithms for Fundamental Big Data Problems", 2013:

1. Each partition sends short fingerprints of its texts, sorted and Golomb-coded, to the owners of their hash ranges.
2. Each owner responds to every message with a bitmap of the fingerprints that another partition also sent.
3. Each partition reads its responses. Texts with a globally unique fingerprint are unique; the rest are candidates.
4. Candidates are shuffled and compared byte for byte, so hash collisions cannot affect the result.

Messages and responses are stored in the shared workspace, one directory per partition, so retried tasks can read them.
Nothing is broadcast. A row that lands in a different partition on the second scan simply becomes a candidate.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksentry.llm import golomb
from ticksentry.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    run_offsets,
    slice_batches_by_bytes,
)
from ticksentry.llm.corpus import LANE_ROWS, doc_id, sanitized_text
from ticksentry.llm.storage import resolve_filesystem, qualify_path
from ticksentry.llm.words import collapse_whitespace
from ticksentry.operators.joins import salted_join
from ticksentry.workspace import fresh_folder, materialize

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(spaced) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS spaced FROM documents)
WINDOW copies AS (PARTITION BY spaced)
"""

FINGERPRINTS_PER_OWNER = 1 << 23
_MESSAGE_SCHEMA = "sender long, owner long, coded binary, repeated binary"


def _pack_bitmap(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def _unpack_bitmap(bitmap: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bitmap, np.uint8), count=count).astype(bool)


def _normalize_and_hash(texts: pa.Array) -> tuple[pa.Array, list[str]]:
    """Return the whitespace-normalized texts and their SHA-256 digests."""
    data, offsets = collapse_whitespace(texts)
    return to_binary_array(data, offsets), [
        hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(offsets, offsets[1:])
    ]


def _flag_duplicate_fingerprints(messages: pa.Table) -> pa.Table:
    """Build an owner's responses: for each message, a bitmap of the fingerprints that also occur in another message."""
    decoded = [golomb.decode(encoded) for encoded in messages["coded"].to_pylist()]
    _, inverse, sender_counts = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    shared = np.split(
        sender_counts[inverse] > 1,
        lengths_to_offsets([len(values) for values in decoded])[1:-1],
    )
    return messages.select(["sender", "owner"]).append_column(
        "shared", pa.array(map(_pack_bitmap, shared), pa.binary())
    )


@dataclass(frozen=True)
class _FingerprintExchange:
    """A file-based fingerprint exchange, defined by its directory, fingerprint width and hash range size per owner."""

    folder: str
    bits: int
    span: int

    def _fingerprints(self, digests: list[str]) -> np.ndarray:
        return np.array(
            [int(digest[:16], 16) >> (64 - self.bits) for digest in digests], np.int64
        )

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partition's messages. Each fingerprint is sent once, and a bitmap flags the local duplicates."""
        chunks = [
            self._fingerprints(_normalize_and_hash(batch["text"])[1])
            for batch in slice_batches_by_bytes(batches)
        ]
        if chunks:
            values, counts = np.unique(np.concatenate(chunks), return_counts=True)
            starts = run_offsets(values // self.span)[:-1]
            messages = {
                "sender": np.full(len(starts), TaskContext.get().partitionId()),
                "owner": values[starts] // self.span,
                "coded": [
                    golomb.encode(part)
                    for part in np.split(values % self.span, starts[1:])
                ],
                "repeated": [
                    _pack_bitmap(part) for part in np.split(counts > 1, starts[1:])
                ],
            }
            yield pa.record_batch(messages)

    def _mail(self, subdir: str) -> list[dict]:
        fs, path = resolve_filesystem(
            f"{self.folder}/{subdir}/sender={TaskContext.get().partitionId()}"
        )
        if fs.get_file_info(path).type == FileType.NotFound:
            return []
        return (
            pq.read_table(path, filesystem=fs, partitioning=None, use_threads=False)
            .sort_by("owner")
            .to_pylist()
        )

    def _cleared(self) -> set[int]:
        """Return this partition's fingerprints that occur in exactly one row of the corpus."""
        unique_fingerprints = set()
        for message, response in zip(
            self._mail("sent"), self._mail("answers"), strict=True
        ):
            values = golomb.decode(message["coded"]) + message["owner"] * self.span
            is_duplicate = _unpack_bitmap(
                message["repeated"], len(values)
            ) | _unpack_bitmap(response["shared"], len(values))
            unique_fingerprints.update(values[~is_duplicate].tolist())
        return unique_fingerprints

    def screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield every row's digest, with the normalized text for duplicate candidates only."""
        unique_fingerprints = self._cleared()
        for batch in slice_batches_by_bytes(batches):
            texts, digests = _normalize_and_hash(batch["text"])
            is_unique = np.array(
                [
                    value in unique_fingerprints
                    for value in self._fingerprints(digests).tolist()
                ]
            )
            candidates = texts.take(pa.array(np.arange(len(batch)), mask=is_unique))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_sha256": digests,
                    "suspect": candidates,
                }
            )


def find_duplicate_candidates(
    docs: DataFrame, false_alarms: float = 0.001
) -> DataFrame:
    """Run the fingerprint exchange and return ``doc_id``, ``text_sha256`` and ``suspect`` for every row.

    ``suspect`` is the normalized text of a duplicate candidate, or null if the row is known to be unique. Fingerprints
    use just enough bits for a false positive rate of about ``false_alarms`` among unique texts.
    """
    spark = docs.sparkSession
    texts = docs.select(doc_id(), sanitized_text())
    num_docs = docs.count()
    bits = min(62, max(1, math.ceil(math.log2((num_docs + 1) / false_alarms))))
    num_owners = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_docs / FINGERPRINTS_PER_OWNER),
    )
    exchange = _FingerprintExchange(
        qualify_path(spark, fresh_folder(spark, "exchange")),
        bits,
        (1 << bits) // num_owners + 1,
    )

    texts.mapInArrow(exchange.send, _MESSAGE_SCHEMA).write.partitionBy(
        "sender"
    ).parquet(f"{exchange.folder}/sent")
    messages = (
        spark.read.schema(_MESSAGE_SCHEMA)
        .parquet(f"{exchange.folder}/sent")
        .drop("repeated")
    )
    by_owner = messages.repartitionById(num_owners, F.col("owner").cast("int")).groupBy(
        F.col("owner").cast("int")
    )
    responses = by_owner.applyInArrow(
        _flag_duplicate_fingerprints, "sender long, owner long, shared binary"
    )
    responses.repartition("sender").write.partitionBy("sender").parquet(
        f"{exchange.folder}/answers"
    )
    return texts.mapInArrow(
        exchange.screen, "doc_id long, text_sha256 string, suspect binary"
    )


def find_exact_duplicates(docs: DataFrame, false_alarms: float = 0.001) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space; the digest is
    computed on this normalized text. Exactly one row per group is kept, the one with the smallest id, even if that row
    is itself repeated. Null texts are treated as empty and null ids sort last. Empty input gives an empty result, and
    other columns are ignored. Large duplicate groups are pre-aggregated in each task and then joined with salting.
    """
    # Row ids only break ties. Materialize them so they stay stable across reads.
    flagged = materialize(
        find_duplicate_candidates(docs, false_alarms).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    sort_key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row")
    unique_docs = flagged.filter(F.isnull("suspect")).withColumns(
        {"keeper": sort_key, "group_size": F.lit(1).cast("long")}
    )
    candidates = flagged.filter(F.isnotnull("suspect"))
    groups = candidates.groupBy("suspect").agg(
        F.min(sort_key).alias("keeper"), F.count("*").alias("group_size")
    )
    verified = salted_join(
        candidates, groups, ["suspect"], salt_by=["row"], lane_rows=LANE_ROWS
    )
    is_kept = (F.col("keeper.row") == F.col("row")).alias("kept")
    output_cols = [
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        is_kept,
        "text_sha256",
    ]
    return unique_docs.select(*output_cols).unionByName(verified.select(*output_cols))
