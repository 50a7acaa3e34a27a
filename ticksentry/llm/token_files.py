"""Store a corpus as a single stream of token ids in files of patched frame-of-reference (PFOR) blocks.

A token folder contains ``*.pfor`` files and a Parquet ``manifest`` listing each file and its offset in the stream. Only
files in the manifest are read: a retried task writes under a new name, so orphaned files from failed tasks are ignored.

File layout (little-endian): the magic bytes ``PFORTOK1``; the document and block counts (8 bytes each); one
``DOCUMENT_ENTRY_DTYPE`` record per document; one ``pfor.INDEX_ENTRY_DTYPE`` record per block; and the blocks.
"""

import struct
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksentry.filesystem import exists
from ticksentry.llm import pfor
from ticksentry.llm.arrays import (
    to_binary_array,
    batch_by_weight,
    lengths_to_offsets,
    chunk_runs,
    slice_batches_by_bytes,
)
from ticksentry.llm.corpus import doc_id, sanitized_text
from ticksentry.llm.storage import resolve_filesystem, qualify_path
from ticksentry.llm.tokenizer import ENCODE_BYTES, PieceEncoder, broadcast_encoder
from ticksentry.operators.frames import repartition_across_cores
from ticksentry.operators.running import (
    RunningFrame,
    running_sum,
    with_running_aggregates,
)
from ticksentry.workspace import Snapshot

MAGIC = b"PFORTOK1"
DOCUMENT_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")]
)
_HEADER_FORMAT = "<8sQQ"
_DECODE_BATCH_TOKENS = 1 << 17


class TokenFile:
    """Reader for an open token file. Training data loaders can also use it without Spark."""

    def __init__(self, file: pa.NativeFile):
        magic, num_documents, num_blocks = struct.unpack(
            _HEADER_FORMAT, file.read(struct.calcsize(_HEADER_FORMAT))
        )
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.documents = np.frombuffer(
            file.read(num_documents * DOCUMENT_ENTRY_DTYPE.itemsize),
            DOCUMENT_ENTRY_DTYPE,
            num_documents,
        )
        self.offsets = lengths_to_offsets(self.documents["n_tokens"])
        self._index = np.frombuffer(
            file.read(num_blocks * pfor.INDEX_ENTRY_DTYPE.itemsize),
            pfor.INDEX_ENTRY_DTYPE,
            num_blocks,
        )
        self._file, self._blocks_at = file, file.tell()
        if file.size() != self._blocks_at + pfor.compute_block_sizes(self._index).sum():
            raise ValueError("the token file's size doesn't match its index")

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start < stop <= self.offsets[-1]:
            raise IndexError(
                f"no ids {start} to {stop} in a file of {self.offsets[-1]}"
            )
        index = self._index[start // pfor.BLOCK : (stop - 1) // pfor.BLOCK + 1]
        packed = self._file.read_at(
            int(pfor.compute_block_sizes(index).sum()),
            self._blocks_at + int(index["start"][0]),
        )
        return pfor.decode(index, packed)[start % pfor.BLOCK :][: stop - start]


@contextmanager
def open_token_file(path: str) -> Iterator[TokenFile]:
    """Open a token file as a context manager."""
    filesystem, resolved_path = resolve_filesystem(path)
    with filesystem.open_input_file(resolved_path) as file:
        yield TokenFile(file)


def _tokenize_batch(
    batch: pa.RecordBatch, encoder: PieceEncoder, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    ids, offsets = encoder.pieces(batch["text"]).token_ids()
    documents = np.zeros(len(batch), DOCUMENT_ENTRY_DTYPE)
    documents["doc_id"], documents["has_id"] = (
        batch["doc_id"].fill_null(0),
        batch["doc_id"].is_valid(),
    )
    documents["n_tokens"] = np.diff(offsets) + 1
    return documents, np.insert(ids, offsets[1:], end_id)


def _write_file(
    folder: str, file_name: str, documents: np.ndarray, ids: np.ndarray
) -> int:
    index, packed = pfor.encode(ids)
    filesystem, resolved_path = resolve_filesystem(folder)
    filesystem.create_dir(resolved_path)
    with filesystem.open_output_stream(f"{resolved_path}/{file_name}") as file:
        header = struct.pack(_HEADER_FORMAT, MAGIC, len(documents), len(index))
        return sum(
            map(file.write, (header, documents.tobytes(), index.tobytes(), packed))
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    file_tokens: int = 1 << 22,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    Texts are shuffled once, to range-partition them by id. Documents are never split across files, and a new file
    starts soon after ``file_tokens`` tokens. ``folder`` must be on storage shared by the executors and must not already
    contain a manifest.

    Null or empty text is stored as just ``end_id``. Rows with duplicate ids are all stored, ordered by text hash, and
    rows with a null id come last. Empty input produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder, get_encoder = qualify_path(spark, folder), broadcast_encoder(
        spark, tokenizer_file
    )
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} holds token files already")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        slices = slice_batches_by_bytes(batches, min(ENCODE_BYTES, file_tokens))
        encoded = (_tokenize_batch(batch, get_encoder(), end_id) for batch in slices)
        for file_idx, file_batches in enumerate(
            batch_by_weight(encoded, lambda pair: len(pair[1]), file_tokens)
        ):
            documents, ids = map(np.concatenate, zip(*file_batches))
            file_name = (
                f"tokens-{partition_id:05d}-{file_idx:05d}-{uuid.uuid4().hex}.pfor"
            )
            entry = {
                "file": file_name,
                "part": partition_id,
                "n_docs": len(documents),
                "n_tokens": len(ids),
            }
            yield pa.RecordBatch.from_pylist(
                [entry | {"n_bytes": _write_file(folder, file_name, documents, ids)}]
            )

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_df = (
        docs.select(doc_id(), sanitized_text())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    written_files = sorted_df.mapInArrow(
        write_partition,
        "file string, part long, n_docs long, n_tokens long, n_bytes long",
    )
    with Snapshot(written_files) as files_df:
        stream_df = files_df.withColumn("stream", F.lit(0))
        manifest = with_running_aggregates(
            stream_df,
            ["stream"],
            ["file"],
            F.col("part"),
            start=running_sum("n_tokens", RunningFrame.BEFORE),
        )
        manifest.drop("stream", "part").write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document with ``doc_id``, its ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers and includes the end-of-document id.
    """
    folder = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with open_token_file(f"{folder}/{entry['file']}") as file:
                for start, stop in chunk_runs(file.offsets, _DECODE_BATCH_TOKENS):
                    documents, offsets = (
                        file.documents[start:stop],
                        file.offsets[start : stop + 1],
                    )
                    columns = {
                        "doc_id": pa.array(
                            documents["doc_id"].copy(), mask=~documents["has_id"]
                        ),
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(
                            file.ids(offsets[0], offsets[-1]).astype("<u4"),
                            offsets - offsets[0],
                        ),
                    }
                    yield pa.record_batch(columns)

    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    return repartition_across_cores(manifest, "start").mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
