"""Compute digests from the parsed text of formatted conversations to verify that formatting lost and added nothing."""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ticksentry.llm.chat import extract_loss_text, parse_turns

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_COLUMNS = ("turns_sha256", "loss_sha256")


def _digest_pieces(pieces: Iterator[dict]) -> Iterator[dict]:
    """Incrementally hash each conversation's pieces, which must arrive in order, and yield one row per conversation."""
    for piece in pieces:
        if piece["piece"] == 0:
            counts, digests = dict.fromkeys(_COUNT_COLUMNS, 0), {
                name: hashlib.sha256() for name in _DIGEST_COLUMNS
            }
        counts = {name: total + piece[name] for name, total in counts.items()}
        for name, digest in digests.items():
            digest.update(piece[name])
        if piece["piece"] == piece["n_pieces"] - 1:
            yield piece | counts | {
                name: digest.hexdigest() for name, digest in digests.items()
            }


def compute_chat_digests(formatted_df: DataFrame) -> DataFrame:
    """Return counts and digests for each conversation in the output of :func:`~ticksentry.llm.chat.format_chats`.

    ``n_turns`` and ``turns_sha256`` cover the parsed turns, each serialized as its newline-terminated role and text.
    ``loss_chars`` and ``loss_sha256`` cover the text under the loss mask, and ``formatted_chars`` covers the full text.

    Partial SHA-256 digests cannot be merged, and Spark's ``sha2`` needs the whole conversation in one row. The few
    multi-piece conversations are therefore handled separately with streaming hashing.
    """
    serialized_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    contents_df = formatted_df.withColumns(
        {"turns": parse_turns(), "loss": extract_loss_text()}
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(serialized_turns, "").cast("binary").alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.col("loss").cast("binary").alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "piece",
        "n_pieces",
    )
    single_piece_df = contents_df.where("n_pieces = 1").drop("piece", "n_pieces")
    single_piece_df = single_piece_df.withColumns(
        {name: F.sha2(name, 256) for name in _DIGEST_COLUMNS}
    )
    arrow_schema = to_arrow_schema(single_piece_df.schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (piece for batch in batches for piece in batch.to_pylist())
        return (
            pa.RecordBatch.from_pylist([row], arrow_schema)
            for row in _digest_pieces(pieces)
        )

    multi_piece_df = (
        contents_df.where("n_pieces > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "piece")
    )
    return single_piece_df.unionByName(
        multi_piece_df.mapInArrow(digest_partition, single_piece_df.schema)
    )
