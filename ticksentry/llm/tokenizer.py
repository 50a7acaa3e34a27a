"""Batch-encode texts with a ``tokenizers`` file, caching results so that each distinct word is encoded only once.

Byte-level BPE never merges across pre-tokens. Texts are therefore split into *pieces* of one or a few pre-tokens, at
positions where the two adjacent characters alone guarantee a boundary, and each piece's token ids are cached. The result
is identical to encoding each text in full. For any other kind of tokenizer, each text is treated as a single piece.
"""

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ticksentry.llm.arrays import (
    to_binary_array,
    flatten_strings,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    chunk_runs,
)
from ticksentry.llm.words import SPACE, is_whitespace

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Each lookup scans the whole piece cache, so pass texts in batches of about this size to amortize the cost.
ENCODE_BYTES = 4 << 20
_REMEMBERED_BYTES = 48 << 20
_PIECES_PER_CALL = 32
_STOPS = ".,;:!?"


def default_tokenizer_file() -> str:
    """Return the path of the default byte-level BPE tokenizer in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return the byte length of each token by id, or None if texts cannot safely be split into pieces.

    Splitting requires a BPE that covers all bytes, pre-tokenizes with the byte-level regex alone, and has no added
    token that could span a split point.
    """
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config.get("added_tokens") or []
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    modifies_text = (
        config.get("normalizer")
        or model.get("continuing_subword_prefix")
        or model.get("end_of_word_suffix")
    )
    may_span_boundary = any(
        token["lstrip"]
        or token["rstrip"]
        or re.search(rf"[\s{_STOPS}]", token["content"])
        for token in added_tokens
    )
    if (
        not is_plain_byte_level
        or modifies_text
        or may_span_boundary
        or "merges" not in model
        or set(ByteLevel.alphabet()) - model["vocab"].keys()
    ):
        return None
    byte_lengths = {id_: len(token) for token, id_ in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.bincount(list(byte_lengths), list(byte_lengths.values())).astype(np.int64)


def _find_pretoken_boundaries(data: np.ndarray) -> np.ndarray:
    """Return whether each byte after the first is guaranteed to start a pre-token, regardless of wider context.

    This holds for whitespace after non-whitespace, and for punctuation in ``_STOPS`` after an ASCII letter.
    """
    maybe_whitespace = data <= SPACE
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    maybe_whitespace[1:] |= data[:-1] == 0xC2
    maybe_whitespace[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
    prev_lower = data[:-1] | 0x20
    is_punctuation = np.logical_or.reduce([data[1:] == ord(char) for char in _STOPS])
    return (is_whitespace(data[1:]) & ~maybe_whitespace[:-1]) | (
        is_punctuation & (prev_lower >= ord("a")) & (prev_lower <= ord("z"))
    )


@dataclass(frozen=True)
class TokenizedPieces:
    """Dictionary-encoded pieces: the ``distinct`` values, their token ``ids``, each piece's ``index`` and text ``offsets``."""

    distinct: pa.Array
    ids: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    def token_ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        ids, piece_offsets = flatten_lists(self.ids.take(self.index))
        return ids, piece_offsets[self.offsets]

    def token_counts(self) -> np.ndarray:
        """Return the number of tokens in each piece."""
        return pc.list_value_length(self.ids).to_numpy()[self.index]

    def char_counts(self) -> np.ndarray:
        """Return the number of code points in each piece."""
        return pc.utf8_length(self.distinct).to_numpy()[self.index]


class PieceEncoder:
    """A tokenizer with a bounded piece cache. It does not add special tokens, pad or truncate."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))
        self._known = pa.record_batch(
            {
                "piece": pa.array([], pa.string()),
                "ids": pa.array([], pa.list_(pa.uint32())),
            }
        )

    def pieces(self, texts: pa.Array) -> TokenizedPieces:
        """Split non-null texts into pieces and encode them."""
        data, offsets = flatten_strings(texts)
        is_boundary = self._safe_cuts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        distinct_pieces = pieces.dictionary
        return TokenizedPieces(
            distinct_pieces,
            self._ids_of(distinct_pieces),
            pieces.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._token_bytes is not None:
            is_boundary[1:-1] = _find_pretoken_boundaries(data)
        return is_boundary

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.Array:
        if self._known.nbytes > _REMEMBERED_BYTES:
            # Frequent pieces tend to be seen first, so evict the newer half of the cache.
            self._known = self._known.slice(0, len(self._known) // 2)
        input_idx = (
            pc.index_in(self._known["piece"], distinct_pieces).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(input_idx >= 0)
        cache_idx = np.full(len(distinct_pieces), -1)
        cache_idx[input_idx[cache_hits]] = cache_hits
        cache_misses = np.flatnonzero(cache_idx < 0)
        cache_idx[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        new_pieces = distinct_pieces.take(cache_misses)
        new_entries = [
            self._encode(new_pieces[start:stop])
            for start, stop in chunk_runs(flatten_strings(new_pieces)[1], 1 << 15)
        ]
        self._known = pa.concat_batches([self._known, *new_entries])
        pa.default_memory_pool().release_unused()
        return self._known["ids"].take(cache_idx)

    def _encode(self, pieces: pa.Array) -> pa.RecordBatch:
        """Encode uncached pieces, concatenating them where safe because per-call overhead exceeds the cost of one word."""
        data, offsets = flatten_strings(pieces)
        split_mask = ~self._safe_cuts(data)[offsets]
        split_mask[::_PIECES_PER_CALL] = True
        strings = (
            to_binary_array(data, offsets[split_mask]).view(pa.string()).to_pylist()
        )
        encoded = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        ids, token_offsets = flatten_lists(pa.array(encoded, pa.list_(pa.uint32())))
        if not split_mask.all():
            token_offsets = np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), offsets
            )
        return pa.record_batch(
            {"piece": pieces, "ids": to_list_array(ids, token_offsets)}
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | None
) -> Callable[[], PieceEncoder]:
    """Return a function that tasks call to get their worker's encoder. Executors need no access to ``tokenizer_file``.

    Workers retain broadcast values between tasks, so the encoder and its piece cache are reused.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"json": Path(tokenizer_file or default_tokenizer_file()).read_text("utf-8")}
    )

    def get_encoder() -> PieceEncoder:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = PieceEncoder(state["json"])
        return state["encoder"]

    return get_encoder
