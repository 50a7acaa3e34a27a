"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., ICDE 2006).

Values are encoded in blocks of 256 as deltas from the block's minimum, its *base*. Candidate bit widths come from a
few percentiles of those deltas, and the one that minimises the block size is used. Each block is packed least
significant bit first, padded to a whole byte, and contains:

1. the low ``width`` bits of all 256 deltas;
2. an *exception* for each delta that doesn't fit: its position (8 bits), then its remaining ``high_width`` bits.

The index stores each block's byte offset, so blocks can be decoded independently.
"""

import numpy as np

from ticksentry.llm.arrays import lengths_to_offsets, lengths_to_run_ids, concat_ranges

BLOCK = 256
PERCENTILES = (75, 85, 90, 95, 98, 100)
INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("start", "<u8"),
        ("base", "<u4"),
        ("width", "u1"),
        ("high_width", "u1"),
        ("exceptions", "u1"),
    ]
)
_POSITION_BITS = 8
_CHUNK_SIZE = 256 * BLOCK


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def compute_block_sizes(index: np.ndarray) -> np.ndarray:
    """Return the encoded size of each block in bytes."""
    width, high_width, exceptions = (
        index[name].astype(np.int64) for name in ("width", "high_width", "exceptions")
    )
    return (BLOCK * width + exceptions * (_POSITION_BITS + high_width) + 7) // 8


def _compute_bit_offsets(
    index: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bit offsets of the low bits and exceptions, relative to the first block, and each exception's block."""
    start = 8 * (index["start"] - index["start"][0]).astype(np.int64)
    width = index["width"].astype(np.int64)
    block_ids = lengths_to_run_ids(index["exceptions"])
    relative_offsets = concat_ranges(0, index["exceptions"]) * (
        index["high_width"][block_ids] + _POSITION_BITS
    )
    return (
        start[:, None] + width[:, None] * np.arange(BLOCK),
        (start + BLOCK * width)[block_ids] + relative_offsets,
        block_ids,
    )


def _choose_widths(sorted_blocks: np.ndarray) -> np.ndarray:
    """Return an index entry with the most compact candidate width for each sorted block, leaving ``start`` unset."""
    deltas = sorted_blocks - sorted_blocks[:, :1]
    candidates = np.zeros((len(PERCENTILES), len(sorted_blocks)), INDEX_ENTRY_DTYPE)
    for candidate, percentile in zip(candidates, PERCENTILES):
        width = _bit_length(deltas[:, (BLOCK - 1) * percentile // 100])
        candidate["base"], candidate["width"] = sorted_blocks[:, 0], width
        candidate["high_width"] = _bit_length(deltas[:, -1]) - width
        candidate["exceptions"] = (
            deltas > ((1 << width) - 1).astype(np.uint32)[:, None]
        ).sum(axis=1, dtype=np.uint8)
    return candidates[
        compute_block_sizes(candidates).argmin(axis=0), np.arange(len(sorted_blocks))
    ]


def _encode_chunk(blocks: np.ndarray, byte_offset: int) -> tuple[np.ndarray, bytes]:
    index = _choose_widths(np.sort(blocks, axis=1))
    starts = lengths_to_offsets(compute_block_sizes(index))
    index["start"] = byte_offset + starts[:-1]
    deltas = blocks - index["base"][:, None]
    width = index["width"][:, None].astype(np.int64)
    low = deltas & ((1 << width) - 1).astype(np.uint32)
    low_offsets, exception_offsets, block_ids = _compute_bit_offsets(index)
    positions = np.flatnonzero(low != deltas) % BLOCK
    high = deltas[block_ids, positions] >> width[block_ids, 0]

    # Accumulate each 32-bit word in 64 bits; the upper half holds the overflow into the next word.
    wide_words = np.zeros(starts[-1] // 4 + 1, np.int64)
    for offsets, fields in (
        (low_offsets.ravel(), low.ravel()),
        (exception_offsets, positions),
        (exception_offsets + _POSITION_BITS, high),
    ):
        np.add.at(wide_words, offsets >> 5, fields << (offsets & 31))
    words = wide_words.astype("<u4")
    words[1:] |= (wide_words[:-1] >> 32).astype("<u4")
    return index, words.tobytes()[: starts[-1]]


def encode(values: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Encode ``values`` into an index and packed blocks. The last block is padded with the last value."""
    entries = [np.zeros(0, INDEX_ENTRY_DTYPE)]
    packed_chunks = []
    size = 0
    for start in range(0, len(values), _CHUNK_SIZE):
        chunk = values[start : start + _CHUNK_SIZE].astype(np.uint32)
        index, packed = _encode_chunk(
            np.pad(chunk, (0, -len(chunk) % BLOCK), "edge").reshape(-1, BLOCK), size
        )
        entries.append(index)
        packed_chunks.append(packed)
        size += len(packed)
    return np.concatenate(entries), b"".join(packed_chunks)


def decode(index: np.ndarray, packed: bytes) -> np.ndarray:
    """Decode consecutive blocks from their index entries and packed bytes."""
    if not len(index):
        return np.zeros(0, np.uint32)
    words = np.frombuffer(packed + bytes(8 + -len(packed) % 4), "<u4").astype(np.int64)
    wide_words = words[:-1] | (words[1:] << 32)

    def read_bits(offsets: np.ndarray, width: np.ndarray | int) -> np.ndarray:
        return (wide_words.take(offsets >> 5) >> (offsets & 31)) & (
            (np.int64(1) << width) - 1
        )

    low_offsets, exception_offsets, block_ids = _compute_bit_offsets(index)
    deltas = read_bits(low_offsets, index["width"][:, None])
    high = read_bits(exception_offsets + _POSITION_BITS, index["high_width"][block_ids])
    deltas[block_ids, read_bits(exception_offsets, _POSITION_BITS)] |= (
        high << index["width"][block_ids]
    )
    return (deltas.astype(np.uint32) + index["base"][:, None]).ravel()
