"""Golomb-Rice coding (Golomb coding with a power-of-two divisor) of a sorted set of hashes.

Gaps between uniformly distributed values are geometrically distributed, so the code is within a few percent of the
entropy. The layout is the value count (4 bytes), the remainder width (1 byte), all remainders, and then all quotients
in unary.
"""

import math
import struct

import numpy as np

_HEADER_FORMAT = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty array of distinct non-negative integers sorted in ascending order."""
    gaps = np.diff(values, prepend=-1) - 1
    width = max(0, round(math.log2(math.log(2) * (gaps.mean() + 1))))
    remainders = ((gaps[:, None] >> np.arange(width)) & 1).astype(np.uint8)
    stop_bits = np.cumsum((gaps >> width) + 1) - 1
    quotients = np.zeros(stop_bits[-1] + 1, np.uint8)
    quotients[stop_bits] = 1
    bits = np.concatenate([remainders.ravel(), quotients])
    return struct.pack(_HEADER_FORMAT, len(values), width) + np.packbits(bits).tobytes()


def decode(encoded: bytes) -> np.ndarray:
    """Decode the output of :func:`encode` into the original sorted values."""
    count, width = struct.unpack_from(_HEADER_FORMAT, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    remainders = bits[: count * width].reshape(count, width) @ (1 << np.arange(width))
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum((quotients << width) + remainders + 1) - 1
