"""Vectorised normalisation, tokenisation and hashing of text batches, using flat arrays."""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from ticksentry.llm.arrays import (
    to_binary_array,
    flatten_strings,
    lengths_to_offsets,
    find_true_runs,
)

SPACE = ord(" ")
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))


def letters_only(character: str) -> str:
    """Lowercase a letter, mark or digit, and map everything else to a space."""
    return character.lower()[0] if unicodedata.category(character)[0] in "LMN" else " "


def caseless(character: str) -> str:
    """Lowercase a character, and map all whitespace to a space."""
    return " " if character.isspace() else character.lower()[0]


def to_code_points(
    texts: pa.Array, normalize: Callable[[str], str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' code points, each mapped through ``normalize``, and the texts' offsets."""
    strings = texts.to_pylist()
    codes = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    alphabet = [*range(128), *np.unique(codes[codes >= 128]).tolist()]
    lookup_table = np.zeros(alphabet[-1] + 1, np.uint32)
    lookup_table[alphabet] = [ord(normalize(chr(code))) for code in alphabet]
    return lookup_table.take(codes), lengths_to_offsets(
        np.fromiter(map(len, strings), np.int64)
    )


def repeated_space_mask(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that directly follow another space in the same text."""
    is_space = codes == SPACE
    is_repeated = np.zeros(len(codes) + 1, bool)
    is_repeated[1:-1] = is_space[1:] & is_space[:-1]
    is_repeated[offsets] = False
    return is_repeated[:-1]


def collapse_whitespace(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Collapse each run of ASCII whitespace to one space, and return the texts' UTF-8 bytes and offsets."""
    data, offsets = flatten_strings(texts)
    data = data.copy()
    data[(data >= 0x09) & (data <= 0x0D)] = SPACE
    is_repeated = repeated_space_mask(data, offsets)
    return data[~is_repeated], offsets - np.searchsorted(
        np.flatnonzero(is_repeated), offsets
    )


@dataclass(frozen=True)
class Words:
    """Space-delimited words of a batch of texts: each word's start and end, and each text's offset into the words."""

    codes: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray, offsets: np.ndarray) -> "Words":
        """Tokenise the texts stored in ``codes`` at ``offsets``."""
        starts, ends = find_true_runs(codes != SPACE, offsets)
        return cls(codes, offsets[:-1], starts, ends, np.searchsorted(starts, offsets))

    def hashes(self) -> np.ndarray:
        """Return a polynomial hash of each word, scaled to be independent of the word's position."""
        powers = np.cumprod(
            np.broadcast_to(np.uint64(_HASH_MULTIPLIER), len(self.codes))
        )
        sums = np.add.reduceat((self.codes ^ SPACE) * powers, self.starts)
        return mix64(
            sums
            * powers[::-1][self.starts]
            * np.uint64(pow(_HASH_MULTIPLIER, -len(self.codes), 1 << 64))
        )

    def vocabulary(self) -> tuple[list[bytes], np.ndarray]:
        """Return the raw bytes of the distinct words, and each word's index into that vocabulary."""
        encoded = to_binary_array(
            self.codes[self.codes != SPACE], lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        return (
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
            encoded.indices.to_numpy(),
        )


def hash_strings(strings: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every input bit affects every output bit."""
    # The shifts and multipliers of the SplitMix64 finaliser.
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Return a 64-bit hash of every ``shingle_size`` consecutive words, given the words' unsigned hashes."""
    num_shingles = max(0, len(word_hashes) - shingle_size + 1)
    shingle_hashes = np.zeros(num_shingles, np.uint64)
    for offset in range(shingle_size):
        shingle_hashes *= np.uint64(_HASH_MULTIPLIER)
        shingle_hashes += word_hashes[offset : offset + num_shingles]
    return mix64(shingle_hashes)
