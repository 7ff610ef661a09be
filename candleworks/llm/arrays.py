"""Represent a batch of texts as flat NumPy arrays of characters or words."""

from __future__ import annotations

import string
import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

WHITESPACE = string.whitespace.encode()
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. The words of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    """Concatenated UTF-8 bytes of all texts, ASCII-lowercased, with a newline on either side of each text."""
    origins: np.ndarray
    """Start offset of each text in ``data``, followed by the total length."""
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return owners(np.diff(self.bounds))


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Tokenize texts on the given ASCII separators, which must include newline. Null texts produce no words."""
    encoded = (
        texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    data = b"\n".join([b"", *encoded, b""]).lower()
    text_offsets = np.cumsum([1, *(len(text) + 1 for text in encoded)])
    is_word_byte = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    starts, ends = (
        (np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1)
        .reshape(-1, 2)
        .T.copy()
    )
    hashes = _hash_byte_ranges(data, starts, ends - starts)
    return Words(
        np.frombuffer(data, np.uint8),
        text_offsets,
        starts,
        ends,
        hashes,
        np.searchsorted(starts, text_offsets),
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the length of each text. Nulls are treated as empty."""
    decoded = texts.fill_null("").to_numpy(zero_copy_only=False)
    return np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4"), np.array(
        [*map(len, decoded)], np.int64
    )


@cache
def category_table(*prefixes: str) -> np.ndarray:
    """Map each code point to the index of the first prefix matching its Unicode category, else ``len(prefixes)``."""

    @cache
    def find_prefix_index(category: str) -> int:
        return next(
            (i for i, prefix in enumerate(prefixes) if category.startswith(prefix)),
            len(prefixes),
        )

    return np.fromiter(
        map(
            find_prefix_index,
            map(unicodedata.category, map(chr, range(sys.maxunicode + 1))),
        ),
        np.uint8,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_ngrams(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute an order-sensitive hash for each n-gram of ``hashes``. N-grams must be non-empty and may overlap."""
    positions = positions_within_groups(lengths)
    positional_hashes = mix64(
        hashes[np.repeat(starts, lengths) + positions]
        + positions.view(np.uint64) * GOLDEN_RATIO
    )
    return np.add.reduceat(positional_hashes, offsets(lengths)[:-1])


def offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous groups to their start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def owners(counts: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of contiguous groups."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group, given the sizes of contiguous groups."""
    bounds = offsets(counts)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)


def _hash_byte_ranges(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading 8-byte chunks. Most words fit in a single chunk."""
    chunks = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
    hashes = mix64(
        chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_range_idx = np.flatnonzero(lengths > 8)
    tail_chunk_counts = (lengths[long_range_idx] - 1) // 8
    range_idx = np.repeat(long_range_idx, tail_chunk_counts)
    byte_offsets = 8 * positions_within_groups(tail_chunk_counts) + 8
    tail_chunks = (
        chunks[starts[range_idx] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[range_idx] - byte_offsets, 8)]
    )
    np.add.at(
        hashes,
        range_idx,
        mix64(tail_chunks + byte_offsets.view(np.uint64) * GOLDEN_RATIO),
    )
    return hashes
