"""Vectorised word splitting and hashing for batches of text, using NumPy."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cartorio.llm.batches import (
    flatten_binary_array,
    sizes_to_offsets,
    positions_within_groups,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class SymbolSequences(NamedTuple):
    """Texts encoded as integer sequences: text ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function, so that every output bit depends on every input bit."""
    values = values.astype(np.uint64)
    values += GOLDEN_GAMMA
    values ^= values >> 30
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end of the data."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


def find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of each word in a buffer of concatenated texts."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def byte_symbols(texts: pa.Array) -> SymbolSequences:
    """Convert each text to a sequence of bytes."""
    return SymbolSequences(*flatten_binary_array(texts))


def word_symbols(texts: pa.Array) -> SymbolSequences:
    """Convert each text to a sequence of 64-bit word hashes."""
    data, offsets = flatten_binary_array(texts)
    starts, ends = find_word_boundaries(data, offsets)
    chunk_counts = (ends - starts + 7) // 8
    chunk_starts = np.repeat(starts, chunk_counts) + 8 * positions_within_groups(
        chunk_counts
    )
    bytes_left = np.repeat(ends, chunk_counts) - chunk_starts
    chunks = (
        sliding_uint64(data)[chunk_starts] & LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
    )
    hashes = range_sums(
        mix64(chunks + GOLDEN_GAMMA * bytes_left.astype(np.uint64)),
        sizes_to_offsets(chunk_counts),
    )
    return SymbolSequences(hashes, np.searchsorted(starts, offsets))


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash every complete sliding window of ``width`` symbols."""
    num_windows = max(len(symbols) - width + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += symbols[offset : offset + num_windows]
    return mix64(hashes)


def range_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets, modulo 2 ** 64."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])
