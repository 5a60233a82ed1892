"""Executor-side helpers for converting text and fixed-width records between Arrow and NumPy.

Variable-length sequences are stored as one flat array plus an offsets array, ``bounds``:
sequence ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Rows = TypeVar("Rows", pa.RecordBatch, pa.Table)

# Approximate number of bytes of text that a task processes at a time.
BLOCK_BYTES = 4 << 20


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: ``codes`` index into a ``vocabulary`` of distinct byte strings."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, in order."""
        vocab_hashes = map(xxhash.xxh3_64_intdigest, np.asarray(self.vocabulary))
        return np.fromiter(vocab_hashes, np.uint64)[self.codes]


def slice_by_bytes(
    batch: Rows, column: str, n_bytes: int = BLOCK_BYTES
) -> Iterator[Rows]:
    """Yield consecutive slices of whole rows, each with about ``n_bytes`` in ``column``."""
    sizes = np.asarray(pc.binary_length(batch[column]).fill_null(0))
    for start, end in pairwise(run_bounds(np.cumsum(sizes) // n_bytes)):
        yield batch.slice(start, end - start)


def flatten(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary column into values and row offsets, treating null as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    flat = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return flat, (bounds - bounds[0]) // flat.itemsize


def to_binary_array(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from values and offsets; the inverse of ``flatten``."""
    offsets = pa.array(bounds * flat.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(flat).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def split_words(
    data: np.ndarray, bounds: np.ndarray, word_byte_mask: np.ndarray
) -> EncodedWords:
    """Tokenize each text into maximal runs of the bytes selected by ``word_byte_mask``."""
    in_word = word_byte_mask[data]
    is_boundary = np.diff(in_word, prepend=False, append=False)
    is_boundary[bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = in_word[boundaries[:-1]]
    words = to_binary_array(data, boundaries).filter(is_word).dictionary_encode()
    word_bounds = np.searchsorted(boundaries[:-1][is_word], bounds)
    return EncodedWords(words.dictionary, words.indices.to_numpy(), word_bounds)


def make_byte_mask(byte_values: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for each byte in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


def lengths_to_bounds(lengths) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def radix_argsort(*columns: np.ndarray) -> np.ndarray:
    """Return a stable argsort over non-negative integer columns, most significant column first.

    Each pass packs the row index into the low bits of the digits and sorts them directly, which
    is several times faster than an indirect sort.
    """
    order = np.arange(len(columns[0]))
    row_indices = order.astype(np.uint64)
    index_bits = len(order).bit_length()
    for column in reversed(columns):
        for shift in range(0, int(column.max(initial=0)).bit_length(), 64 - index_bits):
            digits = column.astype(np.uint64)[order]
            digits >>= shift
            digits <<= index_bits
            digits |= row_indices
            digits.sort()
            digits &= (1 << index_bits) - 1
            order = order[digits.view(np.int64)]
    return order


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function that uses the SplitMix64 multipliers."""
    mixed = values * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 32
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 29
    return mixed


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` bytes. Requires ``width >= 8``."""
    if len(data) < width:
        return np.empty(0, np.uint64)
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=1).copy()
    hashed_width = 8
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        hashes = mix64(hashes[:-step] + np.uint64(hashed_width)) + hashes[step:]
        hashed_width += step
    return mix64(hashes)
