"""Vectorised building blocks for the NumPy code that runs inside tasks."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def scramble(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Map integers one to one onto 64-bit values that look random, and unrelated between seeds."""
    mixed = values.astype(np.uint64)
    mixed += (seed + 1) * GOLDEN_RATIO_64 % 2**64
    mixed ^= mixed >> 30
    mixed *= HASH_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= HASH_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ordered pair of 64-bit values."""
    mixed = left * GOLDEN_RATIO_64
    mixed ^= mixed >> 32
    mixed += right
    return mixed


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Number the distinct values from 0, in order of first appearance."""
    array = values if isinstance(values, pa.Array) else pa.array(values)
    return array.dictionary_encode().indices.to_numpy().astype(np.int64)


def pair_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dense names of ordered pairs of dense names. Unlike hashes, they are equal only for equal pairs."""
    return factorize(left << 32 | right)


def first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """For each value, the index of its first appearance."""
    names = factorize(values)
    return np.flatnonzero(run_start_mask(np.maximum.accumulate(names)))[names]


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce every ``width`` consecutive values in log(width) passes. The two halves that are combined may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each item starts when items of these lengths lie end to end, followed by the total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray | list[int]) -> np.ndarray:
    """For each position in items of these lengths, the index of its item."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and lengths, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs in any column from the row before. The first row does."""
    heads = np.zeros(len(columns[0]), bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each maximal run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position of a byte array, the eight bytes from there on as a little-endian integer, padded by zeros."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose rows are the raw bytes of the slices between ``offsets``."""
    byte_offsets = pa.array(
        offsets if values.itemsize == 1 else offsets * values.itemsize
    ).cast(pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """The values in a binary or text column, end to end, and each row's offset among them. Null rows are empty."""
    blobs = column.cast(pa.large_binary())
    blobs = blobs.fill_null(b"") if blobs.null_count else blobs
    blobs = blobs.combine_chunks() if isinstance(blobs, pa.ChunkedArray) else blobs
    if not len(blobs):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = blobs.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(blobs) + 1, 8 * blobs.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
