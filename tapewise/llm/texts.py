"""Flat byte and word arrays for text batches, and an Arrow UDF wrapper for processing Spark columns in slices."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tapewise.llm.arrays import (
    sliding_uint64,
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    scramble,
    to_binary_array,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_BYTE = 0x20

# Process texts in slices of roughly this size so that the working arrays fit in the CPU cache.
SLICE_BYTES = 2**18
SLICE_ROWS = 2**11


def iter_slices(
    texts: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a column into slices of whole rows, each exceeding ``slice_bytes`` by at most one row."""
    sizes = (
        pc.binary_length(texts)
        .fill_null(0)
        .to_numpy()
        .clip(max(slice_bytes // SLICE_ROWS, 1))
    )
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // slice_bytes)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def sliced_udf(
    function: Callable[..., Sequence[np.ndarray | pa.Array | list]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct. ``function`` takes column slices and returns the struct's fields.

    The first column must be string or binary and determines the slice boundaries. The UDF is marked
    nondeterministic only to stop the optimizer from evaluating it twice when its result is filtered.
    """
    spark_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(spark_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(fields))]
        for row_slice in iter_slices(columns[0], slice_bytes):
            results = function(*(column[row_slice] for column in columns))
            field_arrays = [
                pa.array(values, field.type)
                for values, field in zip(results, fields, strict=True)
            ]
            chunks.append(pa.StructArray.from_arrays(field_arrays, fields=fields))
        return pa.concat_arrays(chunks)

    return arrow_udf(process_batch, spark_type).asNondeterministic()


def _is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == SPACE_BYTE) | (data - 0x09 <= 0x0D - 0x09)


class ByteTokens:
    """Texts as a flat array with one token per UTF-8 byte. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.source, self.source_bounds = from_binary_array(texts)
        self.data, self.bounds = self.source, self.source_bounds

    def hashes(self) -> np.ndarray:
        """Return an integer hash for each token, based only on its content."""
        return self.data

    def data_offsets(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the start offsets of the given tokens in ``data``."""
        return token_indices

    def source_offsets(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the start offsets of the given tokens in ``source``, the original input bytes."""
        return token_indices

    def window_starts(self, width: int) -> np.ndarray:
        """Return a mask of the positions where a window of ``width`` tokens starts and fits within one text."""
        lengths = np.diff(self.bounds)
        num_windows = np.maximum(lengths - width + 1, 0)
        return np.repeat(
            np.tile([True, False], len(lengths)),
            np.column_stack([num_windows, lengths - num_windows]).ravel(),
        )


class WordTokens(ByteTokens):
    """Texts tokenized into words, each followed by exactly one space in ``data``. ``lower`` lowercases ASCII only."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, lower: bool = False):
        super().__init__(texts)
        padded = np.insert(self.source, self.source_bounds[1:], SPACE_BYTE)
        keep_mask = ~_is_whitespace(padded)
        word_ends = np.flatnonzero(keep_mask[:-1] > keep_mask[1:]) + 1
        padded[word_ends], keep_mask[word_ends] = SPACE_BYTE, True
        self.data = padded[keep_mask]
        if lower:
            self.data |= (self.data - ord("A") <= ord("Z") - ord("A")).view(
                np.uint8
            ) << 5
        self.edges = np.concatenate([[0], np.flatnonzero(self.data == SPACE_BYTE) + 1])
        self.bounds = np.searchsorted(
            word_ends, self.source_bounds + np.arange(len(self.source_bounds))
        )

    def to_arrow(self) -> pa.Array:
        """Return one binary row per word, including its trailing space."""
        return to_binary_array(self.data, self.edges)

    def hashes(self) -> np.ndarray:
        uint64_view = sliding_uint64(self.data)
        starts = self.edges[:-1]
        lengths = np.diff(self.edges) - 1

        def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunks = uint64_view[offsets] << (
                8 * np.maximum(8 - remaining_bytes, 0)
            ).view(np.uint64)
            return scramble(scramble(chunks) + remaining_bytes.view(np.uint64))

        hashes = hash_chunks(starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        num_extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, num_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, num_extra_chunks)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(
                starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
            ),
        )
        return hashes

    def data_offsets(self, token_indices: np.ndarray) -> np.ndarray:
        return self.edges[token_indices]

    def source_offsets(self, token_indices: np.ndarray) -> np.ndarray:
        whitespace_mask = _is_whitespace(self.source)
        can_start_word = np.concatenate([[True], whitespace_mask])
        can_start_word[self.source_bounds] = True
        return np.flatnonzero(can_start_word & np.append(~whitespace_mask, True))[
            token_indices
        ]
