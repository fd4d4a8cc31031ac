"""Find repeated byte sequences using a suffix array sorted only up to the minimum repeat length.

An MSD radix sort orders the suffixes by their first ``window`` bytes. The groups still tied after the last pass are
exactly the repeated windows. Spark partitions the array by each suffix's *minimizer*, the lowest hash among the
half-length substrings of its window, so that equal windows are sorted in the same task. See ``repeats`` for the job,
its output and its edge cases.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tapewise.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    pair_hashes,
    run_start_mask,
    sliding_reduce,
)
from tapewise.llm.texts import ByteTokens

DIGIT_BYTES = 8


def _radix_argsort(groups: np.ndarray, digits: np.ndarray) -> np.ndarray:
    """Return a stable argsort by group and digit. NumPy sorts 16-bit keys by counting, without comparisons."""
    keys = [
        digits.view("<u2").reshape(-1, 4).T,
        groups.astype("<u4").view("<u2").reshape(-1, 2).T,
    ]
    return np.lexsort(np.ascontiguousarray(np.concatenate(keys)))


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes. Every suffix must be at least that long.

    Returns indices into ``starts`` in stable sort order and a mask marking the start of each group of equal prefixes.
    Singleton groups are excluded from later passes, and a group is reordered only if its next digits differ.
    """
    uint64_view = sliding_uint64(data)
    order = np.arange(len(starts))
    tied = np.arange(len(starts))
    is_group_start = tied == 0
    for offset in range(0, depth, DIGIT_BYTES):
        excess_bits = 8 * max(offset + DIGIT_BYTES - depth, 0)
        digits = uint64_view[starts[order[tied]] + offset].byteswap() >> excess_bits
        start_mask = is_group_start[tied]
        groups = np.cumsum(start_mask) - 1
        needs_split = np.zeros(len(tied), bool)
        needs_split[groups[run_start_mask(digits) & ~start_mask]] = True
        indices = np.flatnonzero(needs_split[groups])
        sorted_indices = indices[_radix_argsort(groups[indices], digits[indices])]
        order[tied[indices]], digits[indices] = (
            order[tied[sorted_indices]],
            digits[sorted_indices],
        )
        start_mask |= run_start_mask(digits)
        is_group_start[tied] = start_mask
        tied = tied[~(start_mask & np.roll(start_mask, -1))]
    return order, is_group_start


@dataclass(frozen=True)
class SuffixSortMatcher:
    """Byte-window matcher for ``find_repeats``. By default, only matches against earlier documents count."""

    window: int = 50
    within_document: bool = False

    def split(self, texts: pa.ChunkedArray) -> ByteTokens:
        return ByteTokens(texts)

    def anchors(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ngram_size = self.window // 2
        ngram_hashes = (
            sliding_reduce(hashes.astype(np.uint64), ngram_size, pair_hashes)
            * GOLDEN_RATIO_64
        )
        if not self.within_document:
            minimizers = sliding_reduce(
                ngram_hashes, self.window - ngram_size + 1, np.minimum
            )
            return minimizers, np.cumsum(run_start_mask(minimizers))
        # Overlapping windows can also be equal, so distinguish occurrences by position.
        positions = np.arange(len(ngram_hashes), dtype=np.uint64)
        minimizer_positions = (
            sliding_reduce(
                ngram_hashes >> 24 << 24 | positions,
                self.window - ngram_size + 1,
                np.minimum,
            )
            & 0xFFFFFF
        ).view(np.int64)
        return ngram_hashes[minimizer_positions], minimizer_positions

    def earliest_equal(self, tokens: ByteTokens, starts: np.ndarray) -> np.ndarray:
        order, is_group_start = sort_suffixes(tokens.data, starts, self.window)
        first_occurrence = np.empty_like(order)
        first_occurrence[order] = order[is_group_start][np.cumsum(is_group_start) - 1]
        return first_occurrence
