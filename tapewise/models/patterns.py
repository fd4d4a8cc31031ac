"""Boosting for histories with few distinct binned rows (patterns), such as the daily news counts of most symbols.

Rows with the same pattern always share leaves and margins, so trees can be grown on the deduplicated patterns weighted
by their sample counts. The left-child sums of all candidate splits then reduce to one small matrix product. The sums
are exact, so the trees are identical to those grown on individual rows.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tapewise.models import trees

# Above this many patterns, row-level histograms are cheaper.
MOST_PATTERNS = 400


class Patterns(NamedTuple):
    """Each row's pattern index, each candidate split's feature and bin, and a (patterns, splits) left-child mask."""

    of_row: np.ndarray
    features: np.ndarray
    cuts: np.ndarray
    goes_left: np.ndarray


def find_patterns(binned: np.ndarray, edges: np.ndarray) -> Patterns | None:
    """Deduplicate a history's binned rows. Return None if there are no duplicates, or too many patterns or splits."""
    rows = np.ascontiguousarray(binned.T).view(f"V{len(binned)}").ravel()
    _, first_indices, pattern_indices = np.unique(
        rows, return_index=True, return_inverse=True
    )
    features, split_bins = np.nonzero(np.isfinite(edges))
    if (
        len(first_indices) > min(MOST_PATTERNS, len(rows) - 1)
        or len(split_bins) >= trees.MAX_BINS
    ):
        return None
    return Patterns(
        pattern_indices,
        features,
        split_bins,
        binned[:, first_indices][features].T <= split_bins,
    )


class PatternTable:
    """Patterns of several histories, padded to one shape. Each row ends with a padding split where all patterns go left."""

    def __init__(self, history_patterns: Sequence[Patterns], bins: int):
        num_histories, (self.size, num_splits) = len(history_patterns), np.max(
            [p.goes_left.shape for p in history_patterns], axis=0
        )
        self.of_row = np.concatenate(
            [i * self.size + p.of_row for i, p in enumerate(history_patterns)]
        )
        self._features = np.zeros((num_histories, num_splits + 1), int)
        self._cuts = np.full((num_histories, num_splits + 1), bins - 1, np.uint8)
        self._goes_left = np.ones((num_histories, self.size, num_splits + 1))
        for i, (_, features, split_bins, goes_left) in enumerate(history_patterns):
            self._features[i, : len(split_bins)], self._cuts[i, : len(split_bins)] = (
                features,
                split_bins,
            )
            self._goes_left[i, : len(goes_left), : len(split_bins)] = goes_left
        self._goes_right = self._goes_left == 0

    def grow(
        self,
        stats: np.ndarray,
        allowed: np.ndarray,
        depth: int,
        penalty: float,
        min_weight: float,
    ) -> tuple[list[trees.Splits], np.ndarray]:
        """Grow one tree per history and output. Return the splits per level and the leaf index of each ``stats`` entry.

        ``stats`` has shape (outputs, patterns of all histories), and the ``allowed`` mask has shape (outputs, features).
        """
        (num_histories, num_patterns, num_splits), num_outputs, levels = (
            self._goes_left.shape,
            len(stats),
            [],
        )
        stats = np.ascontiguousarray(
            stats.reshape(num_outputs, num_histories, num_patterns).swapaxes(0, 1)
        )
        nodes = trees.init_root_nodes(
            num_histories * num_outputs, num_patterns
        ).reshape(stats.shape)
        totals = stats.sum(axis=2).ravel()
        allowed = allowed[:, self._features].swapaxes(0, 1).reshape(-1, 1, num_splits)
        pattern_offsets = (
            np.arange(num_histories * num_patterns).reshape(
                num_histories, 1, num_patterns
            )
            * num_splits
        )
        for level in range(depth):
            node_stats = np.zeros((2, len(totals) * num_patterns))
            flat_indices = nodes * num_patterns + np.arange(num_patterns)
            node_stats[0][flat_indices], node_stats[1][flat_indices] = (
                stats.real,
                stats.imag,
            )
            left_sums = (
                node_stats.reshape(2, num_histories, -1, num_patterns) @ self._goes_left
            ).reshape(2, -1, 1, num_splits)
            node_ids = np.arange(len(totals))
            splits = trees.split_nodes(
                left_sums,
                node_ids,
                totals,
                penalty,
                min_weight,
                allowed[node_ids >> level],
            )
            nodes = 2 * nodes + trees.take_unchecked(
                self._goes_right,
                pattern_offsets + trees.take_unchecked(splits.cut, nodes),
            )
            split_indices = (node_ids // (num_outputs << level), splits.cut)
            totals = splits.children
            levels.append(
                splits._replace(
                    slot=self._features[split_indices], cut=self._cuts[split_indices]
                )
            )
        return levels, nodes.swapaxes(0, 1).reshape(num_outputs, -1)
