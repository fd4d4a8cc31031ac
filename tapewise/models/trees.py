"""NumPy helpers for training shallow histogram-based decision trees on one symbol's history.

Trees are complete binary trees, trained in batches. The nodes of a level are indexed across all trees, and node ``k``
has the children ``2k`` and ``2k + 1``. Each row has a target and a weight, packed as the real and imaginary parts of a
complex number so that a single addition sums both. A leaf predicts its target sum divided by its weight sum.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tapewise.models.newton import class_probabilities

# Bin indices are stored as single bytes.
MAX_BINS = 256
MIN_GAIN = 1e-9

# Summands are quantized to multiples of this, so sums are exact in any order and fits are reproducible on any cluster.
QUANTIZATION_STEP = 2.0**-20

# Scaling labels by this lets one double hold both the sample count and the label sum exactly, up to 2**26 samples.
POSITIVE_LABEL_SCALE = 2.0**-26

# Array elements processed per batch, chosen to keep the working arrays in the CPU cache.
CELLS_AT_ONCE = 2**16

# The equivalent batch size for steps that use about ten working arrays.
HISTOGRAM_BATCH_SIZE = 2**14

# Multiplying histograms by this matrix gives their prefix sums.
_PREFIX_SUM_MATRIX = np.triu(np.ones((MAX_BINS, MAX_BINS)))

Level = tuple[np.ndarray, np.ndarray]


class Trees(NamedTuple):
    """Each node's split feature and threshold by level, and all leaf values. Values above a threshold go right."""

    levels: Sequence[Level]
    leaves: np.ndarray


class Splits(NamedTuple):
    """The feature slot, threshold bin and gain for each node of a level. ``children`` holds both children's sums."""

    slot: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    children: np.ndarray


def slice_trees(trees: Trees, start: int, stop: int) -> Trees:
    """Return the trees from index ``start`` (inclusive) to ``stop`` (exclusive)."""
    levels = [
        tuple(array[start << d : stop << d] for array in level)
        for d, level in enumerate(trees.levels)
    ]
    return Trees(levels, trees.leaves[start << len(levels) : stop << len(levels)])


def concat_trees(parts: Sequence[Trees], num_models: int = 1) -> list[Trees]:
    """Concatenate ``parts`` into one ensemble per model. Each part's trees are divided evenly among the models."""

    def concat_by_model(arrays: Sequence[np.ndarray]) -> np.ndarray:
        return np.hstack([array.reshape(num_models, -1) for array in arrays])

    levels = [
        list(map(concat_by_model, zip(*level)))
        for level in zip(*(part.levels for part in parts))
    ]
    leaves = concat_by_model([part.leaves for part in parts])
    return [
        Trees([(feature[i], cut[i]) for feature, cut in levels], leaves[i])
        for i in range(num_models)
    ]


def unbin_thresholds(trees: Trees, edges: np.ndarray) -> Trees:
    """Convert split thresholds from bin indices to feature values."""
    return Trees(
        [(feature, edges[feature, cut]) for feature, cut in trees.levels], trees.leaves
    )


def compute_bin_edges(columns: np.ndarray, bins: int) -> np.ndarray:
    """Compute the upper edges of each feature's quantile bins. Low-cardinality features get one bin per value."""
    edges = np.full((len(columns), bins), np.inf)
    for feature_edges, column in zip(edges, columns):
        values, counts = np.unique(column, return_counts=True)
        split_indices = np.arange(len(values) - 1)
        if len(values) > bins:
            quantile_indices = np.unique(
                np.searchsorted(
                    counts.cumsum(), np.arange(1, bins) * len(column) / bins
                )
            )
            split_indices = quantile_indices[quantile_indices < len(split_indices)]
        feature_edges[: len(split_indices)] = (
            values[split_indices] / 2 + values[split_indices + 1] / 2
        )
    return edges


def to_bins(columns: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Convert feature values of shape (features, rows) to bin indices."""
    return np.stack(
        [
            np.searchsorted(bin_edges, column)
            for bin_edges, column in zip(edges, columns)
        ]
    ).astype(np.uint8)


def init_root_nodes(trees: int, rows: int) -> np.ndarray:
    """Assign every row to the root of every tree, returning node indices of shape (trees, rows)."""
    return np.repeat(np.arange(trees), rows).reshape(trees, rows)


def take_unchecked(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Call ``take`` with indices known to be valid. Skipping the bounds check makes it over twice as fast."""
    return values.take(indices, axis, mode="wrap")


def gather_node_values(
    columns: np.ndarray, rows: np.ndarray, nodes: np.ndarray, feature: np.ndarray
) -> np.ndarray:
    """Return each row's value for the feature assigned to its node."""
    flat_indices = take_unchecked(feature * columns.shape[1], nodes)
    flat_indices += rows
    return take_unchecked(columns, flat_indices)


def descend(
    columns: np.ndarray, rows: np.ndarray, nodes: np.ndarray, levels: Sequence[Level]
) -> np.ndarray:
    """Route rows from their current ``nodes`` through ``levels`` and return the resulting node indices."""
    for feature, cut in levels:
        goes_right = gather_node_values(columns, rows, nodes, feature) > take_unchecked(
            cut, nodes
        )
        nodes = nodes + nodes
        nodes += goes_right
    return nodes


def histograms(
    binned: np.ndarray, nodes: np.ndarray, num_nodes: int, stats: np.ndarray, bins: int
) -> np.ndarray:
    """Sum ``stats`` into histograms of shape (nodes, features, bins)."""
    num_features = len(binned)
    sums = np.zeros(num_nodes * num_features * bins, complex)
    for start in range(0, len(nodes), HISTOGRAM_BATCH_SIZE):
        batch = slice(start, start + HISTOGRAM_BATCH_SIZE)
        node_offsets = nodes[batch] * (num_features * bins)
        batch_stats = stats[batch]
        for feature, column in enumerate(binned[:, batch]):
            np.add.at(sums[feature * bins :], node_offsets + column, batch_stats)
    return sums.reshape(num_nodes, num_features, bins)


def build_label_histograms(
    binned: np.ndarray,
    rows: np.ndarray,
    nodes: np.ndarray,
    tried: np.ndarray,
    counts: np.ndarray,
    bins: int,
) -> np.ndarray:
    """Build ``histograms`` of each node's candidate features (``tried``) from the output of ``pack_label_counts``."""
    node_offsets = nodes * bins
    flat_indices = (
        node_offsets + gather_node_values(binned, rows, nodes, feature)
        for feature in tried.T
    )
    packed = np.stack(
        [
            np.bincount(idx, counts, len(tried) * bins).reshape(-1, bins)
            for idx in flat_indices
        ],
        axis=1,
    )
    sums = np.empty(packed.shape, complex)
    sums.imag = np.floor(packed)
    sums.real = (packed - sums.imag) / POSITIVE_LABEL_SCALE
    return sums


def pack_label_counts(labels: np.ndarray, sample_counts: np.ndarray) -> np.ndarray:
    """Pack each row's sample count into a double's integer part and its label-1 count into the fractional part."""
    return sample_counts * (1 + POSITIVE_LABEL_SCALE * labels)


def cumulative_bin_sums(sums: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """Return prefix sums over histogram bins, of shape (2, nodes, features, bins): targets, then weights."""
    bins = sums.shape[2]
    out = np.empty((2, *sums.shape)) if out is None else out
    flat_sums = sums.reshape(-1, bins)
    batch_size = HISTOGRAM_BATCH_SIZE // bins
    prefix_matrix = _PREFIX_SUM_MATRIX[:bins, :bins].copy()
    for start in range(0, len(flat_sums), batch_size):
        batch = slice(start, start + batch_size)
        for values, prefix_sums in zip(
            (flat_sums[batch].real, flat_sums[batch].imag), out
        ):
            np.matmul(
                values.copy(), prefix_matrix, out=prefix_sums.reshape(-1, bins)[batch]
            )
    return out


def _select_widest_gap_split(score: np.ndarray, bins: int) -> np.ndarray:
    """Per node, pick the feature with the most top-scoring thresholds and return the middle one's flat index."""
    is_best = (score == score.max(axis=1, keepdims=True)).reshape(
        len(score), score.shape[1] // bins, bins
    )
    slot = is_best.sum(axis=2).argmax(axis=1)
    cumulative_ties = is_best[np.arange(len(score)), slot].cumsum(axis=1)
    return slot * bins + (2 * cumulative_ties >= cumulative_ties[:, -1:]).argmax(axis=1)


def _score_splits(
    left_sums: np.ndarray, penalty: float, min_weight: float
) -> np.ndarray:
    """Score each candidate split as the sum of its children's scores, or 0 if either is below ``min_weight``."""
    left_target, left_weight = left_sums.reshape(2, left_sums.shape[1], -1)
    right_score, right_weight = (
        sums[:, -1].repeat(sums.shape[1]).reshape(sums.shape)
        for sums in (left_target, left_weight)
    )
    right_score -= left_target
    right_weight -= left_weight
    below_min_weight = (left_weight < min_weight) | (right_weight < min_weight)
    score = np.square(left_target)
    score /= left_weight + penalty
    right_weight += penalty
    right_score *= right_score
    right_score /= right_weight
    score += right_score
    np.copyto(score, 0, where=below_min_weight)
    return score.reshape(left_sums.shape[1:])


def split_nodes(
    left_sums: np.ndarray,
    nodes: np.ndarray,
    totals: np.ndarray,
    penalty: float,
    min_weight: float,
    allowed: np.ndarray | None = None,
    widest: bool = False,
) -> Splits:
    """Like ``find_best_splits`` for a level's ``totals``, but search only the ``nodes`` covered by ``left_sums``."""
    _, num_nodes, num_features, bins = left_sums.shape
    best_indices = np.empty(num_nodes, int)
    best_scores = np.empty(num_nodes)
    batch_size = max(1, HISTOGRAM_BATCH_SIZE // (num_features * bins))
    for start in range(0, num_nodes, batch_size):
        batch = slice(start, start + batch_size)
        score = _score_splits(left_sums[:, batch], penalty, min_weight)
        if allowed is not None:
            score[~allowed[batch]] = 0
        score = score.reshape(len(score), -1)
        best_indices[batch] = (
            _select_widest_gap_split(score, bins) if widest else score.argmax(axis=1)
        )
        best_scores[batch] = score[np.arange(len(score)), best_indices[batch]]

    gain = best_scores - totals.real[nodes] ** 2 / (totals.imag[nodes] + penalty)
    accepted = np.flatnonzero(gain > MIN_GAIN)
    parents, (slot, cut) = nodes[accepted], np.divmod(best_indices[accepted], bins)
    slots = np.zeros(len(totals), int)
    cuts = np.full(len(totals), bins - 1, np.uint8)
    gains = np.zeros(len(totals))
    slots[parents], cuts[parents], gains[parents] = slot, cut, gain[accepted]
    child_sums = totals.repeat(2)
    child_sums[2 * parents] = (
        left_sums[0, accepted, slot, cut] + 1j * left_sums[1, accepted, slot, cut]
    )
    child_sums[1::2] -= child_sums[::2]
    return Splits(slots, cuts, gains, child_sums)


def find_best_splits(
    sums: np.ndarray,
    penalty: float,
    min_weight: float,
    allowed: np.ndarray | None = None,
    widest: bool = False,
) -> Splits:
    """Find each node's best split among its ``allowed`` features. If no gain exceeds ``MIN_GAIN``, all rows go left.

    Ties go to the first split, or with ``widest`` to the one with the largest margin on both sides.
    """
    totals = sums[:, 0].sum(axis=1)
    splittable = np.flatnonzero(totals.imag >= 2 * min_weight)
    allowed = None if allowed is None else allowed[splittable]
    return split_nodes(
        cumulative_bin_sums(sums[splittable]),
        splittable,
        totals,
        penalty,
        min_weight,
        allowed,
        widest,
    )


def grow_levels(
    binned: np.ndarray,
    bins: int,
    nodes: np.ndarray,
    stats: np.ndarray,
    allowed: np.ndarray,
    depth: int,
    penalty: float,
    min_weight: float,
) -> tuple[list[Splits], np.ndarray]:
    """Grow trees from root ``nodes`` on their ``allowed`` features. Return each level's splits and each row's leaf.

    Histograms are kept only for nodes that can still be split. Only the lower-weight sibling's histogram is built
    from the rows; the other is derived by subtracting it from the parent's.
    """
    levels = []
    used_features = np.flatnonzero(allowed.any(axis=0))
    binned, allowed, rows, active_nodes = (
        binned[used_features],
        allowed[:, used_features],
        np.arange(len(nodes)),
        np.arange(len(allowed)),
    )
    left_sums = cumulative_bin_sums(
        histograms(binned, nodes, len(active_nodes), stats, bins)
    )
    totals = left_sums[0, :, 0, -1] + 1j * left_sums[1, :, 0, -1]
    while True:
        feature_mask = None if allowed.all() else allowed[active_nodes >> len(levels)]
        splits = split_nodes(
            left_sums, active_nodes, totals, penalty, min_weight, feature_mask
        )
        levels.append(
            splits._replace(slot=used_features[splits.slot] * (splits.gain > 0))
        )
        nodes = descend(binned, rows, nodes, [(splits.slot, splits.cut)])
        totals = splits.children
        if len(levels) == depth:
            return levels, nodes

        smaller_nodes = 2 * active_nodes + (
            totals.imag[2 * active_nodes + 1] < totals.imag[2 * active_nodes]
        )
        can_split_larger, can_split_both = (splits.gain[active_nodes] > 0) & (
            totals.imag[[smaller_nodes ^ 1, smaller_nodes]] >= 2 * min_weight
        )
        parents = np.concatenate(
            [
                np.flatnonzero(can_split_both),
                np.flatnonzero(can_split_larger & ~can_split_both),
            ]
        )
        smaller_nodes = smaller_nodes[parents]
        node_to_hist = np.full(len(totals), -1)
        node_to_hist[smaller_nodes] = np.arange(len(smaller_nodes))
        hist_rows = np.flatnonzero(take_unchecked(node_to_hist >= 0, nodes))
        hist_indices = take_unchecked(node_to_hist, take_unchecked(nodes, hist_rows))
        sums = histograms(
            take_unchecked(binned, hist_rows, axis=1),
            hist_indices,
            len(smaller_nodes),
            take_unchecked(stats, hist_rows),
            bins,
        )
        child_sums = np.empty((2, 2 * len(parents), *left_sums.shape[2:]))
        for parent_sums, smaller_sums, buffer in zip(
            left_sums,
            cumulative_bin_sums(sums, out=child_sums[:, len(parents) :]),
            child_sums,
        ):
            larger_sums = parent_sums.take(
                parents, axis=0, out=buffer[: len(parents)], mode="wrap"
            )
            larger_sums -= smaller_sums
        active_nodes = np.concatenate(
            [smaller_nodes ^ 1, smaller_nodes[: can_split_both.sum()]]
        )
        left_sums = child_sums[:, : len(active_nodes)]


def quantize(values: np.ndarray) -> np.ndarray:
    """Round values to the nearest multiple of ``QUANTIZATION_STEP``."""
    return np.rint(values * (1 / QUANTIZATION_STEP)) * QUANTIZATION_STEP


def compute_gradient_stats(
    margins: np.ndarray, hits: np.ndarray, sample_counts: np.ndarray
) -> np.ndarray:
    """Compute the log loss's negative gradients (targets) and Hessians (weights), so each leaf takes a Newton step.

    Each margin represents ``sample_counts`` sampled rows, of which ``hits`` belong to its output's class.

    All K softmax classes are updated simultaneously, so each step is scaled by (K - 1) / K, as in
    J. Friedman, "Greedy Function Approximation: A Gradient Boosting Machine" (2001).
    """
    probs = (
        class_probabilities(margins)
        if len(margins) > 1
        else 1 / (1 + np.exp(-margins.clip(min=-100)))
    )
    stats = np.empty(margins.shape, complex)
    stats.real = hits - sample_counts * quantize(probs)
    stats.imag = sample_counts * quantize(
        len(margins) / max(len(margins) - 1, 1) * probs * (1 - probs)
    )
    return stats


def random_uint64(rng: np.random.Generator, shape: int | tuple[int, ...]) -> np.ndarray:
    """Generate random unsigned 64-bit integers for use as row hashes or salts."""
    return rng.integers(2**64, size=shape, dtype=np.uint64)


def sample_rows(hashes: np.ndarray, salts: np.ndarray, share: float) -> np.ndarray:
    """Return a row sampling mask of shape (trees, rows), based on each row's hash times the tree's odd salt."""
    return hashes * (salts[:, None] | np.uint64(1)) <= np.uint64(
        min(int(share * 2**64), 2**64 - 1)
    )


def sample_features(
    rng: np.random.Generator, trees: int, features: int, share: float
) -> np.ndarray:
    """Return a per-tree mask that selects a random fraction (``share``) of the features, and always at least one."""
    return rng.random((trees, features)).argsort(axis=1) < max(1, int(share * features))


def _find_leaf_indices(
    bitmaps: np.ndarray, level_predicates: Sequence[np.ndarray], rows: int
) -> np.ndarray:
    """Return per-tree leaf indices of shape (trees, rows), given predicate bitmaps and each node's predicate index."""
    num_trees = len(level_predicates[0])
    num_words = bitmaps.shape[1]
    node_masks = np.full((num_trees, num_words), ~np.uint64(0))
    leaves = np.zeros(
        (num_trees, rows), np.min_scalar_type(2 ** len(level_predicates) - 1)
    )
    for depth, predicate_ids in enumerate(level_predicates, start=1):
        right_masks = node_masks & take_unchecked(bitmaps, predicate_ids, axis=0)
        goes_right = np.bitwise_or.reduce(
            right_masks.reshape(num_trees, -1, num_words), axis=1
        )
        leaves += leaves + np.unpackbits(goes_right.view(np.uint8), axis=1, count=rows)
        if depth < len(level_predicates):
            node_masks = np.stack(
                [node_masks ^ right_masks, right_masks], axis=1
            ).reshape(-1, num_words)
    return leaves


def sum_leaf_values(trees: Trees, columns: np.ndarray, num_outputs: int) -> np.ndarray:
    """Sum each row's leaf values into shape (outputs, rows). Tree ``t`` contributes to output ``t % num_outputs``.

    Thresholds lie on bin edges, so there are few distinct split predicates. Each is evaluated once into a bitmap with
    one bit per row, which lets a node route 64 rows in a single operation.
    """
    features, cuts = map(np.concatenate, zip(*trees.levels))
    thresholds, node_threshold_ids = np.unique(cuts, return_inverse=True)
    predicates, predicate_ids = np.unique(
        node_threshold_ids * len(columns) + features, return_inverse=True
    )
    num_trees, (threshold_ids, feature_ids) = len(trees.levels[0][0]), np.divmod(
        predicates, len(columns)
    )
    level_predicates = np.split(
        predicate_ids,
        [(num_trees << depth) - num_trees for depth in range(1, len(trees.levels))],
    )
    totals = np.zeros((num_outputs, columns.shape[1]))
    row_batch_size = 64 * max(1, CELLS_AT_ONCE // len(predicates))
    for offset in range(0, columns.shape[1], row_batch_size):
        batch = columns[:, offset : offset + row_batch_size]
        batch_totals = totals[:, offset : offset + row_batch_size]
        num_rows = batch.shape[1]
        bits = np.packbits(batch[feature_ids] > thresholds[threshold_ids, None], axis=1)
        bitmaps = np.zeros((len(bits), -(-num_rows // 64)), np.uint64)
        bitmaps.view(np.uint8)[:, : bits.shape[1]] = bits
        tree_batch_size = num_outputs * max(
            1, CELLS_AT_ONCE // (num_rows * num_outputs)
        )
        for start in range(0, num_trees, tree_batch_size):
            stop = min(start + tree_batch_size, num_trees)
            leaves = _find_leaf_indices(
                bitmaps,
                [
                    level[start << d : stop << d]
                    for d, level in enumerate(level_predicates)
                ],
                num_rows,
            )
            leaf_values = take_unchecked(
                trees.leaves,
                leaves + (np.arange(start, stop)[:, None] << len(level_predicates)),
            )
            for contribution in leaf_values.reshape(-1, num_outputs, num_rows):
                batch_totals += contribution
    return totals
