"""Per-symbol random forests and gradient-boosted trees."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tapewise.models import trees
from tapewise.models.newton import class_probabilities, one_hot
from tapewise.models.patterns import Patterns, PatternTable, find_patterns
from tapewise.models.per_symbol import (
    History,
    to_column_array,
    fit_groups,
    batch_by_size,
    repartition_by_group,
)
from tapewise.operators.profiling import PER_SYMBOL
from tapewise.operators.splits import SEED

MODEL_FIELDS = (
    "classes ARRAY<INT>, log_odds BOOLEAN, base ARRAY<DOUBLE>, "
    "split_features ARRAY<ARRAY<BIGINT>>, split_values ARRAY<ARRAY<DOUBLE>>, leaves ARRAY<DOUBLE>"
)

# Size limit for a batch of histories boosted together, measured in rows and histogram cells across their trees.
BOOSTING_BATCH_SIZE = 2**18


def serialize_trees(ensemble: trees.Trees) -> dict:
    """Convert a tree ensemble to the columns of a model row."""
    return {
        "split_features": [feature for feature, _ in ensemble.levels],
        "split_values": [threshold for _, threshold in ensemble.levels],
        "leaves": ensemble.leaves,
    }


def _build_model_row(
    history: History, ensemble: trees.Trees, gains: np.ndarray, **fields: object
) -> dict:
    return {
        **history.facts,
        **fields,
        "importances": gains / (gains.sum() or 1),
        **serialize_trees(ensemble),
    }


def _predict(
    model: pa.Table, table: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply one model row and return a mask of complete rows, plus each row's probability and predicted class."""
    columns = to_column_array(table, model["features"][0].as_py())
    classes, base, leaves = (
        model[name][0].values.to_numpy() for name in ("classes", "base", "leaves")
    )
    levels = [
        (feature.values.to_numpy(), threshold.values.to_numpy())
        for feature, threshold in zip(
            model["split_features"][0], model["split_values"][0]
        )
    ]
    raw_scores = base[:, None] + trees.sum_leaf_values(
        trees.Trees(levels, leaves), columns, len(base)
    )
    probabilities = (
        class_probabilities(raw_scores)
        if model["log_odds"][0].as_py()
        else raw_scores.clip(0, 1)
    )
    is_binary = len(base) < len(classes)
    class_indices = (
        (probabilities[0] > 0.5).astype(int)
        if is_binary
        else probabilities.argmax(axis=0)
    )
    return (
        np.isfinite(columns).all(axis=0),
        probabilities.max(axis=0),
        classes[class_indices],
    )


def score_trees(
    models_df: DataFrame,
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = PER_SYMBOL,
) -> DataFrame:
    """Cogroup models and input rows by key, and score each group in a single task.

    ``probability`` refers to label 1 for a binary model and to the predicted class for a multiclass model.
    """
    passthrough = [name for name in df.columns if name not in features]
    schema = (
        StructType([df.schema[name] for name in passthrough])
        .add("probability", "double")
        .add("prediction", "integer")
    )

    def score_group(model: pa.Table, group: pa.Table) -> pa.Table:
        if not len(model):
            group = group.slice(0, 0)
        is_complete, probability, prediction = (
            _predict(model, group) if len(group) else ([], [], [])
        )
        scored = group.select(passthrough).append_column(
            "probability", pa.array(probability, pa.float64())
        )
        return scored.append_column(
            "prediction", pa.array(prediction, pa.int32())
        ).filter(pa.array(is_complete, "bool"))

    model_groups, row_groups = (
        repartition_by_group(input_df, by).groupBy(*by) for input_df in (models_df, df)
    )
    return model_groups.cogroup(row_groups).applyInArrow(score_group, schema)


def _fit_forest(history: History, count: int, depth: int, bins: int, seed: int) -> dict:
    rng, (num_features, num_rows) = np.random.default_rng(seed), history.columns.shape
    edges = trees.compute_bin_edges(history.columns, bins)
    binned = trees.to_bins(history.columns, edges)
    gains = np.zeros(num_features)
    tree_batches = []
    max_batch_size = max(1, trees.CELLS_AT_ONCE // max(num_rows, 2**depth * bins))
    for start in range(0, count, max_batch_size):
        batch_size = min(max_batch_size, count - start)
        roots = trees.init_root_nodes(batch_size, num_rows)
        sample_counts = np.bincount(
            (
                roots * num_rows + rng.integers(num_rows, size=(batch_size, num_rows))
            ).ravel()
        )
        in_bag = np.flatnonzero(sample_counts > 0)
        nodes = trees.take_unchecked(roots, in_bag)
        levels = []
        sampled_rows = in_bag - nodes * num_rows
        label_counts = trees.pack_label_counts(
            trees.take_unchecked(history.labels, sampled_rows),
            trees.take_unchecked(sample_counts, in_bag),
        )
        for level in range(depth):
            nodes = trees.descend(binned, sampled_rows, nodes, levels[-1:])
            sampled_features = rng.random((batch_size << level, num_features)).argsort(
                axis=1
            )[:, : math.isqrt(num_features)]
            histograms = trees.build_label_histograms(
                binned, sampled_rows, nodes, sampled_features, label_counts, bins
            )
            splits = trees.find_best_splits(histograms, penalty=1e-12, min_weight=1)
            levels.append(
                (
                    sampled_features[np.arange(len(sampled_features)), splits.slot],
                    splits.cut,
                )
            )
            gains += np.bincount(levels[-1][0], splits.gain, num_features)
        tree_batches.append(
            trees.Trees(
                levels,
                splits.children.real / np.maximum(splits.children.imag, 1) / count,
            )
        )
    ensemble = trees.unbin_thresholds(trees.concat_trees(tree_batches)[0], edges)
    return _build_model_row(
        history, ensemble, gains, classes=[0, 1], log_odds=False, base=[0.0]
    )


def _count_used_bins(edges: np.ndarray) -> int:
    return int(np.isfinite(edges).sum(axis=1).max()) + 1


class BoostingRun:
    """Boosting state for a batch of histories: classes, base margins and bin edges. Rounds are computed lazily.

    Rows from all histories are stacked in one array, repeated per output, and start at their own history's root nodes.
    """

    def __init__(
        self,
        histories: Sequence[History],
        edges: Sequence[np.ndarray],
        num_outputs: int,
        settings: "Boosting",
    ):
        encoded_labels = (
            np.unique(history.labels, return_inverse=True, return_counts=True)
            for history in histories
        )
        self.classes, class_indices, class_counts = zip(*encoded_labels)
        self.bases = [
            np.log(n / n.sum()) if settings.multiclass else np.log(n[1:] / n[0])
            for n in class_counts
        ]
        self.edges = edges
        self.outputs = num_outputs
        self.settings = settings
        self._limits = settings.depth, settings.leaf_penalty, settings.min_leaf_weight
        self._sizes = np.array(list(map(len, class_indices)))
        self._random = np.random.default_rng(settings.seed)
        row_hashes = trees.random_uint64(
            np.random.default_rng([settings.seed, 1]), self._sizes.max()
        )
        self._hashes = np.concatenate([row_hashes[:size] for size in self._sizes])
        self._hits = one_hot(np.concatenate(class_indices), num_outputs)
        self._binned = np.hstack(
            [
                trees.to_bins(h.columns, bin_edges)
                for h, bin_edges in zip(histories, edges)
            ]
            * num_outputs
        )
        self._margins = np.repeat(np.array(self.bases).T, self._sizes, axis=1)
        self._bins = max(map(_count_used_bins, edges))

    def _grow(
        self, sample_mask: np.ndarray, feature_mask: np.ndarray
    ) -> tuple[list[trees.Splits], np.ndarray]:
        num_histories = len(self._sizes)
        stats = trees.compute_gradient_stats(
            self._margins, self._hits & sample_mask, sample_mask
        )
        roots = (
            np.arange(num_histories * self.outputs)
            .reshape(num_histories, -1)
            .T.repeat(self._sizes, axis=1)
        )
        feature_mask = np.tile(feature_mask, (num_histories, 1))
        return trees.grow_levels(
            self._binned,
            self._bins,
            roots.ravel(),
            stats.ravel(),
            feature_mask,
            *self._limits,
        )

    @property
    def rounds(self) -> Iterator[tuple[trees.Trees, np.ndarray]]:
        """Yield each round's trees, ordered by history then output, and gains of shape (histories, outputs, features)."""
        settings = self.settings
        num_outputs = self.outputs
        num_features = len(self._binned)
        for _ in range(settings.iterations):
            sample_mask = trees.sample_rows(
                self._hashes,
                trees.random_uint64(self._random, num_outputs),
                settings.row_share,
            )
            feature_mask = trees.sample_features(
                self._random, num_outputs, num_features, settings.feature_share
            )
            levels, leaf_indices = self._grow(sample_mask, feature_mask)
            leaf_stats = levels[-1].children
            gains = np.zeros(len(levels[0].gain) * num_features)
            leaves = (
                settings.learning_rate
                * leaf_stats.real
                / (leaf_stats.imag + settings.leaf_penalty)
            )
            self._margins += trees.take_unchecked(leaves, leaf_indices).reshape(
                num_outputs, -1
            )
            for depth, level in enumerate(levels):
                np.add.at(
                    gains,
                    (np.arange(len(level.gain)) >> depth) * num_features + level.slot,
                    level.gain,
                )
            yield trees.Trees(
                [(level.slot, level.cut) for level in levels], leaves
            ), gains.reshape(-1, num_outputs, num_features)

    def keep(self, history_mask: np.ndarray) -> None:
        """Continue boosting only the currently active histories selected by ``history_mask``."""
        row_mask = history_mask.repeat(self._sizes)
        self._sizes, self._hashes = self._sizes[history_mask], self._hashes[row_mask]
        self._hits, self._margins = self._hits.compress(
            row_mask, axis=1
        ), self._margins.compress(row_mask, axis=1)
        self._binned = self._binned.compress(np.tile(row_mask, self.outputs), axis=1)


class _PatternBoostingRun(BoostingRun):
    """A boosting run that tracks margins per distinct bin pattern instead of per row. Early stopping is unsupported."""

    def __init__(
        self,
        histories: Sequence[History],
        edges: Sequence[np.ndarray],
        patterns: Sequence[Patterns],
        num_outputs: int,
        settings: "Boosting",
    ):
        super().__init__(histories, edges, num_outputs, settings)
        self._table = PatternTable(patterns, self._bins)
        self._margins = np.repeat(np.array(self.bases).T, self._table.size, axis=1)
        self._tallies = (
            2
            * (
                np.arange(num_outputs)[:, None] * self._margins.shape[1]
                + self._table.of_row
            )
            + self._hits
        )

    def _grow(
        self, sample_mask: np.ndarray, feature_mask: np.ndarray
    ) -> tuple[list[trees.Splits], np.ndarray]:
        counts = np.bincount(
            self._tallies.ravel(), sample_mask.ravel(), 2 * self._margins.size
        ).reshape(self.outputs, -1)
        negatives = counts[:, ::2]
        positives = counts[:, 1::2]
        return self._table.grow(
            trees.compute_gradient_stats(
                self._margins, positives, positives + negatives
            ),
            feature_mask,
            *self._limits,
        )


def start_boosting(
    histories: Sequence[History], num_outputs: int, settings: "Boosting"
) -> BoostingRun:
    """Create a batched run for histories of the same shape. Each is fitted independently, with its own trees and samples."""
    return BoostingRun(
        histories,
        [trees.compute_bin_edges(h.columns, settings.max_bins) for h in histories],
        num_outputs,
        settings,
    )


def batch_boosting_runs(
    histories: Sequence[History], settings: "Boosting", by_pattern: bool = False
) -> Iterator[tuple[list[int], BoostingRun]]:
    """Batch histories, each with at least two classes, into runs and yield (history indices, run) pairs.

    Histograms are padded to the widest in their run, so histories of similar cardinality are batched together.
    ``by_pattern`` boosts histories with few distinct rows on their deduplicated rows, which rules out early stopping.
    """
    edges = [
        trees.compute_bin_edges(history.columns, settings.max_bins)
        for history in histories
    ]
    patterns = [
        by_pattern and find_patterns(trees.to_bins(h.columns, bin_edges), bin_edges)
        for h, bin_edges in zip(histories, edges)
    ]
    output_counts = [
        len(np.unique(history.labels)) if settings.multiclass else 1
        for history in histories
    ]
    sizes = [
        (
            history_patterns.goes_left.shape
            if history_patterns
            else (len(history.labels), len(bin_edges) * _count_used_bins(bin_edges))
        )
        for history, bin_edges, history_patterns in zip(histories, edges, patterns)
    ]

    def get_batch_key(index: int) -> tuple[bool, int, int, int]:
        return (
            bool(patterns[index]),
            output_counts[index],
            len(edges[index]),
            sizes[index][1].bit_length(),
        )

    def estimate_cost(index: int) -> int:
        num_rows, num_splits = sizes[index]
        return output_counts[index] * (
            4 * num_rows + num_splits * 2 ** (settings.depth - 1)
        )

    sorted_indices = sorted(
        range(len(histories)), key=lambda index: (get_batch_key(index), sizes[index])
    )
    for (use_patterns, num_outputs, _, _), group_indices in groupby(
        sorted_indices, get_batch_key
    ):
        for indices in batch_by_size(group_indices, estimate_cost, BOOSTING_BATCH_SIZE):
            *run_args, run_patterns = (
                [values[index] for index in indices]
                for values in (histories, edges, patterns)
            )
            yield indices, (
                _PatternBoostingRun(*run_args, run_patterns, num_outputs, settings)
                if use_patterns
                else BoostingRun(*run_args, num_outputs, settings)
            )


def _fit_boosted_trees(
    histories: Sequence[History], settings: "Boosting"
) -> Iterator[dict]:
    trainable = [history for history in histories if np.ptp(history.labels)]
    for indices, run in batch_boosting_runs(trainable, settings, by_pattern=True):
        tree_batches, gains = [], 0
        for round_trees, round_gains in run.rounds:
            tree_batches.append(round_trees)
            gains = gains + round_gains
        for i, history_trees in enumerate(
            trees.concat_trees(tree_batches, len(indices))
        ):
            ensemble = trees.unbin_thresholds(history_trees, run.edges[i])
            fields = {"classes": run.classes[i], "log_odds": True}
            yield _build_model_row(
                trainable[indices[i]],
                ensemble,
                gains[i].sum(axis=0),
                base=run.bases[i],
                **fields,
            )

    constant_tree = trees.Trees([(np.zeros(1, int), np.full(1, np.inf))], np.zeros(2))
    for single_class in (
        history for history in histories if not np.ptp(history.labels)
    ):
        zero_gains = np.zeros(len(single_class.columns))
        yield _build_model_row(
            single_class,
            constant_tree,
            zero_gains,
            classes=single_class.labels[:1],
            log_odds=False,
            base=[1.0],
        )


def _validate_max_bins(max_bins: int) -> None:
    if not 2 <= max_bins <= trees.MAX_BINS:
        raise ValueError(
            f"A feature has from 2 to {trees.MAX_BINS} bins, not {max_bins}."
        )


@dataclass(frozen=True)
class RandomForest:
    """A random forest with Gini splits, bootstrap sampling and sqrt(features) candidate features per node.

    A feature with at most ``max_bins`` distinct values can be split between any two of them. Other features are
    discretised into ``max_bins`` bins of roughly equal frequency.
    """

    trees: int = 200
    depth: int = 5
    seed: int = SEED
    max_bins: int = 32

    def __post_init__(self) -> None:
        _validate_max_bins(self.max_bins)

    def fit(self, train_df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Return one model row for each symbol whose training data contains both classes."""
        fit_history = partial(
            _fit_forest,
            count=self.trees,
            depth=self.depth,
            bins=self.max_bins,
            seed=self.seed,
        )
        return fit_groups(train_df, features, partial(map, fit_history), MODEL_FIELDS)

    def score(
        self, models_df: DataFrame, df: DataFrame, features: Sequence[str]
    ) -> DataFrame:
        """Score each row with the fraction of label 1 in its leaf, averaged over all trees."""
        return score_trees(models_df, df, features)


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees with log loss, using second-order split gains and leaf values.

    ``row_share`` and ``feature_share`` are per-tree subsampling rates. ``leaf_penalty`` is the L2 penalty on leaf
    values, and ``min_leaf_weight`` is the minimum Hessian sum per leaf. A ``multiclass`` model grows one tree per class
    per iteration. ``max_bins`` limits the candidate splits per feature, as in ``RandomForest``.
    """

    iterations: int = 100
    depth: int = 3
    learning_rate: float = 0.1
    row_share: float = 1.0
    feature_share: float = 1.0
    leaf_penalty: float = 1.0
    min_leaf_weight: float = 1.0
    multiclass: bool = False
    seed: int = SEED
    max_bins: int = 32

    def __post_init__(self) -> None:
        _validate_max_bins(self.max_bins)
        if min(self.iterations, self.depth, self.learning_rate, self.leaf_penalty) <= 0:
            raise ValueError(
                "Iterations, depth, learning rate and leaf penalty must be positive."
            )

    def fit(self, train_df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Return one model row per symbol. Binary models need both classes; multiclass models use those present."""
        fit_batch = partial(_fit_boosted_trees, settings=self)
        return fit_groups(
            train_df,
            features,
            fit_batch,
            MODEL_FIELDS,
            min_classes=1 if self.multiclass else 2,
        )

    def score(
        self, models_df: DataFrame, df: DataFrame, features: Sequence[str]
    ) -> DataFrame:
        """See ``score_trees``."""
        return score_trees(models_df, df, features)
