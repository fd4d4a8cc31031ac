"""Distributed binary random forest for datasets too large for MLlib to store its bootstrap sample counts.

MLlib stores a count for every row and tree, and traverses each tree one row at a time. Here the counts are derived
from a row hash on demand, so a cached row needs only one byte per feature plus that hash, and traversal is vectorised
over blocks of rows. The algorithm is the same: Poisson bootstrap sampling, quantile binning, and Gini splits over
ceil(sqrt(number of features)) candidate features.
"""

import math
import operator
from collections.abc import Iterable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from tapewise.functions.sql import quoted
from tapewise.models import trees
from tapewise.models.boosting_blocks import Block, places_in_tree
from tapewise.models.ensembles import RandomForest
from tapewise.models.pooled_boosting import (
    MAX_TASK_ROWS,
    as_vector,
    binned_blocks,
    sampled_edges,
)
from tapewise.models.saved_trees import as_mllib_forest

# Trees are trained in batches that share each data pass. This limits a batch's histogram cells per level.
MAX_CELLS_PER_PASS = 2**20

# Inverse CDF lookup table that maps a uniform 16-bit integer to a Poisson(1) sample.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([1 / (math.e * math.factorial(k)) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


def _compute_level_histograms(
    blocks: Iterable[tuple],
    levels: Sequence[trees.Level],
    tried: np.ndarray,
    salts: np.ndarray,
    bins: int,
) -> list[np.ndarray]:
    """Compute one partition's histograms for the nodes below ``levels``, over the candidate features in ``tried``."""
    histograms = np.zeros((*tried.shape, bins), complex)
    for block in map(Block._make, blocks):
        for tree, salt in enumerate(salts):
            weights = trees.take_unchecked(
                _POISSON_LOOKUP, ((block.hashes * (salt | 1)) >> 48).view(np.int64)
            )
            rows = np.flatnonzero(weights > 0)
            node_slice = slice(tree << len(levels), (tree + 1) << len(levels))
            nodes = trees.take_unchecked(
                places_in_tree(block.bins, levels, tree), rows
            ).astype(int)
            counts = trees.pack_label_counts(
                trees.take_unchecked(block.codes, rows),
                trees.take_unchecked(weights, rows),
            )
            histograms[node_slice] += trees.build_label_histograms(
                block.bins, rows, nodes, tried[node_slice], counts, bins
            )
    return [histograms]


def fit_forest(
    train_df: DataFrame, features: Sequence[str], settings: RandomForest, row_count: int
) -> tuple[RandomForestClassificationModel, trees.Trees]:
    """Fit a forest on ``row_count`` complete rows with a ``label`` of 0 or 1. Each pass grows a tree batch by one level.

    Returns the MLlib model and the same trees as arrays whose leaf values sum to the probability of label 1.
    """
    spark = train_df.sparkSession
    rng = np.random.default_rng(settings.seed)
    num_features = len(features)
    encoded_df = train_df.selectExpr(
        "false AS held_out",
        "smallint(label) AS code",
        f"xxhash64({settings.seed}, monotonically_increasing_id()) AS hash",
        f"{as_vector(features)} AS vector",
    )
    edges = sampled_edges(encoded_df, settings.max_bins)
    subset_size = math.ceil(math.sqrt(num_features))
    fitted_trees = []
    batches = []
    num_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / MAX_TASK_ROWS)
    )
    blocks = binned_blocks(
        encoded_df.coalesce(2 * num_tasks), edges, classes=0
    ).persist(StorageLevel.MEMORY_AND_DISK)
    batch_size = max(
        1,
        MAX_CELLS_PER_PASS
        // (subset_size * settings.max_bins * 2 ** (settings.depth - 1)),
    )
    try:
        for start in range(0, settings.trees, batch_size):
            salts, levels, cuts = (
                trees.random_uint64(rng, min(batch_size, settings.trees - start)),
                [],
                [],
            )
            for depth in range(settings.depth):
                candidates = rng.random((len(salts) << depth, num_features)).argsort(
                    axis=1
                )[:, :subset_size]
                histogram_fn = partial(
                    _compute_level_histograms,
                    levels=cuts,
                    tried=candidates,
                    salts=salts,
                    bins=settings.max_bins,
                )
                histograms = blocks.mapPartitions(histogram_fn).treeReduce(operator.add)
                parent_was_split = (
                    (levels[-1].gain > 0)
                    .repeat(2 * subset_size)
                    .reshape(candidates.shape)
                    if levels
                    else None
                )
                splits = trees.find_best_splits(
                    histograms, penalty=1e-12, min_weight=1, allowed=parent_was_split
                )
                levels.append(
                    splits._replace(
                        slot=candidates[np.arange(len(candidates)), splits.slot]
                    )
                )
                cuts.append((levels[-1].slot, splits.cut))
            fitted_trees += [(levels, root) for root in range(len(salts))]
            batches.append(
                trees.Trees(
                    cuts,
                    splits.children.real
                    / np.maximum(splits.children.imag, 1)
                    / settings.trees,
                )
            )
    finally:
        blocks.unpersist()
    return as_mllib_forest(spark, fitted_trees, edges), trees.unbin_thresholds(
        trees.concat_trees(batches)[0], edges
    )


def forest_probability(ensemble: trees.Trees, features: Sequence[str]) -> Column:
    """Return the probability of label 1 for complete rows, using the tree arrays from ``fit_forest``."""

    @arrow_udf("double")
    def probability(*columns: pa.Array) -> pa.Array:
        return pa.array(
            trees.sum_leaf_values(
                ensemble, np.array([column.to_numpy() for column in columns]), 1
            )[0].clip(0, 1)
        )

    return probability(*(expr(f"double({quoted(name)})") for name in features))
