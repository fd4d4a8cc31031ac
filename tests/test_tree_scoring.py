"""Tests for batch scoring with tree ensembles."""

import numpy as np
import pytest

from tapewise.models import trees


@pytest.mark.parametrize(("depth", "rows"), [(1, 1), (3, 0), (6, 700), (9, 65)])
def test_bitwise_scoring_matches_tree_traversal(monkeypatch, depth, rows):
    rng = np.random.default_rng(0)
    thresholds = [-1, 0, 0.5, 1, np.inf]
    levels = [
        (rng.integers(3, size=6 << level), rng.choice(thresholds, 6 << level))
        for level in range(depth)
    ]
    leaf_values = rng.normal(size=6 << depth)
    features = rng.choice([*thresholds, -2, 0.7, np.nan], (3, rows))
    tree_scores = leaf_values[
        trees.descend(features, np.arange(rows), trees.init_root_nodes(6, rows), levels)
    ]
    monkeypatch.setattr(
        trees, "descend", lambda *_: pytest.fail("Rows were moved one by one.")
    )
    monkeypatch.setattr(trees, "CELLS_AT_ONCE", 64)
    totals = trees.sum_leaf_values(trees.Trees(levels, leaf_values), features, 2)
    np.testing.assert_array_equal(
        totals, tree_scores[:2] + tree_scores[2:4] + tree_scores[4:]
    )
