"""Tests for the label histograms used to find random forest splits."""

import numpy as np

from tapewise.models import trees


def test_packed_histograms_give_exact_sample_and_label_counts():
    rng = np.random.default_rng(0)
    row_indices = np.arange(500)
    candidate_features = np.array([[2, 0], [1, 3]])
    binned, (nodes, labels) = rng.integers(
        8, size=(4, 500), dtype=np.uint8
    ), rng.integers(2, size=(2, 500))
    bootstrap_counts = rng.integers(50_000, size=500)
    expected = np.zeros((2, 2, 8), complex)
    for row, node in enumerate(nodes):
        expected[
            node, [0, 1], binned[candidate_features[node], row]
        ] += bootstrap_counts[row] * (labels[row] + 1j)
    histograms = trees.build_label_histograms(
        binned,
        row_indices,
        nodes,
        candidate_features,
        trees.pack_label_counts(labels, bootstrap_counts),
        8,
    )
    np.testing.assert_array_equal(histograms, expected)
