"""Gradient boosting on the deduplicated rows of a symbol's history."""

import numpy as np
import pytest

from tapewise.models import ensembles, patterns, trees
from tapewise.models.per_symbol import History


@pytest.mark.parametrize("classes", [2, 4])
def test_deduplicated_rows_produce_same_trees_without_histograms(monkeypatch, classes):
    rng = np.random.default_rng(0)
    histories = [History(np.ones((6, 12)), np.arange(12) % classes, {"symbol": 0})]
    for num_rows in (30, 80, 90, 400):
        counts = rng.poisson(0.5, (3, num_rows)).astype(float)
        labels = (counts[0].astype(int) + rng.integers(2, size=num_rows)) % classes
        histories.append(
            History(
                np.vstack([counts, counts / counts.sum(axis=0).clip(1)]),
                labels,
                {"symbol": num_rows},
            )
        )
    settings = ensembles.Boosting(
        iterations=30, row_share=0.8, feature_share=0.6, multiclass=classes > 2
    )

    def fit_models():
        return {
            model["symbol"]: model
            for model in ensembles._fit_boosted_trees(histories, settings)
        }

    with monkeypatch.context() as patch:
        patch.setattr(patterns, "MOST_PATTERNS", 0)
        row_level_models = fit_models()
    monkeypatch.setattr(
        trees, "histograms", lambda *_: pytest.fail("Single rows were summed.")
    )
    np.testing.assert_equal(fit_models(), row_level_models)
