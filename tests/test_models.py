"""Tests for the learners on small synthetic datasets, using brute-force references and known signals."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tapewise.models.ensembles import Boosting, RandomForest
from tapewise.models.logistic import LogisticRegression
from tapewise.models.newton import compute_loss_terms, minimize
from tapewise.models.per_symbol import _iter_group_tables, feature_importances
from tapewise.models.pooled_trees import PooledTrees
from tapewise.models.trees import find_best_splits
from tests.helpers import (
    chances,
    day,
    reference_probabilities,
    pairwise_auc,
    collect_sorted_rows,
    to_pandas,
)

FEATURES = ["a", "b", "noise"]


def sample(num_rows, symbol="AAA", seed=0, classes=2):
    """Generate rows whose label depends on the product of two low-cardinality features."""
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(rng.integers(-10, 16, (num_rows, 3)) / 10, columns=FEATURES)
    signal = pdf.a * pdf.b + rng.normal(0, 0.2, num_rows)
    pdf["label"] = np.digitize(
        signal, np.quantile(signal, np.arange(1, classes) / classes)
    ).astype(np.int32)
    return pdf.assign(symbol=symbol, trade_date=[day(n) for n in range(num_rows)])


def to_spark(spark, *pdfs):
    return spark.createDataFrame(
        pa.Table.from_pandas(pd.concat(pdfs), preserve_index=False)
    )


def predictions(learner, train_df, test_df=None):
    scored = learner.score(
        learner.fit(train_df, FEATURES),
        train_df if test_df is None else test_df,
        FEATURES,
    )
    return to_pandas(scored, "symbol", "trade_date")


def exhaustive_tree(x, gradient, hessian, depth):
    """Fit a tree by exact greedy search over all features and splits, and return each row's leaf value."""

    def score_node(mask):
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1)

    left_masks = (
        [column <= value for column in x.T for value in np.unique(column)]
        if depth
        else []
    )
    left_masks = [
        left
        for left in left_masks
        if min(hessian[left].sum(), hessian[~left].sum()) >= 1
    ]
    best_mask = max(
        left_masks, key=lambda left: score_node(left) + score_node(~left), default=None
    )
    leaf_values = np.full(len(x), gradient.sum() / (hessian.sum() + 1))
    if best_mask is not None and score_node(best_mask) + score_node(
        ~best_mask
    ) > score_node(slice(None)):
        for child in (best_mask, ~best_mask):
            leaf_values[child] = exhaustive_tree(
                x[child], gradient[child], hessian[child], depth - 1
            )
    return leaf_values


def exhaustive_boosting_probabilities(pdf, iterations, depth, learning_rate, classes):
    targets = pdf.label.to_numpy()[:, None] == (
        np.arange(classes) if classes > 2 else [1]
    )
    priors = targets.mean(axis=0)
    margins = np.tile(
        np.log(priors if classes > 2 else priors / (1 - priors)), (len(pdf), 1)
    )
    for _ in range(iterations):
        p = chances(margins)
        hessian = p * (1 - p) * (classes / (classes - 1) if classes > 2 else 1)
        for k in range(margins.shape[1]):
            step = exhaustive_tree(
                pdf[FEATURES].to_numpy(), (targets - p)[:, k], hessian[:, k], depth
            )
            margins[:, k] += learning_rate * step
    return chances(margins)


@pytest.mark.parametrize("classes", [2, 3])
def test_boosting_matches_exhaustive_search(spark, classes):
    pdf = sample(300, classes=classes)
    learner = Boosting(iterations=5, depth=3, learning_rate=0.3, multiclass=classes > 2)
    expected = exhaustive_boosting_probabilities(pdf, 5, 3, 0.3, classes).max(axis=1)
    np.testing.assert_allclose(
        predictions(learner, to_spark(spark, pdf)).probability, expected, atol=1e-5
    )


def continuous_sample(num_rows):
    """Return ``sample`` rows jittered to make feature values unique. The seed also avoids ties between best splits."""
    pdf = sample(num_rows, seed=1)
    pdf[FEATURES] += np.random.default_rng(1).uniform(0, 0.1, (num_rows, 3))
    return pdf


@pytest.mark.parametrize("max_bins", [8, 32, 256])
def test_boosting_searches_all_quantile_bin_edges(spark, max_bins):
    pdf = continuous_sample(224)
    binned = pdf.assign(
        **{name: (pdf[name].rank() - 1) * max_bins // len(pdf) for name in FEATURES}
    )
    scored = predictions(
        Boosting(iterations=4, depth=2, learning_rate=0.3, max_bins=max_bins),
        to_spark(spark, pdf),
    )
    np.testing.assert_allclose(
        scored.probability,
        exhaustive_boosting_probabilities(binned, 4, 2, 0.3, 2)[:, 0],
        atol=1e-5,
    )


def test_random_forest_tree_matches_exhaustive_gini_search(spark):
    pdf = continuous_sample(200)
    forest = RandomForest(trees=1, depth=3, max_bins=256)
    x = pdf[FEATURES].to_numpy()
    labels = pdf.label.to_numpy()
    rng = np.random.default_rng(forest.seed)
    bootstrap_counts = np.bincount(rng.integers(200, size=200), minlength=200)
    candidate_features = [
        rng.random((2**level, 3)).argmin(axis=1) for level in range(3)
    ]

    def positive_rate(mask):
        return np.average(labels[mask], weights=bootstrap_counts[mask])

    def impurity(mask):
        return (
            bootstrap_counts[mask].sum()
            * positive_rate(mask)
            * (1 - positive_rate(mask))
        )

    def predict_subtree(mask, level, node):
        if level == 3:
            return mask * positive_rate(mask)
        column = x[:, candidate_features[level][node]]
        splits = [
            (mask & (column <= threshold), mask & (column > threshold))
            for threshold in np.unique(column[mask & (bootstrap_counts > 0)])[:-1]
        ]
        best_split = min(
            splits,
            key=lambda split: round(sum(map(impurity, split)), 9),
            default=(mask,),
        )
        children = (
            best_split
            if sum(map(impurity, best_split)) < impurity(mask) - 1e-9
            else (mask,)
        )
        return sum(
            predict_subtree(child, level + 1, 2 * node + i)
            for i, child in enumerate(children)
        )

    expected = predict_subtree(np.ones(200, bool), 0, 0)
    np.testing.assert_allclose(
        predictions(forest, to_spark(spark, pdf)).probability, expected, atol=1e-12
    )


@pytest.mark.parametrize(
    "learner",
    [RandomForest(trees=60), Boosting(iterations=60, row_share=0.9, feature_share=0.9)],
)
def test_tree_ensembles_learn_feature_interaction(spark, learner):
    train_df = to_spark(spark, sample(800))
    held_out = predictions(learner, train_df, to_spark(spark, sample(500, seed=1)))
    assert pairwise_auc(held_out.label, held_out.probability) > 0.85
    importances = to_pandas(
        feature_importances(learner.fit(train_df, FEATURES)), "feature_rank"
    )
    assert (importances.feature.iloc[-1], importances.importance.sum()) == (
        "noise",
        pytest.approx(1),
    )


@pytest.mark.parametrize(
    "learner",
    [
        LogisticRegression(),
        RandomForest(trees=9),
        Boosting(iterations=9, row_share=0.5),
    ],
)
def test_per_symbol_fit_is_independent_of_other_symbols_and_row_order(spark, learner):
    target_pdf = sample(90)
    single_class_pdf = sample(30, "FLAT").assign(label=1)
    combined_df = to_spark(
        spark,
        *(sample(40 + n, f"S{n}", n) for n in range(20)),
        single_class_pdf,
        target_pdf[::-1],
    ).repartition(3)
    actual = predictions(learner, combined_df)
    assert "FLAT" not in set(actual.symbol)
    expected = predictions(learner, to_spark(spark, target_pdf))
    assert (
        actual[actual.symbol == "AAA"].probability.tolist()
        == expected.probability.tolist()
    )


@pytest.mark.parametrize("learner", [LogisticRegression(), RandomForest(trees=5)])
def test_all_null_features_and_incomplete_rows_are_dropped(spark, learner):
    pdf = sample(50).assign(noise=np.nan)
    pdf.loc[3, "a"] = np.nan
    df = to_spark(spark, pdf)
    models = learner.fit(df, FEATURES)
    assert collect_sorted_rows(
        models.select("features", "train_rows", "last_train_date")
    ) == [(["a", "b"], 49, day(49))]
    assert learner.score(models, df, FEATURES).count() == 49


def test_trees_without_splits_have_zero_importances(spark):
    constant_df = to_spark(spark, sample(40).assign(a=1.0, b=1.0, noise=1.0))
    assert Boosting(iterations=3).fit(constant_df, FEATURES).first().importances == [
        0,
        0,
        0,
    ]


def test_multiclass_model_predicts_only_training_labels(spark):
    df = to_spark(
        spark,
        sample(60).eval("label = label * 3 + 1"),
        sample(20, "ONE").assign(label=2),
    )
    predicted_labels = (
        predictions(Boosting(iterations=20, multiclass=True), df)
        .groupby("symbol")
        .prediction.agg(set)
    )
    assert predicted_labels.to_dict() == {"AAA": {1, 4}, "ONE": {2}}


@pytest.mark.parametrize("balanced", [False, True])
def test_logistic_regression_converges_with_large_constant_feature(spark, balanced):
    pdf = (
        sample(200, classes=4).assign(noise=12345678.9).eval("label = (label == 3) * 1")
    )
    weights = (
        len(pdf) / (2 * pdf.groupby("label").label.transform("size"))
        if balanced
        else None
    )
    expected = reference_probabilities(
        *[pdf.assign(noise=0.0)] * 2, FEATURES, pdf.label, weights
    )[:, 0]
    scored = predictions(LogisticRegression(balanced=balanced), to_spark(spark, pdf))
    np.testing.assert_allclose(scored.probability, expected, atol=1e-7)


def test_newton_converges_on_separable_data_with_poor_initialization():
    x = np.array([[-30.0], [-20], [25], [40]])
    labels = np.array([0, 0, 1, 1])
    optimum = minimize(
        lambda model: compute_loss_terms(x, labels, np.ones(4), model),
        np.array([[-0.3, 2.0]]),
        1.0,
        100,
    )
    np.testing.assert_allclose(
        compute_loss_terms(x, labels, np.ones(4), optimum)[1],
        [-optimum[0, 0], 0],
        atol=1e-7,
    )


def test_groups_are_reassembled_across_arrow_batches():
    schema = pa.schema({"key": pa.string(), "_first": pa.bool_()})
    batch_keys = ("", "AaB", "bb", "", "C", "cD")
    batches = [
        pa.record_batch([list(keys), [key.isupper() for key in keys]], schema)
        for keys in batch_keys
    ]
    assert [
        "".join(group["key"].to_pylist()) for group in _iter_group_tables(batches)
    ] == ["Aa", "Bbb", "Cc", "D"]


@pytest.mark.parametrize(
    "settings",
    [
        RandomForest(trees=30),
        Boosting(iterations=4, learning_rate=0.5, feature_share=0.9),
    ],
)
def test_pooled_trees_learn_interaction_and_skip_incomplete_rows(spark, settings):
    non_finite_pdf = sample(3, "ODD").assign(a=[np.nan, np.inf, -np.inf])
    model = PooledTrees(settings).fit(
        to_spark(spark, sample(800), non_finite_pdf).coalesce(2), FEATURES
    )
    held_out = to_pandas(
        model.positive_probability(
            to_spark(spark, sample(500, seed=1), non_finite_pdf)
        ),
        "trade_date",
    )
    assert len(held_out) == 500
    assert pairwise_auc(held_out.label, held_out.probability) > 0.85
    assert FEATURES[np.argmin(model.importances)] == "noise"


@pytest.fixture(scope="module")
def split_rows():
    return sample(900, classes=3).assign(
        split=["subtrain"] * 500 + ["validation"] * 200 + ["test"] * 200
    )


def test_split_ties_can_be_broken_by_widest_gap_midpoint():
    histograms = np.zeros((1, 2, 8), complex)
    histograms[0, 0, [3, 4]] = histograms[0, 1, [1, 6]] = [-1 + 1j, 1 + 1j]
    first, widest = (
        find_best_splits(histograms, 1e-12, 1, widest=widest)
        for widest in (False, True)
    )
    assert [(*splits.slot, *splits.cut) for splits in (first, widest)] == [
        (0, 3),
        (1, 3),
    ]
