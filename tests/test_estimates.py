"""Tests for sketch error bounds on edge-case data and on inputs large enough to trigger sketch compression."""

import numpy as np
import pytest

from tapewise.operators import sketches
from tapewise.queries import estimates, evaluation_sql, indicators_sql
from tests.helpers import collect_sorted_rows, run_sql, to_pandas, to_tuples


def assert_rank_is_near(sorted_values, value, quantile):
    min_rank = np.searchsorted(sorted_values, value, "left") + 1
    max_rank = np.searchsorted(sorted_values, value, "right")
    tolerance = 0.001 * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def assert_curves_are_near(curves, scored):
    assert set(curves.model) == set(scored.model)
    for model, curve in curves.groupby("model"):
        rows = scored[scored.model == model]
        positives = rows.score[rows.actual == 1]
        negatives = rows.score[rows.actual == 0]
        negated_scores = np.sort(-rows.score)
        u_statistic = (
            rows.score.rank()[rows.actual == 1].sum()
            - len(positives) * (len(positives) + 1) / 2
        )
        auc = (
            u_statistic / (len(positives) * len(negatives))
            if len(positives) * len(negatives)
            else 0.5
        )
        assert curve.point.tolist() == list(range(1, 101))
        assert curve.threshold.is_monotonic_decreasing
        for point in curve.itertuples():
            assert_rank_is_near(negated_scores, -point.threshold, point.point / 100)
            exact = (
                len(rows),
                (negatives >= point.threshold).mean(),
                (positives >= point.threshold).mean(),
                auc,
            )
            estimated = (point.row_count, point.fpr, point.tpr, point.roc_auc)
            assert estimated == pytest.approx(exact, abs=0.002, nan_ok=True)


def test_approx_return_quantiles_are_within_rank_tolerance(spark, odd_dir):
    returns = run_sql(odd_dir, indicators_sql.RETURNS_AND_LAGS).to_pandas(
        date_as_object=False
    )
    returns_by_year = (
        returns.dropna(subset="daily_return")
        .groupby(returns.trade_date.dt.year)
        .daily_return
    )
    quantiles = estimates.approx_return_quantiles(spark, odd_dir).collect()
    assert len(quantiles) == 7 * returns_by_year.ngroups
    for row in quantiles:
        sorted_returns = np.sort(returns_by_year.get_group(row.trade_year))
        assert row.return_count == len(sorted_returns)
        assert_rank_is_near(sorted_returns, row.return_value, row.percentile / 100)


def test_approx_roc_on_prediction_log_is_within_tolerance(spark, odd_dir):
    scored = run_sql(odd_dir, evaluation_sql.USABLE_SCORES).to_pandas()
    assert_curves_are_near(
        to_pandas(estimates.approx_pooled_roc(spark, odd_dir), "point"), scored
    )


def test_approx_roc_handles_large_tied_imbalanced_and_single_class_groups(spark):
    random_df = spark.range(0, 150_000, 1, 6).selectExpr(
        "id", "rand(1) AS u", "rand(2) AS v"
    )
    scored = random_df.selectExpr(
        """stack(4, 'narrow', int(v < u), 0.5 + u * 1e-9, 'tied', int(v < u), floor(u * 3) / 3,
                    'rare', int(v < u / 5000), u, if(id < 3, 'ups only', NULL), 1, u) AS (model, actual, score)"""
    ).where("model IS NOT NULL")
    assert_curves_are_near(
        to_pandas(sketches.approximate_roc(scored), "point"), to_pandas(scored, "score")
    )


def test_news_coverage_is_exact_at_low_cardinality(spark, odd_dir):
    exact_sql = """
        SELECT date_trunc('month', time_published)::DATE, count(*),
               count(DISTINCT (symbol, coalesce(title, ''), time_published)),
               count(DISTINCT symbol), count(DISTINCT (symbol, time_published))
        FROM news_articles WHERE time_published IS NOT NULL GROUP BY 1
    """
    expected = sorted(to_tuples(run_sql(odd_dir, exact_sql)), key=repr)
    assert (
        collect_sorted_rows(estimates.approx_news_coverage(spark, odd_dir)) == expected
    )


def test_news_coverage_ignores_duplicates_at_high_cardinality(spark):
    log_df = spark.range(0, 100_000, 1, 1).selectExpr(
        "'A' symbol", "string(id) title", "DATE '2024-01-05' time_published"
    )
    baseline = sketches.monthly_news_coverage(log_df).first()
    with_duplicates = sketches.monthly_news_coverage(
        log_df.where("id > 60000").union(log_df).repartition(5)
    ).first()
    assert baseline.articles == pytest.approx(100_000, rel=0.05)
    assert baseline[2:] == with_duplicates[2:]
