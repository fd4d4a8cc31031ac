"""Five-level signals and backtesting of direction predictions."""

import numpy as np
import pytest

from tapewise.functions.labels import MOVEMENT_LABELS, SIGNAL_LEVELS
from tapewise.operators.backtest import backtest, backtest_summary
from tapewise.plans.features import BASIC_FEATURES
from tapewise.plans.signals import train_five_level_signal
from tapewise.queries import datasets_sql, direction, indicators_sql
from tapewise.sources.tables import load_table
from tests.helpers import (
    make_bars,
    day,
    reference_probabilities,
    make_df,
    collect_sorted_rows,
    run_sql,
    to_pandas,
)

KEY = ["symbol", "trade_date"]
FEATURES = list(BASIC_FEATURES)


@pytest.fixture(scope="module")
def moves(odd_dir):
    sql = f"FROM ({datasets_sql.BASIC_DATASET}) JOIN ({indicators_sql.DIRECTION_LABELS}) USING (symbol, trade_date)"
    return to_pandas(run_sql(odd_dir, sql), *KEY)


@pytest.mark.runs(query=direction.five_level_signal, on="odd_dir")
def test_signal_probabilities_match_reference_model_fit_on_earlier_dates(result, moves):
    dates = sorted(set(moves.trade_date))
    is_test = moves.trade_date >= dates[4 * len(dates) // 5]
    train = moves[~is_test].dropna()
    test = moves[is_test].reset_index(drop=True)
    labels = train.movement_label.map(MOVEMENT_LABELS.index).to_numpy()
    expected = reference_probabilities(
        train,
        test,
        FEATURES,
        labels,
        len(labels) / (5 * np.bincount(labels)[labels]),
        5,
    )
    signals = to_pandas(result, *KEY)
    assert signals[[*KEY, "next_day_return_pct"]].equals(
        test[[*KEY, "next_day_return_pct"]]
    )
    assert signals.actual.tolist() == list(
        map(dict(zip(MOVEMENT_LABELS, SIGNAL_LEVELS)).get, test.movement_label)
    )
    np.testing.assert_allclose(signals.filter(regex="^p_"), expected, atol=1e-5)
    assert signals.signal.tolist() == [
        SIGNAL_LEVELS[index] for index in expected.argmax(axis=1)
    ]


def test_unseen_classes_have_zero_probability_and_single_class_yields_no_signals(
    spark, output
):
    signals = train_five_level_signal(make_bars(spark, [100, 102] * 30), output)
    assert (
        collect_sorted_rows(
            signals.selectExpr("nvl(signal = actual, true)", "p_hold", "p_buy")
        )
        == [(True, 0, 0)] * 10
    )
    assert (
        load_table(spark, f"{output}/reports/test_levels")
        .where("kind = 'accuracy'")
        .first()
        .recall
        == 1
    )
    assert (
        train_five_level_signal(make_bars(spark, [100] * 30), output)
        .toArrow()
        .equals(signals.limit(0).toArrow())
    )


@pytest.mark.runs(query=direction.signal_backtest, on="odd_dir")
def test_backtest_matches_compounded_returns_of_per_symbol_reference_models(
    result, moves
):
    results_by_symbol = dict(list(to_pandas(result, *KEY).groupby("symbol")))
    for symbol, rows in moves.groupby("symbol"):
        train = rows[rows.split == "train"]
        test = rows[rows.split == "test"].dropna()
        if train.label.nunique() < 2:
            continue
        actual = results_by_symbol.pop(symbol)
        returns = test.next_day_return_pct.to_numpy() / 100
        positions = (
            reference_probabilities(train, test, FEATURES, train.label)[:, 0] > 0.5
        ).astype(int)
        assert actual.position.tolist() == positions.tolist()
        assert (
            actual.trades.tolist()
            == abs(np.diff(positions, prepend=0)).cumsum().tolist()
        )
        for name, equity in {
            "strategy": np.cumprod(1 + positions * returns),
            "hold": np.cumprod(1 + returns),
        }.items():
            np.testing.assert_allclose(actual[f"{name}_value"], equity, atol=1e-12)
            drawdowns = 1 - equity / np.maximum.accumulate(equity).clip(1)
            np.testing.assert_allclose(
                actual[f"{name}_drawdown"], drawdowns, atol=1e-12
            )
    assert not results_by_symbol and len(result)


def test_backtest_compounds_negative_and_zero_growth_factors(spark):
    position_returns = [(1, 1.0), (0, None), (1, -1.5), (0, -1.0), (1, 1.0)]
    rows = [("AAA", day(n), *pair) for n, pair in enumerate(position_returns)]
    backtest_df = backtest(
        make_df(
            spark,
            rows,
            "symbol STRING, trade_date DATE, position INT, market_return DOUBLE",
        )
    )
    assert [row[4:] for row in collect_sorted_rows(backtest_df)] == [
        (2, 2, 0, 0, 1),
        (-1, -1, 1.5, 1.5, 1),
        (-1, 0, 1.5, 1, 2),
        (-2, 0, 2, 1, 3),
    ]
    assert collect_sorted_rows(backtest_summary(backtest_df)) == [
        ("AAA", 4, -2, 0, 2, 1.5, 3)
    ]
