"""Tests for returns, labels and indicators on price series with known expected values."""

import numpy as np
import pandas as pd
import pytest

from tapewise.functions.formula import merge_formulas
from tapewise.functions.series import rolling
from tapewise.operators import indicators, returns
from tapewise.plans.features import technical_table
from tests.helpers import (
    assert_same_table,
    make_bars,
    column,
    day,
    make_df,
    random_walk,
    to_pandas,
)


def test_direction_label_respects_threshold_and_unknown_value(spark):
    bars = make_bars(spark, [100, 100.1, 101, 100])
    assert column(bars.transform(returns.direction_label()), "label") == [0, 1, 0, 0]
    assert column(
        bars.transform(returns.direction_label(0, unknown=None)), "label"
    ) == [1, 1, 0, None]


def test_rolling_aggregates_are_null_for_incomplete_windows(spark):
    values = [1.0, 2.0, None, 4.0, 5.0, 6.0]
    schema = "symbol STRING, trade_date DATE, x DOUBLE"
    df = make_df(spark, [("A", day(3 * i), x) for i, x in enumerate(values)], schema)
    assert column(df.transform(returns.rolling_mean("x", 2)), "rolling_mean_2") == [
        None,
        1.5,
        None,
        None,
        4.5,
        5.5,
    ]
    assert column(df.selectExpr("*", f"{rolling('min', 'x', 2)} AS low"), "low") == [
        None,
        1,
        None,
        None,
        4,
        5,
    ]


def test_long_moving_averages_retain_precision_after_outlier(spark):
    closes = [*random_walk(30), 1e15, *random_walk(260, seed=1)]
    windows = (49, 50, 63, 200)
    rows = (
        make_bars(spark, closes)
        .transform(returns.moving_averages(windows))
        .orderBy("trade_date")
        .collect()
    )
    for window_size in windows:
        means = [row[f"ma_{window_size}"] for row in rows]
        assert means[: window_size - 1] == [None] * (window_size - 1)
        expected = np.lib.stride_tricks.sliding_window_view(closes, window_size).mean(
            axis=1
        )
        np.testing.assert_allclose(means[window_size - 1 :], expected, rtol=1e-13)


def test_division_by_zero_returns_null(spark):
    bars = make_bars(spark, [0, 2], volumes=[0, 3])
    assert column(bars.transform(returns.pct_change()), "daily_return") == [None, None]
    assert column(bars.transform(returns.volume_features()), "volume_change") == [
        None,
        None,
    ]
    zero_range_bars = bars.withColumn("high_price", bars.low_price)
    assert column(
        zero_range_bars.transform(indicators.candle_features()), "body_ratio"
    ) == [None, None]
    assert column(
        zero_range_bars.transform(indicators.day_position()), "day_position"
    ) == [None, None]


@pytest.mark.parametrize(
    ("closes", "last"),
    [(range(1, 15), 100.0), ([5] * 14, None), (range(15, 1, -1), 0.0)],
)
def test_money_flow_index_for_rising_flat_and_falling_prices(spark, closes, last):
    mfi = column(
        make_bars(spark, closes).transform(
            returns.pct_change().then(indicators.money_flow_index())
        ),
        "mfi",
    )
    assert mfi == [None] * 13 + [last]


def test_indicators_handle_halted_symbol_with_constant_price(spark):
    bars = make_bars(spark, [10.1] * 61)
    halted_bars = bars.withColumns(
        {"high_price": bars.close_price, "low_price": bars.close_price}
    )
    last = technical_table(halted_bars).where(f"trade_date = '{day(60)}'").first()
    assert (last.bb_width, last.volatility_30, last.adx, last.atr, last.rsi_14) == (
        0,
        0,
        0,
        0,
        100,
    )
    assert (last.bb_position, last.vol_regime, last.stoch_k, last.market_phase) == (
        None,
        None,
        None,
        2,
    )


def test_obv_and_vpt_keep_accumulating_after_zero_close(spark):
    bars = make_bars(spark, [2, 2, 0, 4, 6], volumes=[10, 20, 30, 40, 50]).transform(
        returns.pct_change()
    )
    assert column(bars.transform(indicators.on_balance_volume()), "obv") == [
        10,
        30,
        0,
        40,
        90,
    ]
    assert column(bars.transform(indicators.volume_price_trend()), "vpt") == [
        None,
        0,
        -30,
        None,
        -5,
    ]


def test_features_are_independent_of_future_bars_and_other_symbols(spark):
    closes = random_walk(230)
    expected = technical_table(make_bars(spark, closes[:215]))
    all_bars = (
        make_bars(spark, closes)
        .union(make_bars(spark, random_walk(220, seed=1), "BBB"))
        .repartition(5)
    )
    actual = technical_table(all_bars).where(
        f"symbol = 'AAA' AND trade_date < '{day(215)}'"
    )
    assert_same_table(
        actual.drop("label").toArrow(), expected.drop("label").toArrow(), tolerance=0
    )


def test_merge_formulas_deduplicates_shared_columns_and_rejects_conflicts():
    steps = merge_formulas(indicators.trend_strength(), indicators.market_phase()).steps
    assert list(map(list, steps)) == [
        ["_block_sum"],
        ["ma_50", "ma_200"],
        ["trend_strength", "market_phase"],
    ]
    with pytest.raises(ValueError, match="label differently"):
        merge_formulas(returns.direction_label(0.0), returns.direction_label(0.002))
