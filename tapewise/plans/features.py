"""The four feature sets, defined as lazy transformations of cleaned bars.

Two columns are defined differently across sets. ``lag_return_1`` is the current day's return in the basic set and
the previous day's in the technical set, and ``volatility_10`` is annualised only in the technical set.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tapewise.functions.formula import Formula, merge_formulas
from tapewise.functions.sql import literal
from tapewise.operators import context, indicators, returns
from tapewise.operators.cleaning import (
    BAR_COLUMNS,
    drop_incomplete,
    filter_universe,
    require_columns,
)
from tapewise.operators.smoothing import smoothed_indicators
from tapewise.operators.splits import TEST_SHARE, validate_share, chronological_split
from tapewise.universe import DEFAULT_UNIVERSE, Universe

LABELLED_BAR = (*BAR_COLUMNS, "daily_return", "label")

# The columns of each feature set, in schema order.
BASIC_FEATURES = (
    "lag_return_1",
    "rolling_mean_5",
    "rolling_std_5",
    "momentum_5",
    "momentum_10",
    "ma_5",
    "ma_10",
    "volatility_10",
    "volume_change",
    "volume_ma_5",
)
TECHNICAL_FEATURES = (
    "lag_return_1",
    "lag_return_2",
    "lag_return_3",
    "lag_return_5",
    "lag_return_10",
    "rsi_14",
    "stoch_k",
    "stoch_d",
    "macd",
    "macd_signal",
    "macd_diff",
    "adx",
    "adx_pos",
    "adx_neg",
    "ma_20",
    "ma_50",
    "ma_200",
    "ma_ratio_20",
    "ma_ratio_50",
    "ma_ratio_200",
    "bb_high",
    "bb_low",
    "bb_width",
    "bb_position",
    "atr",
    "atr_pct",
    "volatility_10",
    "volatility_30",
    "volatility_60",
    "obv",
    "obv_ma_5",
    "obv_ratio",
    "vpt",
    "mfi",
    "body",
    "upper_shadow",
    "lower_shadow",
    "body_ratio",
    "gap",
    "gap_direction",
    "day_position",
    "trend_strength",
    "vol_regime",
    "market_phase",
)
BENCHMARK_FEATURES = ("relative_strength", "relative_volume")

# Number of preceding bars needed to compute the basic features for a row.
BASIC_LOOKBACK = 10


def basic_formula(
    threshold: float = returns.UP_RETURN_THRESHOLD, unknown: int | None = 0
) -> Formula:
    """Build the formula for the daily return, the label and the ten basic features."""
    return_features = returns.pct_change().then(
        Formula({"lag_return_1": "daily_return"}),
        returns.rolling_mean(),
        returns.rolling_std(),
        returns.rolling_std(rows=10, name="volatility_10"),
    )
    bar_features = merge_formulas(
        returns.momentum(), returns.moving_averages(), returns.volume_features()
    )
    return merge_formulas(
        return_features, bar_features, returns.direction_label(threshold, unknown)
    )


def basic_features(
    bars: DataFrame,
    threshold: float = returns.UP_RETURN_THRESHOLD,
    unknown: int | None = 0,
) -> DataFrame:
    """Add the daily return, the next-day label and the ten basic features. Features are null during warm-up."""
    return bars.transform(basic_formula(threshold, unknown))


def basic_table(
    bars: DataFrame, threshold: float = returns.UP_RETURN_THRESHOLD
) -> DataFrame:
    """Return ``basic_features`` with columns in schema order, dropping any extra columns of ``bars``."""
    return basic_features(require_columns(bars, BAR_COLUMNS), threshold).select(
        *LABELLED_BAR, *BASIC_FEATURES
    )


def basic_dataset(
    bars: DataFrame,
    threshold: float = returns.UP_RETURN_THRESHOLD,
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Build the basic set, drop incomplete rows and split chronologically. Uses one shuffle and no Python UDFs."""
    return chronological_split(
        drop_incomplete(basic_table(bars, threshold)), test_share
    )


def rolling_technical_formula(
    threshold: float = 0.0, periods_per_year: int = returns.TRADING_DAYS_PER_YEAR
) -> Formula:
    """Build the formula for the daily return, the label and the rolling-window technical features."""
    return_features = returns.pct_change().then(
        returns.lags(),
        returns.annualized_volatility(periods=periods_per_year).then(
            indicators.volatility_regime()
        ),
        indicators.money_flow_index(),
    )
    return merge_formulas(
        return_features,
        returns.direction_label(threshold),
        returns.ma_distance(),
        indicators.trend_strength(),
        indicators.market_phase(),
        indicators.bollinger(),
        indicators.stochastic(),
        indicators.gap_features(),
        indicators.candle_features(),
        indicators.day_position(),
    )


def technical_table(bars: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Compute the daily return, the next-day label and all technical indicators and regimes for each bar."""
    price_trend = returns.pct_change().then(indicators.volume_price_trend())
    window_formula = merge_formulas(
        rolling_technical_formula(threshold),
        price_trend,
        indicators.on_balance_volume(),
    )
    smoothed_df = smoothed_indicators(require_columns(bars, BAR_COLUMNS))
    return smoothed_df.transform(window_formula).select(
        *LABELLED_BAR, *TECHNICAL_FEATURES
    )


def technical_dataset(
    bars: DataFrame,
    universe: Universe = DEFAULT_UNIVERSE,
    threshold: float = 0.0,
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Build the technical set with benchmark ratios, drop incomplete rows and split chronologically.

    In addition to the 199-bar warm-up, this drops days with no benchmark bar, a zero price range, or
    volatility above the highest regime.
    """
    features_df = context.relative_to_benchmark(
        technical_table(bars, threshold), universe.benchmark, quotes=bars
    )
    null_exemptions = dict.fromkeys(
        BENCHMARK_FEATURES, f"symbol = {literal(universe.benchmark)}"
    )
    return chronological_split(
        drop_incomplete(features_df, excused=null_exemptions), test_share
    )


def enhanced_dataset(
    basic_df: DataFrame,
    closes: DataFrame,
    universe: Universe = DEFAULT_UNIVERSE,
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Join the previous day's context trends and peer returns to the basic dataset and recompute the split.

    Context series are first filtered to the date range of ``basic_df``, so their warm-up falls inside that range.
    """
    start, end = context.date_span(basic_df).first()
    trends = context.context_trends(
        filter_universe(closes, universe.context, start, end)
    )
    joined_df = context.join_lagged_context(basic_df.drop("split"), trends, universe)
    complete_df = drop_incomplete(
        joined_df, excused=context.own_peer_columns(universe.funds, "return")
    )
    return chronological_split(complete_df, test_share)


def context_dataset(
    bars: DataFrame,
    closes: DataFrame,
    universe: Universe = DEFAULT_UNIVERSE,
    threshold: float = 0.0,
    test_share: float = TEST_SHARE,
    feature_set: Callable[[DataFrame, float], DataFrame] = basic_table,
) -> DataFrame:
    """Add same-day context series, peer returns and excess returns to a feature set and split chronologically.

    A series or fund with no closes is skipped: its dependent columns stay null without causing rows to be dropped.
    """
    validate_share(test_share)
    closes = filter_universe(closes, universe.context)
    context_df = context.context_returns(closes)
    features_df = context.join_context(
        feature_set(bars, threshold), context_df, universe.context
    )
    features_df = context.excess_returns(
        features_df, universe, quotes=bars.transform(returns.pct_change())
    )
    (available_funds,) = (
        filter_universe(bars, universe.funds).selectExpr("collect_set(symbol)").first()
    )
    null_exemptions = context.excess_columns(
        universe, absent=set(universe.funds) - set(available_funds)
    )
    (available_series,) = closes.selectExpr("collect_set(symbol)").first()
    null_exemptions |= dict.fromkeys(
        context.context_columns(
            context_df, set(universe.context) - set(available_series)
        ),
        "true",
    )
    return chronological_split(
        drop_incomplete(features_df, excused=null_exemptions), test_share
    )


def model_features(dataset: DataFrame) -> list[str]:
    """Return the feature columns of a training table, excluding the bar, return, label and split columns."""
    return [name for name in dataset.columns if name not in (*LABELLED_BAR, "split")]
