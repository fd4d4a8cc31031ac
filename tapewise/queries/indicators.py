"""Queries for returns, labels and technical indicators, with one row per cleaned bar or per quote in the load log."""

from pyspark.sql import DataFrame, SparkSession

from tapewise.functions.formula import Formula, merge_formulas
from tapewise.operators import context, indicators, returns, smoothing
from tapewise.operators.cleaning import BAR_KEY, BAR_NUMERIC_COLUMNS, QUOTE_ORDER
from tapewise.operators.long_series import LongSeries
from tapewise.plans.intraday import with_volume_trends
from tapewise.queries import inputs


def _compute_indicators(
    spark: SparkSession, data_dir: str, *formulas: Formula
) -> DataFrame:
    return (
        inputs.bars(spark, data_dir)
        .transform(merge_formulas(*formulas))
        .drop(*BAR_NUMERIC_COLUMNS)
    )


def _load_quote_series(spark: SparkSession, data_dir: str) -> LongSeries:
    return LongSeries.of(inputs.quotes(spark, data_dir), QUOTE_ORDER)


def returns_and_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily return and its lags at 1, 2, 3, 5 and 10 trading days."""
    return _compute_indicators(
        spark, data_dir, returns.pct_change().then(returns.lags())
    )


def direction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-day percentage return and its labels: positive, above the up threshold, and five-class."""
    up_label = returns.direction_label(0.0, name="label_up")
    above_threshold_label = returns.direction_label(
        returns.UP_RETURN_THRESHOLD, name="label_clear_up"
    )
    labels_df = _compute_indicators(
        spark, data_dir, returns.forward_return(), up_label, above_threshold_label
    )
    return labels_df.select(
        *BAR_KEY, "next_day_return_pct", "label_up", "label_clear_up", "movement_label"
    )


def moving_average_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10-, 20-, 50- and 200-day moving averages and the close's distance from each."""
    return _compute_indicators(spark, data_dir, returns.ma_distance((10, 20, 50, 200)))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualised volatility over 10, 30 and 60 days, and the 30-day volatility regime."""
    regime_formula = (
        returns.pct_change()
        .then(returns.annualized_volatility())
        .then(indicators.volatility_regime())
    )
    return _compute_indicators(spark, data_dir, regime_formula).drop("daily_return")


def market_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trend strength and market phase (bull to bear) from the 50- and 200-day moving averages."""
    phases_df = _compute_indicators(
        spark, data_dir, indicators.trend_strength(), indicators.market_phase()
    )
    return phases_df.select(*BAR_KEY, "trend_strength", "market_phase")


def candles_and_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute candlestick features, the close's position in the daily range and the opening gap."""
    return _compute_indicators(
        spark,
        data_dir,
        indicators.candle_features(),
        indicators.day_position(),
        indicators.gap_features(),
    )


def benchmark_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratios of close and volume to the benchmark's same-day values."""
    return context.relative_to_benchmark(inputs.bars(spark, data_dir)).drop(
        *BAR_NUMERIC_COLUMNS
    )


def excess_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute same-day fund returns and each symbol's excess return over the benchmark."""
    return context.excess_returns(
        _compute_indicators(spark, data_dir, returns.pct_change())
    )


def rsi_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-day relative strength index (RSI)."""
    return smoothing.rsi(
        inputs.bars(spark, data_dir).select(*BAR_KEY, *smoothing.CLOSE)
    ).drop(*BAR_NUMERIC_COLUMNS)


def macd_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12/26 MACD line, its 9-day signal line and the MACD histogram."""
    return smoothing.macd(
        inputs.bars(spark, data_dir).select(*BAR_KEY, *smoothing.CLOSE)
    ).drop(*BAR_NUMERIC_COLUMNS)


def adx_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-day average directional index (ADX) with its +DI and -DI lines."""
    return smoothing.adx(
        inputs.bars(spark, data_dir).select(*BAR_KEY, *smoothing.HIGH_LOW_CLOSE)
    ).drop(*BAR_NUMERIC_COLUMNS)


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the true range, the 14-day average true range (ATR) and ATR as a percentage of the close."""
    return smoothing.atr(
        inputs.bars(spark, data_dir).select(*BAR_KEY, *smoothing.HIGH_LOW_CLOSE)
    ).drop(*BAR_NUMERIC_COLUMNS)


def stochastic_oscillator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-day stochastic oscillator (%K) and its 3-day moving average (%D)."""
    return _compute_indicators(spark, data_dir, indicators.stochastic())


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-day Bollinger Bands at two standard deviations, their width and the close's position within them."""
    return _compute_indicators(spark, data_dir, indicators.bollinger())


def cumulative_volume_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-balance volume (OBV) and the volume-price trend (VPT), accumulated from each symbol's first bar."""
    vpt_formula = returns.pct_change().then(indicators.volume_price_trend())
    trends_df = _compute_indicators(
        spark, data_dir, indicators.on_balance_volume(), vpt_formula
    )
    return trends_df.select(*BAR_KEY, "obv", "obv_ma_5", "obv_ratio", "vpt")


def money_flow_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-day money flow index (MFI): traded value on up days as a percentage of the total."""
    return _compute_indicators(
        spark, data_dir, returns.pct_change().then(indicators.money_flow_index())
    ).drop("daily_return")


def tape_smoothed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RSI, MACD, ADX and ATR over all quotes in arrival order, splitting skewed symbols across tasks."""
    return (
        _load_quote_series(spark, data_dir)
        .with_recurrences(*smoothing.USUAL_RECURRENCES)
        .rows.drop(*BAR_NUMERIC_COLUMNS)
    )


def tape_volume_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute OBV and VPT over all quotes in arrival order, splitting skewed symbols across tasks."""
    trend_series = with_volume_trends(_load_quote_series(spark, data_dir)).with_windows(
        indicators.obv_ratio()
    )
    return trend_series.rows.select(
        "symbol", *QUOTE_ORDER, "obv", "obv_ma_5", "obv_ratio", "vpt"
    )


def tape_rolling_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling indicators over all quotes in arrival order, splitting skewed symbols across tasks.

    Includes moving averages, the stochastic oscillator, Bollinger Bands and MFI.
    """
    formula = merge_formulas(
        returns.ma_distance((20, 200)),
        indicators.stochastic(),
        indicators.bollinger(),
        returns.pct_change().then(indicators.money_flow_index()),
    )
    output_cols = (
        "ma_20",
        "ma_200",
        "ma_ratio_20",
        "ma_ratio_200",
        "stoch_k",
        "stoch_d",
        "bb_high",
        "bb_low",
        "mfi",
    )
    return (
        _load_quote_series(spark, data_dir)
        .with_windows(formula)
        .rows.select("symbol", *QUOTE_ORDER, *output_cols)
    )
