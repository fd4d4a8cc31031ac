"""Technical indicators and market regimes built on window functions, used as in ``bars.transform(bollinger())``."""

from collections.abc import Sequence

from tapewise.functions.formula import Formula
from tapewise.functions.labels import (
    VOLATILITY_EDGES,
    market_phase_code,
    right_closed_bin,
)
from tapewise.functions.series import lag, rolling, running_sum
from tapewise.functions.sql import literal, quoted
from tapewise.operators.returns import moving_averages

# Per-bar contributions to on-balance volume and the volume-price trend.
SIGNED_VOLUME = f"if(close_price < {lag('close_price')}, -volume, volume)"
WEIGHTED_RETURN = "volume * daily_return"


def stochastic(period: int = 14, smoothing_period: int = 3) -> Formula:
    """Compute the stochastic oscillator: ``stoch_k`` (%K) and its moving average ``stoch_d`` (%D)."""
    return Formula(
        {
            "_lowest": rolling("min", "low_price", period),
            "_highest": rolling("max", "high_price", period),
        },
        {"stoch_k": "try_divide(100 * (close_price - _lowest), _highest - _lowest)"},
        {"stoch_d": rolling("avg", "stoch_k", smoothing_period)},
        back=period + smoothing_period - 2,
    )


def bollinger(period: int = 20, num_stddev: float = 2.0) -> Formula:
    """Compute Bollinger Bands, their width relative to the close and the close's position within them.

    The bands are ``num_stddev`` population standard deviations from the moving average of the close.
    """
    band_offset = (
        f"{literal(float(num_stddev))} * {rolling('stddev_pop', 'close_price', period)}"
    )
    return Formula(
        {"_middle": rolling("avg", "close_price", period), "_reach": band_offset},
        {"bb_high": "_middle + _reach", "bb_low": "_middle - _reach"},
        {
            "bb_width": "try_divide(bb_high - bb_low, close_price)",
            "bb_position": "try_divide(close_price - bb_low, bb_high - bb_low)",
        },
        back=period - 1,
    )


def obv_ratio(period: int = 5) -> Formula:
    """Compute the moving average of the ``obv`` column and ``obv_ratio``, the ratio of ``obv`` to that average."""
    return Formula(
        {f"obv_ma_{period}": rolling("avg", "obv", period)},
        {"obv_ratio": f"try_divide(obv, obv_ma_{period})"},
        back=period - 1,
    )


def on_balance_volume(period: int = 5) -> Formula:
    """Compute ``obv`` (cumulative volume with down days subtracted), its moving average and their ratio."""
    return Formula({"_signed": SIGNED_VOLUME}, {"obv": running_sum("_signed")}).then(
        obv_ratio(period)
    )


def volume_price_trend() -> Formula:
    """Compute ``vpt``, the cumulative sum of volume times ``daily_return``. It is null only where the return is."""
    return Formula(
        {
            "vpt": f"CASE WHEN daily_return IS NOT NULL THEN {running_sum(WEIGHTED_RETURN)} END"
        }
    )


def money_flow_index(period: int = 14) -> Formula:
    """Compute ``mfi``, positive money flow as a percentage of positive plus negative money flow.

    The sign of ``daily_return`` determines the direction of each day's flow.
    """
    money_flow = "volume * (high_price + low_price + close_price) / 3"
    return Formula(
        {
            "_bought": rolling(
                "sum", f"if(daily_return > 0, {money_flow}, 0D)", period
            ),
            "_sold": rolling("sum", f"if(daily_return < 0, {money_flow}, 0D)", period),
        },
        {"mfi": "100 * try_divide(_bought, _bought + _sold)"},
        back=period - 1,
    )


def candle_features() -> Formula:
    """Compute the candlestick ``body``, upper and lower shadows, and the ratio of the body to the daily range."""
    return Formula(
        {
            "body": "abs(close_price - open_price)",
            "upper_shadow": "high_price - greatest(close_price, open_price)",
            "lower_shadow": "least(close_price, open_price) - low_price",
            "body_ratio": "try_divide(abs(close_price - open_price), high_price - low_price)",
        }
    )


def gap_features() -> Formula:
    """Compute the overnight ``gap`` (the return from the previous close to the open) and its sign."""
    return Formula(
        {"gap": f"try_divide(open_price, {lag('close_price')}) - 1"},
        {"gap_direction": "int(signum(gap))"},
        back=1,
    )


def day_position() -> Formula:
    """Compute the close's position within the daily range, from 0 (low) to 1 (high)."""
    return Formula(
        {"day_position": "try_divide(close_price - low_price, high_price - low_price)"}
    )


def trend_strength(fast: int = 50, slow: int = 200) -> Formula:
    """Compute fast and slow moving averages and their absolute difference as a fraction of the close."""
    strength_expr = f"try_divide(abs(ma_{fast} - ma_{slow}), close_price)"
    return moving_averages((fast, slow)).then(
        Formula({"trend_strength": strength_expr})
    )


def market_phase(fast: int = 50, slow: int = 200) -> Formula:
    """Compute fast and slow moving averages and the market phase, from 0 (bear) to 4 (bull).

    Ties and rows in the warm-up period are assigned phase 2.
    """
    phase_expr = market_phase_code("close_price", f"ma_{fast}", f"ma_{slow}")
    return moving_averages((fast, slow)).then(Formula({"market_phase": phase_expr}))


def volatility_regime(
    column: str = "volatility_30", bin_edges: Sequence[float] = VOLATILITY_EDGES
) -> Formula:
    """Compute ``vol_regime``, the right-closed volatility bin. Zero and values above the last edge map to null."""
    return Formula({"vol_regime": right_closed_bin(quoted(column), bin_edges)})
