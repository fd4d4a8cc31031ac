"""Alerts on cleaned bars: volatility regime changes, market phase changes and gaps in a symbol's data."""

from pyspark.sql import DataFrame

from tapewise.functions.formula import Formula, merge_formulas
from tapewise.functions.series import DAY_NUMBER, SYMBOL_WINDOW, lead, lag
from tapewise.operators import indicators, returns
from tapewise.operators.cleaning import BAR_KEY

ALERT_KEY = (*BAR_KEY, "alert")
ALERT_FIELDS = (
    "symbol STRING, trade_date DATE, alert STRING, old_value INT, new_value INT"
)

# A symbol is stale after more than this many calendar days without a bar.
STALE_AFTER_DAYS = 7

# Window size of the market phase's slow moving average. Phase alerts start on the bar after the first full window.
PHASE_ROWS = 200


def regime_history() -> Formula:
    """Build a formula for each bar's current and previous regime and phase, ``day_number`` and ``next_date``."""
    regime = (
        returns.pct_change()
        .then(returns.annualized_volatility((30,)))
        .then(indicators.volatility_regime())
    )
    window_exprs = {
        "earlier_regime": f"lag(vol_regime) IGNORE NULLS OVER ({SYMBOL_WINDOW})",
        "earlier_phase": lag("market_phase"),
        "next_date": lead("trade_date"),
        "day_number": DAY_NUMBER,
    }
    return merge_formulas(regime, indicators.market_phase(slow=PHASE_ROWS)).then(
        Formula(window_exprs)
    )


def detect_alerts(
    history: DataFrame, stale_condition: str, stale_after_days: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Return one row per ``regime_history`` bar and triggered ``alert``, with its ``old_value`` and ``new_value``.

    Regime comparisons skip bars with a null regime. A data gap raises a ``silent`` alert with null values on the bar
    before the gap. For a symbol's last bar, the SQL predicate ``stale_condition`` decides whether a gap has started.
    """
    is_stale = (
        f"nvl(datediff(next_date, trade_date) > {stale_after_days}, {stale_condition})"
    )
    candidates = f"""stack(3,
        vol_regime != earlier_regime, 'vol_regime', earlier_regime, vol_regime,
        market_phase != earlier_phase AND day_number > {PHASE_ROWS}, 'market_phase', earlier_phase, market_phase,
        {is_stale}, 'silent', NULL, NULL
    ) AS (raised, alert, old_value, new_value)"""
    return history.selectExpr(*BAR_KEY, candidates).filter("raised").drop("raised")


def regime_alerts(
    bars: DataFrame, stale_after_days: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Compute all alerts for stored bars, using the latest trade date across all symbols as the current date."""
    history = bars.transform(regime_history()).withColumn(
        "_today", bars.selectExpr("max(trade_date)").scalar()
    )
    return detect_alerts(
        history, f"datediff(_today, trade_date) > {stale_after_days}", stale_after_days
    )
