"""Window expressions over each symbol's time series.

Offsets are in rows (trading days), not calendar days. The input must have one row per symbol and date, which
``clean_bars`` guarantees. This also limits each window partition to the number of dates, however many raw rows
a symbol had. All expressions share the same partitioning and ordering, so together they need one shuffle and sort.
"""

SYMBOL_WINDOW = "PARTITION BY symbol ORDER BY trade_date"
DAY_NUMBER = f"row_number() OVER ({SYMBOL_WINDOW})"


def lag(expr: str, periods: int = 1) -> str:
    """Return the value ``periods`` trading days earlier."""
    return f"lag({expr}, {periods}) OVER ({SYMBOL_WINDOW})"


def lead(expr: str, periods: int = 1) -> str:
    """Return the value ``periods`` trading days later."""
    return f"lead({expr}, {periods}) OVER ({SYMBOL_WINDOW})"


def change(expr: str, periods: int = 1) -> str:
    """Return the relative change over the last ``periods`` trading days, or null if the earlier value is zero."""
    return f"(try_divide({expr}, {lag(expr, periods)}) - 1)"


def forward_pct_change(expr: str) -> str:
    """Return the relative change to the next trading day, or null on the last row or if the current value is zero."""
    return f"(try_divide({lead(expr)}, {expr}) - 1)"


def rolling(agg_func: str, expr: str, window_size: int) -> str:
    """Apply an aggregate such as ``avg`` to the trailing ``window_size`` rows. Null if any value is missing.

    Each frame is summed from scratch rather than as a difference of cumulative sums, so one outlier price cannot
    degrade precision for the rest of the series.
    """
    if window_size < 1:
        raise ValueError(f"A rolling window needs at least one row, not {window_size}.")
    if agg_func == "avg":
        return f"({rolling('sum', expr, window_size)} / {window_size})"
    if agg_func == "min":
        return f"(-{rolling('max', f'-({expr})', window_size)})"
    # Nulls become NaN, which propagates through sum, stddev and max. This is cheaper than an extra count per frame.
    window_expr = f"{agg_func}(coalesce({expr}, double('nan'))) OVER ({SYMBOL_WINDOW} ROWS {window_size - 1} PRECEDING)"
    return (
        f"CASE WHEN {DAY_NUMBER} >= {window_size} THEN nanvl({window_expr}, NULL) END"
    )


def running_sum(expr: str) -> str:
    """Return the cumulative sum from the symbol's first row to the current row, ignoring nulls."""
    return f"sum({expr}) OVER ({SYMBOL_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"


def aggregate_over_symbol(agg_expr: str) -> str:
    """Evaluate a complete aggregate expression, such as ``count(1)``, over all of the symbol's rows."""
    return f"{agg_expr} OVER ({SYMBOL_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
