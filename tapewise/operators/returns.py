"""Returns, next-day labels and rolling statistics for cleaned bars. Usage: ``bars.transform(momentum())``."""

import math
from collections.abc import Sequence

from tapewise.functions.formula import Formula
from tapewise.functions.labels import movement_label
from tapewise.functions.series import change, forward_pct_change, lag, rolling
from tapewise.functions.sql import literal, quoted

TRADING_DAYS_PER_YEAR = 252

# A next-day return must exceed this threshold to count as an up move rather than noise.
UP_RETURN_THRESHOLD = 0.002

# Rows per block in the partial sums used to compute long moving averages.
BLOCK_ROWS = 25


def _reach(offsets: Sequence[int]) -> dict[str, int]:
    return {"back": max([0, *offsets]), "ahead": -min([0, *offsets])}


def pct_change(
    column: str = "close_price", periods: int = 1, name: str = "daily_return"
) -> Formula:
    """Compute the relative change of a column over ``periods`` trading days."""
    return Formula({name: change(quoted(column), periods)}, **_reach([periods]))


def lags(
    column: str = "daily_return",
    offsets: Sequence[int] = (1, 2, 3, 5, 10),
    prefix: str = "lag_return",
) -> Formula:
    """Add ``{prefix}_{k}``, the column lagged by ``k`` trading days, for each offset."""
    return Formula(
        {f"{prefix}_{k}": lag(quoted(column), k) for k in offsets}, **_reach(offsets)
    )


def direction_label(
    threshold: float = UP_RETURN_THRESHOLD, unknown: int | None = 0, name: str = "label"
) -> Formula:
    """Label a row 1 if the next-day return exceeds ``threshold``, 0 if not, and ``unknown`` if it is missing."""
    is_up = f"int({forward_pct_change('close_price')} > {literal(float(threshold))})"
    return Formula({name: f"coalesce({is_up}, {literal(unknown)})"}, back=0, ahead=1)


def forward_return() -> Formula:
    """Add ``next_day_return_pct`` and its five-class ``movement_label``. Both are null on a symbol's last bar."""
    return Formula(
        {"next_day_return_pct": f"{forward_pct_change('close_price')} * 100"},
        {"movement_label": movement_label("next_day_return_pct")},
        back=0,
        ahead=1,
    )


def rolling_mean(
    column: str = "daily_return", rows: int = 5, name: str | None = None
) -> Formula:
    """Compute the rolling mean of the last ``rows`` values."""
    return Formula(
        {name or f"rolling_mean_{rows}": rolling("avg", quoted(column), rows)},
        back=rows - 1,
    )


def rolling_std(
    column: str = "daily_return", rows: int = 5, name: str | None = None
) -> Formula:
    """Compute the rolling sample standard deviation of the last ``rows`` values."""
    return Formula(
        {name or f"rolling_std_{rows}": rolling("stddev_samp", quoted(column), rows)},
        back=rows - 1,
    )


def momentum(windows: Sequence[int] = (5, 10)) -> Formula:
    """Add ``momentum_{n}``, the relative change in closing price over ``n`` trading days."""
    return Formula(
        {f"momentum_{n}": change("close_price", n) for n in windows}, **_reach(windows)
    )


def _blockwise_mean_expr(rows: int) -> str:
    remainder = rows % BLOCK_ROWS
    remainder_sums = [rolling("sum", "close_price", remainder)] if remainder else []
    block_sums = [
        lag("_block_sum", offset) for offset in range(remainder, rows, BLOCK_ROWS)
    ]
    return f"({' + '.join(remainder_sums + block_sums)}) / {rows}"


def moving_averages(windows: Sequence[int] = (5, 10)) -> Formula:
    """Add ``ma_{n}``, the simple moving average of the last ``n`` closing prices.

    Spark recomputes the window frame sum for every row, so long windows add up lagged block sums instead. This needs
    no subtraction, so an outlier price causes no precision loss once it has left the window.
    """
    short_exprs = {
        f"ma_{n}": rolling("avg", "close_price", n)
        for n in windows
        if n < 2 * BLOCK_ROWS
    }
    long_exprs = {
        f"ma_{n}": _blockwise_mean_expr(n) for n in windows if n >= 2 * BLOCK_ROWS
    }
    steps = (
        [
            {**short_exprs, "_block_sum": rolling("sum", "close_price", BLOCK_ROWS)},
            long_exprs,
        ]
        if long_exprs
        else [short_exprs]
    )
    return Formula(*steps, back=max(windows, default=1) - 1)


def ma_distance(windows: Sequence[int] = (20, 50, 200)) -> Formula:
    """Add ``ma_{n}`` and ``ma_ratio_{n}``, the relative distance of the closing price from that moving average."""
    ratio_exprs = {
        f"ma_ratio_{n}": f"try_divide(close_price, ma_{n}) - 1" for n in windows
    }
    return moving_averages(windows).then(Formula(ratio_exprs))


def annualized_volatility(
    windows: Sequence[int] = (10, 30, 60), periods: int = TRADING_DAYS_PER_YEAR
) -> Formula:
    """Add ``volatility_{n}``, the annualized sample standard deviation of the last ``n`` ``daily_return`` values."""
    annual_factor = literal(math.sqrt(periods))
    exprs = {
        f"volatility_{n}": f"{rolling('stddev_samp', 'daily_return', n)} * {annual_factor}"
        for n in windows
    }
    return Formula(exprs, back=max(windows, default=1) - 1)


def volume_features(rows: int = 5) -> Formula:
    """Add the daily ``volume_change`` and the volume moving average ``volume_ma_{rows}``."""
    exprs = {
        "volume_change": change("volume"),
        f"volume_ma_{rows}": rolling("avg", "volume", rows),
    }
    return Formula(exprs, back=max(rows - 1, 1))
