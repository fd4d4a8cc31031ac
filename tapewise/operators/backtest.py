"""Backtest a model's trading signals against a buy-and-hold baseline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, product

from tapewise.functions.series import SYMBOL_WINDOW, lag, running_sum
from tapewise.functions.sql import add_columns, aggregate_by
from tapewise.operators.cleaning import BAR_KEY, require_columns

# Per-row growth factors for the strategy and the buy-and-hold baseline.
GROWTH = {"strategy": "1 + position * market_return", "hold": "1 + market_return"}


def backtest(positions: DataFrame) -> DataFrame:
    """Add each symbol's equity curves (starting from 1), their drawdowns, and the cumulative count of ``trades``.

    A ``position`` of 1 earns the row's ``market_return`` and 0 holds cash. Rows with a null return are dropped, and
    transaction costs are ignored. Factors are multiplied rather than summed as logs to handle losses of 100% or more.
    """
    require_columns(positions, [*BAR_KEY, "position", "market_return"])
    cumulative_window = (
        Window.partitionBy("symbol")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    equity_curves = {
        f"{name}_value": product(expr(factor)).over(cumulative_window)
        for name, factor in GROWTH.items()
    }
    trade_flag = expr(f"bigint(position != nvl({lag('position')}, 0))")
    equity_df = positions.filter("market_return IS NOT NULL").withColumns(
        {**equity_curves, "_traded": trade_flag}
    )
    peak_template = (
        f"greatest(max({{}}_value) OVER ({SYMBOL_WINDOW} ROWS UNBOUNDED PRECEDING), 1)"
    )
    drawdowns = {
        f"{name}_drawdown": f"1 - {name}_value / {peak_template.format(name)}"
        for name in GROWTH
    }
    return add_columns(equity_df, {**drawdowns, "trades": running_sum("_traded")}).drop(
        "_traded"
    )


def backtest_summary(backtest_df: DataFrame) -> DataFrame:
    """Summarise ``backtest`` output per symbol: day count, final equity, maximum drawdowns and trade count."""
    aggregations = {
        "days": "count(1)",
        **{
            f"final_{name}_value": f"max_by({name}_value, trade_date)"
            for name in GROWTH
        },
        **{f"worst_{name}_drawdown": f"max({name}_drawdown)" for name in GROWTH},
        "trades": "max(trades)",
    }
    return aggregate_by(backtest_df, ["symbol"], aggregations)
