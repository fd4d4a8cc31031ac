"""Technical indicator queries in DuckDB SQL. Recursive indicators use ``list_reduce`` over each row's history."""

from tapewise.queries.bars_sql import CLEAN_BARS, QUOTE_TAPE

SYMBOL_WINDOW = "(PARTITION BY symbol ORDER BY trade_date)"


def rolling(aggregate: str, expr: str, period: int) -> str:
    """Build a rolling aggregate over ``period`` rows, which is NULL unless the window is full of non-null values."""
    frame = f"(PARTITION BY symbol ORDER BY trade_date ROWS {period - 1} PRECEDING)"
    return f"(CASE WHEN count({expr}) OVER {frame} = {period} THEN {aggregate}({expr}) OVER {frame} END)"


def rolling_stddev(aggregate: str, expr: str, period: int) -> str:
    """Build a rolling standard deviation that is exactly 0 when all values in the window are equal."""
    is_constant = f"{rolling('min', expr, period)} = {rolling('max', expr, period)}"
    return (
        f"(CASE WHEN {is_constant} THEN 0 ELSE {rolling(aggregate, expr, period)} END)"
    )


def _recursive_smoothing(
    expr: str, step: str, first_row: int = 1, seed_rows: int = 1
) -> str:
    """Seed with the mean of ``seed_rows`` values, then apply ``step`` to the previous result p and current value c."""
    history = f"(list({expr}) OVER {SYMBOL_WINDOW})"
    seed_end = first_row + seed_rows - 1
    seed = f"[list_avg({history}[{first_row}:{seed_end}])]"
    return f"(CASE WHEN n >= {seed_end} THEN list_reduce({seed} || {history}[{seed_end + 1}:], lambda p, c: {step}) END)"


def _ema_step(period: int) -> str:
    return f"(1 - 2 / {period + 1}) * p + 2 / {period + 1} * c"


_WILDER_STEP = "(13 * p + c) / 14"

PRICE_SERIES = f"""
SELECT *, close_price / nullif(last_close, 0) - 1 AS daily_return,
       next_close / nullif(close_price, 0) - 1 AS next_return,
       greatest(high_price - low_price, abs(high_price - last_close), abs(low_price - last_close)) AS true_range
FROM (SELECT *, row_number() OVER {SYMBOL_WINDOW} AS n, lag(close_price) OVER {SYMBOL_WINDOW} AS last_close,
             lead(close_price) OVER {SYMBOL_WINDOW} AS next_close FROM ({CLEAN_BARS}))
"""

RETURNS_AND_LAGS = f"""
SELECT symbol, trade_date, daily_return,
       {", ".join(f"lag(daily_return, {k}) OVER {SYMBOL_WINDOW} AS lag_return_{k}" for k in (1, 2, 3, 5, 10))}
FROM ({PRICE_SERIES})
"""

DIRECTION_LABELS = f"""
SELECT symbol, trade_date, next_return * 100 AS next_day_return_pct,
       coalesce(next_return > 0, false)::INT AS label_up, coalesce(next_return > 0.002, false)::INT AS label_clear_up,
       CASE WHEN next_day_return_pct >= 0.35 THEN 'Bullish' WHEN next_day_return_pct >= 0.15 THEN 'Somewhat_Bullish'
            WHEN next_day_return_pct > -0.15 THEN 'Neutral' WHEN next_day_return_pct > -0.35 THEN 'Somewhat-Bearish'
            WHEN next_day_return_pct <= -0.35 THEN 'Bearish' END AS movement_label
FROM ({PRICE_SERIES})
"""

MOVING_AVERAGE_DISTANCE = f"""
SELECT * EXCLUDE (close_price),
       {", ".join(f"close_price / nullif(ma_{k}, 0) - 1 AS ma_ratio_{k}" for k in (10, 20, 50, 200))}
FROM (SELECT symbol, trade_date, close_price,
             {", ".join(f"{rolling('avg', 'close_price', k)} AS ma_{k}" for k in (10, 20, 50, 200))} FROM ({PRICE_SERIES}))
"""

VOLATILITY_REGIMES = f"""
SELECT *, CASE WHEN volatility_30 > 0 AND volatility_30 <= 1
               THEN (volatility_30 > 0.1)::INT + (volatility_30 > 0.2)::INT + (volatility_30 > 0.3)::INT
          END AS vol_regime
FROM (SELECT symbol, trade_date,
        {rolling_stddev("stddev_samp", "daily_return", 10)} * sqrt(252) AS volatility_10,
        {rolling_stddev("stddev_samp", "daily_return", 30)} * sqrt(252) AS volatility_30,
        {rolling_stddev("stddev_samp", "daily_return", 60)} * sqrt(252) AS volatility_60
      FROM ({PRICE_SERIES}))
"""

MARKET_PHASES = f"""
SELECT symbol, trade_date, abs(fast - slow) / nullif(close_price, 0) AS trend_strength,
       CASE WHEN slow IS NULL OR abs(close_price - fast) < 1e-9 OR abs(fast - slow) < 1e-9 THEN 2
            WHEN close_price > fast THEN if(fast > slow, 4, 3) ELSE if(fast > slow, 1, 0) END AS market_phase
FROM (SELECT *, {rolling("avg", "close_price", 50)} AS fast,
             {rolling("avg", "close_price", 200)} AS slow FROM ({PRICE_SERIES}))
"""

CANDLES_AND_GAPS = f"""
SELECT symbol, trade_date, abs(close_price - open_price) AS body,
       high_price - greatest(close_price, open_price) AS upper_shadow,
       least(close_price, open_price) - low_price AS lower_shadow,
       body / nullif(high_price - low_price, 0) AS body_ratio,
       (close_price - low_price) / nullif(high_price - low_price, 0) AS day_position,
       open_price / nullif(last_close, 0) - 1 AS gap, sign(gap)::INT AS gap_direction
FROM ({PRICE_SERIES})
"""

BENCHMARK_RATIOS = f"""
WITH bars AS ({CLEAN_BARS})
SELECT s.symbol, s.trade_date, s.close_price / nullif(b.close_price, 0) AS relative_strength,
       s.volume / nullif(b.volume, 0) AS relative_volume
FROM bars s LEFT JOIN (FROM bars WHERE symbol = 'BENCH') b ON b.trade_date = s.trade_date AND s.symbol <> b.symbol
"""

EXCESS_RETURNS = f"""
WITH bars AS ({PRICE_SERIES})
SELECT s.symbol, s.trade_date, s.daily_return, b.daily_return AS bench_return_1d, t.daily_return AS techs_return_1d,
       m.daily_return AS small_return_1d, s.daily_return - b.daily_return AS rel_return_vs_bench_1d,
       CASE WHEN s.symbol = 'BENCH' THEN t.daily_return - s.daily_return END AS techs_minus_bench_return_1d,
       CASE WHEN s.symbol = 'BENCH' THEN m.daily_return - s.daily_return END AS small_minus_bench_return_1d
FROM bars s
LEFT JOIN (FROM bars WHERE symbol = 'BENCH') b ON b.trade_date = s.trade_date AND s.symbol <> b.symbol
LEFT JOIN (FROM bars WHERE symbol = 'TECHS') t ON t.trade_date = s.trade_date AND s.symbol <> t.symbol
LEFT JOIN (FROM bars WHERE symbol = 'SMALL') m ON m.trade_date = s.trade_date AND s.symbol <> m.symbol
"""

RELATIVE_STRENGTH_INDEX = f"""
SELECT symbol, trade_date,
       CASE WHEN n < 14 THEN NULL WHEN loss = 0 THEN 100 ELSE 100 - 100 / (1 + gain / loss) END AS rsi_14
FROM (SELECT *, {_recursive_smoothing("greatest(close_price - last_close, 0)", _WILDER_STEP)} AS gain,
             {_recursive_smoothing("greatest(last_close - close_price, 0)", _WILDER_STEP)} AS loss FROM ({PRICE_SERIES}))
"""

CONVERGENCE_DIVERGENCE = f"""
SELECT *, macd - macd_signal AS macd_diff
FROM (SELECT symbol, trade_date, CASE WHEN n >= 26 THEN line END AS macd,
             CASE WHEN n >= 34 THEN {_recursive_smoothing("line", _ema_step(9), first_row=26)} END AS macd_signal
      FROM (SELECT *, {_recursive_smoothing("close_price", _ema_step(12))} - {_recursive_smoothing("close_price", _ema_step(26))} AS line FROM ({PRICE_SERIES})))
"""

DIRECTIONAL_INDEX = f"""
WITH moves AS (
  SELECT *, high_price - lag(high_price) OVER {SYMBOL_WINDOW} AS up, lag(low_price) OVER {SYMBOL_WINDOW} - low_price AS down FROM ({PRICE_SERIES})
), smoothed AS (
  SELECT symbol, trade_date, n, {_recursive_smoothing("true_range", _WILDER_STEP, 2, 14)} AS span,
         {_recursive_smoothing("if(up > down AND up > 0, up, 0)", _WILDER_STEP, 2, 14)} AS rising,
         {_recursive_smoothing("if(down > up AND down > 0, down, 0)", _WILDER_STEP, 2, 14)} AS falling
  FROM moves
), directions AS (
  SELECT *, if(span = 0, 0, 100 * rising / span) AS adx_pos, if(span = 0, 0, 100 * falling / span) AS adx_neg,
         if(adx_pos + adx_neg = 0, 0, 100 * abs(adx_pos - adx_neg) / (adx_pos + adx_neg)) AS dx
  FROM smoothed
)
SELECT symbol, trade_date, {_recursive_smoothing("dx", _WILDER_STEP, 15, 14)} AS adx, adx_pos, adx_neg FROM directions
"""

AVERAGE_TRUE_RANGE = f"""
SELECT symbol, trade_date, true_range, atr, 100 * atr / nullif(close_price, 0) AS atr_pct
FROM (SELECT *, {_recursive_smoothing("true_range", _WILDER_STEP, seed_rows=14)} AS atr FROM ({PRICE_SERIES}))
"""

STOCHASTIC_OSCILLATOR = f"""
SELECT *, {rolling("avg", "stoch_k", 3)} AS stoch_d
FROM (SELECT symbol, trade_date, 100 * (close_price - lo) / nullif(hi - lo, 0) AS stoch_k
      FROM (SELECT *, {rolling("min", "low_price", 14)} AS lo,
             {rolling("max", "high_price", 14)} AS hi FROM ({PRICE_SERIES})))
"""

BOLLINGER_BANDS = f"""
SELECT symbol, trade_date, mid + 2 * spread AS bb_high, mid - 2 * spread AS bb_low,
       (bb_high - bb_low) / nullif(close_price, 0) AS bb_width,
       (close_price - bb_low) / nullif(bb_high - bb_low, 0) AS bb_position
FROM (SELECT *, {rolling("avg", "close_price", 20)} AS mid, {rolling_stddev("stddev_pop", "close_price", 20)} AS spread
      FROM ({PRICE_SERIES}))
"""

VOLUME_TRENDS = f"""
SELECT symbol, trade_date, obv, obv_ma_5, obv / nullif(obv_ma_5, 0) AS obv_ratio, vpt
FROM (SELECT *, {rolling("avg", "obv", 5)} AS obv_ma_5
      FROM (SELECT *, sum(if(close_price < last_close, -volume, volume)) OVER {SYMBOL_WINDOW} AS obv,
                   CASE WHEN daily_return IS NOT NULL THEN sum(volume * daily_return) OVER {SYMBOL_WINDOW} END AS vpt
            FROM ({PRICE_SERIES})))
"""

MONEY_FLOW_INDEX = f"""
SELECT symbol, trade_date, 100 * inflow / nullif(inflow + outflow, 0) AS mfi
FROM (SELECT *, {rolling("sum", "if(daily_return > 0, flow, 0)", 14)} AS inflow,
             {rolling("sum", "if(daily_return < 0, flow, 0)", 14)} AS outflow
      FROM (SELECT *, volume * (high_price + low_price + close_price) / 3 AS flow FROM ({PRICE_SERIES})))
"""

QUOTES_AS_DAYS = f"""
SELECT * REPLACE (row_number() OVER (PARTITION BY symbol ORDER BY loaded_at, row_id) AS trade_date) FROM ({QUOTE_TAPE})
"""


def _select_over_quotes(columns: str, *queries: str) -> str:
    """Select ``columns`` from the given indicator queries, computed over quotes instead of daily bars."""
    joins = (
        f"JOIN ({query.replace(CLEAN_BARS, QUOTES_AS_DAYS)}) USING (symbol, trade_date)"
        for query in queries
    )
    return f"SELECT symbol, loaded_at, row_id, {columns} FROM ({QUOTES_AS_DAYS}) {' '.join(joins)}"


SMOOTHED_QUOTE_INDICATORS = _select_over_quotes(
    "rsi_14, macd, macd_signal, macd_diff, adx, adx_pos, adx_neg, true_range, atr, atr_pct",
    RELATIVE_STRENGTH_INDEX,
    CONVERGENCE_DIVERGENCE,
    DIRECTIONAL_INDEX,
    AVERAGE_TRUE_RANGE,
)

ROLLING_QUOTE_INDICATORS = _select_over_quotes(
    "ma_20, ma_200, ma_ratio_20, ma_ratio_200, stoch_k, stoch_d, bb_high, bb_low, mfi",
    MOVING_AVERAGE_DISTANCE,
    STOCHASTIC_OSCILLATOR,
    BOLLINGER_BANDS,
    MONEY_FLOW_INDEX,
)

QUOTE_VOLUME_TRENDS = _select_over_quotes(
    "obv, obv_ma_5, obv_ratio, vpt", VOLUME_TRENDS
)
