"""Batch queries in DuckDB SQL that reproduce the final output of the streaming jobs."""

from tapewise.queries import indicators_sql
from tapewise.queries.bars_sql import PRICES
from tapewise.queries.datasets_sql import basic_features
from tapewise.queries.evaluation_sql import USABLE_SCORES
from tapewise.queries.news_sql import DAILY_LABEL_MIX, RATED_ARTICLES

LIVE_FEATURES = f"""
SELECT * EXCLUDE ({PRICES}) FROM ({basic_features("next_return > 0.002")}) WHERE COLUMNS(* EXCLUDE (label)) IS NOT NULL
"""

INDICATOR_BOARD = f"""
SELECT symbol, trade_date, n AS bar_count, close_price, rsi_14, macd, macd_signal, adx, atr, obv, vpt
FROM ({indicators_sql.PRICE_SERIES})
JOIN ({indicators_sql.RELATIVE_STRENGTH_INDEX}) USING (symbol, trade_date)
JOIN ({indicators_sql.CONVERGENCE_DIVERGENCE}) USING (symbol, trade_date)
JOIN ({indicators_sql.DIRECTIONAL_INDEX}) USING (symbol, trade_date)
JOIN ({indicators_sql.AVERAGE_TRUE_RANGE}) USING (symbol, trade_date)
JOIN ({indicators_sql.VOLUME_TRENDS}) USING (symbol, trade_date)
WHERE next_close IS NULL
"""

SYMBOL_DAILY_SENTIMENT = f"""
SELECT symbol, time_published, count(*) AS news_count, avg(ticker_sentiment_score) AS avg_ticker_sentiment_score
{RATED_ARTICLES} GROUP BY ALL
"""

WEEKLY_CONFUSION = f"""
SELECT model, date_trunc('week', trade_date)::DATE AS week_start,
       sum(actual * predicted)::BIGINT AS true_positives, count(*) FILTER (predicted > actual) AS false_positives,
       count(*) FILTER (predicted < actual) AS false_negatives,
       count(*) FILTER (actual + predicted = 0) AS true_negatives,
       avg((actual = predicted)::INT) AS accuracy, avg(predicted) AS predicted_positive_rate
{USABLE_SCORES} GROUP BY ALL
"""

_LABEL_COUNTS = (
    "bearish",
    "somewhat_bearish",
    "neutral",
    "somewhat_bullish",
    "bullish",
    "news_count",
)

CLOSED_NEWS_DAYS = f"""
WITH on_time AS (FROM news_articles WHERE fetched_at::DATE - time_published <= 3), closed AS (
  SELECT symbol, time_published, count(*) FILTER (fetched_at::DATE - time_published > 3) AS late_rows
  FROM news_articles WHERE (SELECT max(fetched_at)::DATE FROM news_articles) - time_published > 3 GROUP BY ALL
)
SELECT symbol, time_published, {", ".join(f"coalesce(mix.{column}, 0) AS {column}" for column in _LABEL_COUNTS)},
       avg_ticker_sentiment_score, late_rows
FROM closed LEFT JOIN ({DAILY_LABEL_MIX.replace("news_articles", "on_time")}) mix USING (symbol, time_published)
LEFT JOIN ({SYMBOL_DAILY_SENTIMENT.replace("news_articles", "on_time")}) USING (symbol, time_published)
"""

REGIME_ALERTS = f"""
WITH series AS ({indicators_sql.PRICE_SERIES})
SELECT symbol, trade_date, 'vol_regime' AS alert, lag(vol_regime) OVER {indicators_sql.SYMBOL_WINDOW} AS old_value,
       vol_regime AS new_value
FROM ({indicators_sql.VOLATILITY_REGIMES}) WHERE vol_regime IS NOT NULL QUALIFY old_value <> new_value
UNION ALL
SELECT symbol, trade_date, 'market_phase', lag(market_phase) OVER {indicators_sql.SYMBOL_WINDOW} AS old_value, market_phase
FROM ({indicators_sql.MARKET_PHASES}) QUALIFY old_value <> market_phase AND row_number() OVER {indicators_sql.SYMBOL_WINDOW} > 200
UNION ALL
SELECT symbol, trade_date, 'silent', NULL, NULL FROM series
QUALIFY coalesce(lead(trade_date) OVER {indicators_sql.SYMBOL_WINDOW}, max(trade_date) OVER ()) - trade_date > 7
"""
