"""DuckDB SQL for the training datasets and their summary statistics."""

from tapewise.plans.features import BASIC_FEATURES, TECHNICAL_FEATURES
from tapewise.queries import indicators_sql
from tapewise.queries.bars_sql import CLEAN_BARS, PRICES
from tapewise.queries.indicators_sql import (
    QUOTES_AS_DAYS,
    PRICE_SERIES,
    SYMBOL_WINDOW,
    rolling_stddev,
    rolling,
)

BASIC_COLUMNS = ", ".join(BASIC_FEATURES)
_SERIES_NAMES = {"^FEAR": "fear", "BONDS": "bonds", "METAL": "metal"}
_FUND_NAMES = {"BENCH": "bench", "TECHS": "techs", "SMALL": "small"}

_SPLIT = f"if(5 * row_number() OVER {SYMBOL_WINDOW} <= 4 * count(*) OVER (PARTITION BY symbol), 'train', 'test') AS split"

_CLOSES = """
SELECT * FROM context_closes WHERE trade_date IS NOT NULL AND isfinite(close_price)
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY quote_id DESC) = 1
"""


def basic_features(label: str) -> str:
    """Build a query that adds the ten basic features and the given label expression to every bar."""
    return f"""
SELECT symbol, trade_date, {PRICES}, daily_return, ({label})::INT AS label, daily_return AS lag_return_1,
       {rolling("avg", "daily_return", 5)} AS rolling_mean_5,
       {rolling_stddev("stddev_samp", "daily_return", 5)} AS rolling_std_5,
       close_price / nullif(lag(close_price, 5) OVER {SYMBOL_WINDOW}, 0) - 1 AS momentum_5,
       close_price / nullif(lag(close_price, 10) OVER {SYMBOL_WINDOW}, 0) - 1 AS momentum_10,
       {rolling("avg", "close_price", 5)} AS ma_5, {rolling("avg", "close_price", 10)} AS ma_10,
       {rolling_stddev("stddev_samp", "daily_return", 10)} AS volatility_10,
       volume / nullif(lag(volume) OVER {SYMBOL_WINDOW}, 0) - 1 AS volume_change, {rolling("avg", "volume", 5)} AS volume_ma_5
FROM ({PRICE_SERIES})
"""


def histogram_sql(source_sql: str, group_cols: str, column: str, bins: int) -> str:
    """Build a query for an equal-width histogram of ``column`` per group, including empty bins."""
    return f"""
WITH points AS ({source_sql}), spans AS (
  SELECT {group_cols}, min({column}) - if(min({column}) = max({column}), 0.5, 0) AS lo, max({column}) + if(min({column}) = max({column}), 0.5, 0) AS hi
  FROM points GROUP BY ALL
), counts AS (
  SELECT {group_cols}, least(floor(({column} - lo) / (hi - lo) * {bins}), {bins - 1})::INT AS bin, count(*) AS n
  FROM points JOIN spans USING ({group_cols}) GROUP BY ALL
)
SELECT {group_cols}, bin, lo + bin * (hi - lo) / {bins} AS bin_low, lo + (bin + 1) * (hi - lo) / {bins} AS bin_high,
       coalesce(n, 0) AS row_count
FROM (SELECT *, unnest(range({bins}))::INT AS bin FROM spans) LEFT JOIN counts USING ({group_cols}, bin)
"""


def _same_day_joins(
    table: str,
    prefixes: dict[str, str],
    columns: tuple[str, ...],
    join_key: str = "trade_date",
) -> str:
    """Build one left join per symbol in ``prefixes``, adding its columns from ``table`` as ``{prefix}_{column}``."""
    return " ".join(
        f"LEFT JOIN (SELECT trade_date AS {join_key}, {', '.join(f'{column} AS {prefix}_{column}' for column in columns)} "
        f"FROM {table} WHERE symbol = '{symbol}') USING ({join_key})"
        for symbol, prefix in prefixes.items()
    )


BASIC_DATASET = f"""
SELECT *, {_SPLIT} FROM ({basic_features("coalesce(next_return > 0.002, false)")}) WHERE COLUMNS(*) IS NOT NULL
"""

_INDICATOR_TABLES = (
    indicators_sql.RETURNS_AND_LAGS,
    indicators_sql.RELATIVE_STRENGTH_INDEX,
    indicators_sql.STOCHASTIC_OSCILLATOR,
    indicators_sql.CONVERGENCE_DIVERGENCE,
    indicators_sql.DIRECTIONAL_INDEX,
    indicators_sql.MOVING_AVERAGE_DISTANCE,
    indicators_sql.BOLLINGER_BANDS,
    indicators_sql.AVERAGE_TRUE_RANGE,
    indicators_sql.VOLATILITY_REGIMES,
    indicators_sql.VOLUME_TRENDS,
    indicators_sql.MONEY_FLOW_INDEX,
    indicators_sql.CANDLES_AND_GAPS,
    indicators_sql.MARKET_PHASES,
    indicators_sql.BENCHMARK_RATIOS,
    indicators_sql.DIRECTION_LABELS,
)

TECHNICAL_DATASET = f"""
WITH joined AS MATERIALIZED (
  SELECT symbol, trade_date, {PRICES}, daily_return, label_up AS label, {", ".join(TECHNICAL_FEATURES)},
         relative_strength, relative_volume
  FROM ({CLEAN_BARS}) {" ".join(f"LEFT JOIN ({table}) USING (symbol, trade_date)" for table in _INDICATOR_TABLES)}
)
SELECT *, {_SPLIT} FROM (FROM joined WHERE COLUMNS(* EXCLUDE (relative_strength, relative_volume)) IS NOT NULL)
WHERE symbol = 'BENCH' OR relative_strength + relative_volume IS NOT NULL
"""

_LAST_QUOTE_RATIOS = f"""
WITH quotes AS ({QUOTES_AS_DAYS}), benchmark AS (
  FROM quotes WHERE symbol = 'BENCH' QUALIFY row_number() OVER (PARTITION BY loaded_at ORDER BY row_id DESC) = 1
)
SELECT s.symbol, s.trade_date, s.close_price / nullif(b.close_price, 0) AS relative_strength,
       s.volume / nullif(b.volume, 0) AS relative_volume
FROM quotes s ASOF JOIN benchmark b ON s.loaded_at >= b.loaded_at WHERE s.symbol <> 'BENCH'
"""


def _rewrite_for_quotes(dataset_sql: str) -> str:
    """Rewrite a training dataset query to run on each symbol's quotes instead of its daily bars."""
    rewritten_sql = dataset_sql.replace(
        indicators_sql.BENCHMARK_RATIOS, _LAST_QUOTE_RATIOS
    ).replace(CLEAN_BARS, QUOTES_AS_DAYS)
    keys_sql = f"SELECT symbol, loaded_at, row_id, trade_date FROM ({QUOTES_AS_DAYS})"
    return f"SELECT * EXCLUDE (trade_date) FROM ({keys_sql}) JOIN ({rewritten_sql}) USING (symbol, trade_date)"


BASIC_QUOTE_DATASET = _rewrite_for_quotes(BASIC_DATASET)
TECHNICAL_QUOTE_DATASET = _rewrite_for_quotes(TECHNICAL_DATASET)

ENHANCED_DATASET = f"""
WITH basic AS (
  SELECT * EXCLUDE (split), lag(trade_date) OVER {SYMBOL_WINDOW} AS day_before, daily_return AS return FROM ({BASIC_DATASET})
), changes AS (
  SELECT *, close_price / nullif(lag(close_price) OVER {SYMBOL_WINDOW}, 0) - 1 AS return FROM ({_CLOSES})
  WHERE trade_date BETWEEN (SELECT min(trade_date) FROM basic) AND (SELECT max(trade_date) FROM basic)
), trends AS (
  SELECT *, {rolling("avg", "return", 3)} AS return_ma_3, {rolling("avg", "return", 5)} AS return_ma_5 FROM changes
), joined AS (
  SELECT * EXCLUDE (day_before, return) REPLACE (
    {", ".join(f"if(symbol = '{fund}', NULL, {prefix}_return) AS {prefix}_return" for fund, prefix in _FUND_NAMES.items())})
  FROM basic {_same_day_joins("trends", _SERIES_NAMES, ("return", "return_ma_3", "return_ma_5"), "day_before")}
             {_same_day_joins("basic", _FUND_NAMES, ("return",), "day_before")}
)
SELECT *, {_SPLIT} FROM joined
WHERE fear_return_ma_5 + bonds_return_ma_5 + metal_return_ma_5 IS NOT NULL
  AND {" AND ".join(f"(symbol = '{fund}' OR {prefix}_return IS NOT NULL)" for fund, prefix in _FUND_NAMES.items())}
"""

_SERIES_COMPLETE = " AND ".join(
    f"({prefix}_return_1d + {prefix}_return_5d IS NOT NULL OR '{symbol}' NOT IN (SELECT symbol FROM outside))"
    for symbol, prefix in _SERIES_NAMES.items()
)

_FUNDS_COMPLETE = " AND ".join(
    f"(symbol = '{fund}' OR {prefix}_return_1d IS NOT NULL OR '{fund}' NOT IN (SELECT symbol FROM excess))"
    for fund, prefix in _FUND_NAMES.items()
)

CONTEXT_DATASET = f"""
WITH excess AS (SELECT * EXCLUDE (daily_return) FROM ({indicators_sql.EXCESS_RETURNS})), outside AS (
  SELECT *, close_price / nullif(lag(close_price) OVER {SYMBOL_WINDOW}, 0) - 1 AS return_1d,
         close_price / nullif(lag(close_price, 5) OVER {SYMBOL_WINDOW}, 0) - 1 AS return_5d, close_price AS level
  FROM ({_CLOSES})
), basic AS (FROM ({basic_features("coalesce(next_return > 0, false)")}) WHERE COLUMNS(*) IS NOT NULL)
SELECT *, {_SPLIT}
FROM basic {_same_day_joins("outside", _SERIES_NAMES, ("return_1d", "return_5d", "level"))}
JOIN excess USING (symbol, trade_date)
WHERE {_SERIES_COMPLETE}
  AND {_FUNDS_COMPLETE}
"""


def _unpivot(table: str) -> str:
    """Build a query that unpivots a dataset to one row per non-null numeric value."""
    numeric_cols = "COLUMNS(* EXCLUDE (symbol, trade_date, label, split))"
    return f"""
UNPIVOT (SELECT symbol, trade_date, label, split, {numeric_cols}::DOUBLE FROM {table}) ON {numeric_cols} INTO NAME feature VALUE x
"""


DATASET_SUMMARY = f"""
WITH dataset AS ({CONTEXT_DATASET}), sizes AS (
  SELECT symbol, count(*) AS row_count, count(*) FILTER (split = 'train') AS train_rows,
         count(*) FILTER (split = 'test') AS test_rows, min(trade_date) AS start_date, max(trade_date) AS end_date,
         sum(label) * 10000 // count(*) AS whole, sum(label) * 10000 - whole * count(*) AS rest
  FROM dataset GROUP BY symbol
)
SELECT sizes.* EXCLUDE (whole, rest),
       (whole + (2 * rest > row_count OR (2 * rest = row_count AND whole & 1 = 1))::INT) / 10000 AS positive_label_rate,
       feature_count, features
FROM sizes JOIN (
  SELECT symbol, count(*)::INT AS feature_count, string_agg(feature, ',' ORDER BY feature) AS features
  FROM (SELECT DISTINCT symbol, feature FROM ({_unpivot("dataset")})) GROUP BY symbol
) USING (symbol)
"""

CLASS_BALANCE = f"""
SELECT symbol, count(*) FILTER (label = 1) AS up_count, count(*) FILTER (label = 0) AS down_count,
       avg(label) AS up_ratio, max(trade_date) FILTER (split = 'train') AS split_date,
       min(daily_return) AS min_return, max(daily_return) AS max_return
FROM ({BASIC_DATASET}) GROUP BY symbol
"""

SPLIT_TIMELINE = f"""
SELECT *, max(if(split = 'train', last_date, NULL)) OVER (PARTITION BY symbol) AS split_date
FROM (SELECT symbol, split, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS row_count,
             avg(label) AS up_share FROM ({BASIC_DATASET}) GROUP BY ALL)
"""

TRAINABILITY = f"""
SELECT symbol, coalesce(any_value(bars), 0) AS bar_count, count(*) FILTER (split = 'train') AS train_rows,
       count(*) FILTER (split = 'test') AS test_rows,
       (count(DISTINCT label) FILTER (split = 'train'))::INT AS train_classes,
       CASE WHEN train_rows <= 1 THEN 'too_few_rows' WHEN train_classes = 1 THEN 'one_class' ELSE 'ok' END AS status
FROM (SELECT DISTINCT symbol FROM daily_bars)
LEFT JOIN (SELECT symbol, count(*) AS bars FROM ({CLEAN_BARS}) GROUP BY symbol) USING (symbol)
LEFT JOIN ({BASIC_DATASET}) USING (symbol)
GROUP BY symbol
"""


def _z_score(name: str) -> str:
    mean, stddev = (
        f"{agg}(if(split = 'train', {name}, NULL)) OVER own"
        for agg in ("avg", "stddev_pop")
    )
    return f"({name} - {mean}) / if({stddev} < 1e-12, 1, {stddev}) AS {name}"


STANDARDIZED_FEATURES = f"""
SELECT symbol, trade_date, split, label, {", ".join(map(_z_score, BASIC_FEATURES))},
       CASE WHEN split = 'train' THEN count(*) OVER part
            / (count(DISTINCT label) OVER part * count(*) OVER (PARTITION BY symbol, split, label)) END AS class_weight
FROM ({BASIC_DATASET})
WINDOW own AS (PARTITION BY symbol), part AS (PARTITION BY symbol, split)
QUALIFY bool_or(split = 'train') OVER own
"""

RETURN_HISTOGRAM = histogram_sql(BASIC_DATASET, "symbol", "daily_return", 100)

TOP_CORRELATED_FEATURES = f"""
WITH dataset AS ({TECHNICAL_DATASET})
SELECT *,
       (row_number() OVER (PARTITION BY symbol ORDER BY round(abs_correlation, 9) DESC, feature))::INT AS feature_rank
FROM (SELECT symbol, feature, abs(corr(x, label)) AS abs_correlation FROM ({_unpivot("dataset")})
      GROUP BY ALL HAVING stddev_pop(x) >= 1e-12 AND min(label) < max(label))
QUALIFY feature_rank <= 20
"""

FEATURE_CORRELATIONS = f"""
WITH train AS (SELECT symbol, trade_date, label, split, {BASIC_COLUMNS} FROM ({BASIC_DATASET}) WHERE split = 'train'),
cells AS ({_unpivot("train")})
SELECT symbol, a.feature AS feature_a, b.feature AS feature_b, count(*) AS row_count,
       CASE WHEN least(stddev_pop(a.x), stddev_pop(b.x)) >= 1e-12 THEN corr(a.x, b.x) END AS correlation
FROM cells a JOIN cells b USING (symbol, trade_date) WHERE a.feature < b.feature GROUP BY ALL HAVING count(*) >= 2
"""

LABEL_DRIFT = f"""
SELECT symbol, trade_date, split, label, {rolling("avg", "label", 60)} AS recent_up_share,
       avg(label) FILTER (split = 'train') OVER (PARTITION BY symbol) AS train_up_share,
       recent_up_share - train_up_share AS drift
FROM ({BASIC_DATASET})
"""


def _changes_since_cutoff(name: str, dataset_sql: str) -> str:
    """Build a query that counts a dataset's differences when rebuilt from ``known_bars`` and ``known_closes``."""
    numeric_values = (
        "[UNPACK(COLUMNS(* EXCLUDE (symbol, trade_date, label, split))::DOUBLE)]"
    )
    full_sql, as_of_sql = (
        f"(SELECT symbol, trade_date, label, {numeric_values} AS cells FROM ({query}) WHERE trade_date <= (FROM cutoff))"
        for query in (
            dataset_sql,
            dataset_sql.replace("daily_bars", "known_bars").replace(
                "context_closes", "known_closes"
            ),
        )
    )
    mismatch_condition = "(x[1] IS NULL) <> (x[2] IS NULL) OR abs(x[1] - x[2]) > 1e-6 * greatest(1, abs(x[1]))"
    return f"""
SELECT '{name}' AS dataset, symbol, (FROM cutoff) AS cutoff_date, count(f.label + k.label) AS shared_rows,
       count(*) - count(k.label) AS full_only_rows, count(*) - count(f.label) AS known_only_rows,
       count(f.label + k.label) FILTER (list_bool_or([{mismatch_condition} FOR x IN list_zip(f.cells, k.cells)]))
         AS changed_feature_rows,
       count(*) FILTER (f.label <> k.label) AS changed_label_rows
FROM {full_sql} f FULL JOIN {as_of_sql} k USING (symbol, trade_date) GROUP BY symbol
"""


CHANGES_SINCE_CUTOFF = f"""
WITH cutoff AS (
  FROM (SELECT DISTINCT trade_date FROM ({CLEAN_BARS}))
  QUALIFY row_number() OVER (ORDER BY trade_date) = 4 * count(*) OVER () // 5
), known_bars AS (FROM daily_bars WHERE trade_date <= (FROM cutoff) AND loaded_at::DATE <= (FROM cutoff)),
known_closes AS (FROM context_closes WHERE trade_date <= (FROM cutoff))
{_changes_since_cutoff("basic", BASIC_DATASET)}
UNION ALL {_changes_since_cutoff("technical", TECHNICAL_DATASET)}
UNION ALL {_changes_since_cutoff("enhanced", ENHANCED_DATASET)}
"""
