"""News queries in DuckDB SQL."""

from tapewise.queries.bars_sql import QUOTE_TAPE, parse_decimal
from tapewise.queries.indicators_sql import DIRECTION_LABELS

_LABELS_BY_COLUMN = {
    "bearish": "Bearish",
    "somewhat_bearish": "Somewhat-Bearish",
    "neutral": "Neutral",
    "somewhat_bullish": "Somewhat-Bullish",
    "bullish": "Bullish",
}

ARTICLES = """
SELECT * REPLACE (coalesce(title, '') AS title) FROM news_articles
QUALIFY row_number() OVER (PARTITION BY symbol, coalesce(title, ''), time_published ORDER BY news_id DESC) = 1
"""

RATED_ARTICLES = f"""
FROM ({ARTICLES}) WHERE time_published IS NOT NULL AND ticker_sentiment_label <> '' AND isfinite(ticker_sentiment_score)
"""

FLAT_FEED = rf"""
WITH feeds AS MATERIALIZED (
  SELECT fetch_id, symbol, json_extract(if(json_valid(payload), payload, NULL), '$.feed[*]') AS feed
  FROM (SELECT DISTINCT fetch_id, symbol, payload FROM news_payloads)
), items AS (
  SELECT fetch_id, symbol, (generate_subscripts(feed, 1) - 1)::INT AS feed_position, unnest(feed) AS item FROM feeds
), mentions AS (
  SELECT *, item ->> 'time_published' AS stamp,
         list_filter(json_extract(item, '$.ticker_sentiment[*]'), lambda x: (x ->> 'ticker') = symbol)[1] AS mention
  FROM items
)
SELECT fetch_id, feed_position, symbol, coalesce(item ->> 'title', '') AS title,
       CASE WHEN regexp_full_match(stamp, '\d{{8}}T\d{{6}}') THEN try_strptime(stamp, '%Y%m%dT%H%M%S')::DATE END
         AS time_published,
       coalesce(item ->> 'summary', '') AS summary,
       coalesce(item ->> 'category_within_source', '') AS category_within_source,
       {parse_decimal("(item ->> 'overall_sentiment_score')")} AS overall_sentiment_score,
       coalesce(item ->> 'overall_sentiment_label', '') AS overall_sentiment_label,
       {parse_decimal("(mention ->> 'ticker_sentiment_score')")} AS ticker_sentiment_score,
       coalesce(mention ->> 'ticker_sentiment_label', '') AS ticker_sentiment_label
FROM mentions WHERE mention IS NOT NULL
"""

LATEST_FETCHED = f"""
SELECT * EXCLUDE (fetch_id, feed_position), fetch_id FROM ({FLAT_FEED})
QUALIFY row_number() OVER (PARTITION BY symbol, title, time_published ORDER BY fetch_id DESC, feed_position DESC) = 1
"""

_ARTICLE_JOIN_CONDITION = "a.symbol = f.symbol AND a.title = f.title AND a.time_published IS NOT DISTINCT FROM f.time_published"

MERGED_NEWS = f"""
WITH a AS ({ARTICLES}), f AS ({LATEST_FETCHED})
SELECT f.* EXCLUDE (fetch_id), if(a.news_id IS NULL, 'inserted', 'updated') AS origin
FROM f LEFT JOIN a ON {_ARTICLE_JOIN_CONDITION}
UNION ALL
SELECT symbol, title, time_published, summary, category_within_source,
       if(isfinite(overall_sentiment_score), overall_sentiment_score, NULL), overall_sentiment_label,
       if(isfinite(ticker_sentiment_score), ticker_sentiment_score, NULL), ticker_sentiment_label, 'stored'
FROM a ANTI JOIN f ON {_ARTICLE_JOIN_CONDITION}
"""

FETCH_AUDIT = f"""
WITH a AS ({ARTICLES}), f AS ({FLAT_FEED}), firsts AS (
  SELECT min(fetch_id) AS fetch_id FROM f ANTI JOIN a ON {_ARTICLE_JOIN_CONDITION} GROUP BY symbol, title, time_published
)
SELECT fetch_id, symbol, coalesce(brought, 0) AS fetched_rows, coalesce(added, 0) AS inserted_rows,
       ((SELECT count(*) FROM a) + sum(coalesce(added, 0)) OVER (ORDER BY fetch_id))::BIGINT AS total_rows
FROM (SELECT DISTINCT fetch_id, symbol FROM news_payloads)
LEFT JOIN (SELECT fetch_id, count(*) AS brought FROM f GROUP BY 1) USING (fetch_id)
LEFT JOIN (SELECT fetch_id, count(*) AS added FROM firsts GROUP BY 1) USING (fetch_id)
"""


def _mean_columns(vector_col: str, dim: int) -> str:
    return ", ".join(
        f"coalesce(avg({vector_col}[{i + 1}]::DOUBLE), 0) AS text_emb_{i}"
        for i in range(dim)
    )


ARTICLE_EMBEDDINGS = f"""
WITH texts AS (
  SELECT news_id, symbol, time_published,
         concat('Title: ', title, ' [SEP] Summary: ', summary, ' [SEP] Category: ', category_within_source)
           AS combined_text
  FROM ({ARTICLES})
), words AS (SELECT news_id, lower(unnest(regexp_extract_all(combined_text, '[A-Za-z0-9]+')[:256])) AS token FROM texts)
SELECT * FROM texts JOIN (
  SELECT news_id, count(weights)::INT AS token_count, {_mean_columns("weights", 16)}
  FROM words LEFT JOIN encoder_vocab USING (token) GROUP BY news_id
) USING (news_id)
"""

POOLED_TOKEN_STATES = f"""
WITH tokens AS (SELECT news_id, unnest(hidden_states) AS vector, unnest(attention_mask) AS mask FROM token_states)
SELECT news_id, count(vector)::INT AS token_count, {_mean_columns("vector", 8)}
FROM token_states
LEFT JOIN (FROM tokens WHERE mask = 1 AND len(vector) = 8 AND len(list_filter(vector, lambda x: isfinite(x))) = 8)
  USING (news_id)
GROUP BY news_id
"""

_TRIMMED_LABELS = f"""
SELECT news_id, symbol, time_published, trim(ticker_sentiment_label, ' ' || chr(9) || chr(10) || chr(13)) AS label
FROM ({ARTICLES}) WHERE time_published IS NOT NULL
"""

LABELLED_ARTICLES = f"""
FROM (FROM ({_TRIMMED_LABELS}) WHERE label <> '' QUALIFY count(*) OVER (PARTITION BY label) >= 2)
QUALIFY min(label) OVER () < max(label) OVER ()
"""

TIME_SPLIT = f"""
WITH placed AS (
  SELECT *, (dense_rank() OVER (ORDER BY label) - 1)::INT AS label_code,
         row_number() OVER (ORDER BY time_published, news_id) AS place, count(*) OVER () AS n
  FROM ({LABELLED_ARTICLES})
), cut AS (
  SELECT *, least(greatest(4 * n // 5, 1), n - 1) AS s, least(greatest(s // 5, 1), s - 1) AS v,
         CASE WHEN place <= s - v THEN 'subtrain' WHEN place <= s THEN 'validation' ELSE 'test' END AS split
  FROM placed
)
SELECT * EXCLUDE (place, n, s, v),
       CASE WHEN split = 'subtrain' THEN (s - v)
            / (count(DISTINCT label) OVER (PARTITION BY split) * count(*) OVER (PARTITION BY split, label))
       END AS class_weight
FROM cut
"""

LABEL_COUNTS = f"""
SELECT label, label_order, count(news_id) AS news_count
FROM (SELECT unnest({list(_LABELS_BY_COLUMN.values())}) AS label, unnest([1, 2, 3, 4, 5]) AS label_order)
LEFT JOIN ({RATED_ARTICLES}) ON ticker_sentiment_label = label GROUP BY ALL
"""

DAILY_SENTIMENT = f"""
SELECT time_published, count(*) AS news_count, avg(ticker_sentiment_score) AS avg_ticker_sentiment_score
{RATED_ARTICLES} GROUP BY ALL
"""

DAILY_LABEL_MIX = f"""
SELECT symbol, time_published, {", ".join(f"count(*) FILTER (label = '{label}') AS {column}" for column, label in _LABELS_BY_COLUMN.items())},
       count(*) AS news_count, {", ".join(f"avg((label = '{label}')::INT) AS pct_{column}" for column, label in _LABELS_BY_COLUMN.items())}
FROM ({_TRIMMED_LABELS}) WHERE label IN {tuple(_LABELS_BY_COLUMN.values())} GROUP BY ALL
"""

NEWS_PRICE_ALIGNMENT = f"""
SELECT m.symbol, trade_date, news_count, {", ".join(f"pct_{column}" for column in _LABELS_BY_COLUMN)},
       next_day_return_pct, movement_label
FROM ({DAILY_LABEL_MIX}) m JOIN ({DIRECTION_LABELS}) d ON m.symbol = d.symbol AND time_published = trade_date
WHERE movement_label IS NOT NULL
"""

NEWS_PER_NEXT_BAR = f"""
WITH articles AS (FROM ({_TRIMMED_LABELS}) WHERE label IN {tuple(_LABELS_BY_COLUMN.values())}), bars AS ({DIRECTION_LABELS}), placed AS (
  SELECT a.*, trade_date, next_day_return_pct, movement_label
  FROM articles a JOIN bars b ON a.symbol = b.symbol AND trade_date >= time_published
  QUALIFY trade_date = min(trade_date) OVER (PARTITION BY news_id)
)
SELECT symbol, trade_date, count(*) AS news_count, count(*) FILTER (time_published < trade_date) AS carried_count,
       min(time_published) AS first_news_date,
       {", ".join(f"avg((label = '{label}')::INT) AS pct_{column}" for column, label in _LABELS_BY_COLUMN.items())},
       next_day_return_pct, movement_label
FROM placed WHERE movement_label IS NOT NULL GROUP BY ALL
"""

LAST_QUOTE_PER_ARTICLE = f"""
SELECT news_id, a.symbol, fetched_at, loaded_at, trade_date, close_price
FROM news_articles a LEFT JOIN ({QUOTE_TAPE}) q
  ON a.symbol = q.symbol AND loaded_at BETWEEN fetched_at - INTERVAL 7 DAY AND fetched_at
QUALIFY row_number() OVER (PARTITION BY news_id ORDER BY loaded_at DESC, trade_date DESC, row_id DESC) = 1
"""

_MONTH = "coalesce(strftime(time_published, '%Y-%m'), 'undated') AS month"

REFRESHED_MONTHS = f"""
WITH merged AS MATERIALIZED (SELECT row_number() OVER () AS news_id, * FROM ({MERGED_NEWS})),
a AS (FROM ({ARTICLES}) JOIN (SELECT news_id, combined_text FROM ({ARTICLE_EMBEDDINGS})) USING (news_id)), f AS (
  SELECT {_MONTH}, merged.*, combined_text, sqrt({" + ".join(f"text_emb_{i} ** 2" for i in range(16))}) AS norm
  FROM merged JOIN (SELECT * EXCLUDE (symbol, time_published)
                    FROM ({ARTICLE_EMBEDDINGS.replace(ARTICLES, "FROM merged")})) USING (news_id)
), after AS (
  SELECT month, count(*) FILTER (origin = 'inserted') AS inserted_rows,
         count(*) FILTER (origin = 'updated') AS updated_rows,
         count(*) FILTER (f.combined_text IS DISTINCT FROM a.combined_text) AS encoded_rows, count(*) AS total_rows,
         avg(f.ticker_sentiment_score) AS avg_ticker_sentiment_score, avg(norm) AS avg_embedding_norm
  FROM f LEFT JOIN a ON {_ARTICLE_JOIN_CONDITION} GROUP BY month
)
SELECT month, coalesce(kept, 0) AS stored_rows, coalesce(brought, 0) AS fetched_rows, after.* EXCLUDE (month)
FROM after LEFT JOIN (SELECT {_MONTH}, count(*) AS kept FROM a GROUP BY 1) USING (month)
LEFT JOIN (SELECT {_MONTH}, count(*) AS brought FROM ({FLAT_FEED}) GROUP BY 1) USING (month)
"""

DATE_COVERAGE = f"""
SELECT symbol, count(news_id) AS news_rows, count(DISTINCT time_published) AS news_dates,
       count(DISTINCT trade_date) FILTER (label_up IS NOT NULL) AS price_dates,
       count(DISTINCT time_published) FILTER (movement_label IS NOT NULL) AS joined_dates, joined_dates >= 20 AS enough
FROM (SELECT *, time_published AS trade_date FROM ({LABELLED_ARTICLES}))
FULL JOIN ({DIRECTION_LABELS}) USING (symbol, trade_date) GROUP BY symbol
"""
