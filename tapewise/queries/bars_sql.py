"""DuckDB SQL reference implementations of the bar queries."""

PRICES = "open_price, high_price, low_price, close_price, volume"

CLEAN_BARS = f"""
SELECT symbol, trade_date, {PRICES}, row_id FROM daily_bars
WHERE trade_date IS NOT NULL AND isfinite(open_price) AND isfinite(high_price) AND isfinite(low_price)
  AND isfinite(close_price) AND isfinite(volume)
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY row_id DESC) = 1
"""

QUOTE_TAPE = f"""
SELECT DISTINCT symbol, loaded_at, row_id, trade_date, {PRICES} FROM daily_bars
WHERE trade_date IS NOT NULL AND list_bool_and([coalesce(isfinite(x), false) FOR x IN [{PRICES}]])
"""


def parse_decimal(expr: str) -> str:
    """Build a SQL expression that parses ``expr`` as a finite decimal number, or returns null if it is invalid."""
    return (
        rf"CASE WHEN regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') "
        f"AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"
    )


_PARSED_FILES = rf"""
files AS (
  SELECT file_name, list_filter(string_split(replace(replace(csv_text, chr(65279), ''), chr(13), ''), chr(10)),
                                lambda x: trim(x, ' ') <> '') AS lines
  FROM price_files WHERE regexp_full_match(file_name, '.+_historical\.csv')
), headers AS (
  SELECT *, list_transform(string_split(lines[1], ','), lambda x: trim(x, ' ')) AS header FROM files
), places AS (
  SELECT file_name, lines, header[1] = 'Price' AS three_line,
         CASE WHEN header[1] = 'Price' THEN 1 ELSE list_position(header, 'Date') END AS d,
         coalesce(list_position(header, 'Close'), list_position(header, 'Adj Close')) AS c,
         list_position(header, 'High') AS h, list_position(header, 'Low') AS l,
         list_position(header, 'Open') AS o, list_position(header, 'Volume') AS v
  FROM headers
), numbered AS (
  SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
  FROM places WHERE d + c + h + l + o + v IS NOT NULL
), split_lines AS (
  SELECT *, list_transform(string_split(line, ','), lambda x: trim(x, ' ')) AS cells
  FROM numbered WHERE line_number > CASE WHEN three_line THEN 3 ELSE 1 END
), typed AS (
  SELECT file_name, line_number,
         CASE WHEN regexp_full_match(cells[d], '\d\d\d\d-\d\d-\d\d') AND cells[d] >= '0001'
              THEN TRY_CAST(cells[d] AS DATE) END AS trade_date,
         {parse_decimal("cells[o]")} AS open_price, {parse_decimal("cells[h]")} AS high_price, {parse_decimal("cells[l]")} AS low_price,
         {parse_decimal("cells[c]")} AS close_price, {parse_decimal("cells[v]")} AS volume
  FROM split_lines
), valid_lines AS (SELECT * FROM typed WHERE COLUMNS(*) IS NOT NULL)
"""

LANDED_BARS_BY_FILE = f"""
WITH {_PARSED_FILES}
SELECT file_name[:-16] AS symbol, trade_date, {PRICES}, file_name FROM valid_lines
QUALIFY row_number() OVER (PARTITION BY file_name, trade_date ORDER BY line_number DESC) = 1
"""

LANDED_BARS = f"SELECT * EXCLUDE (file_name) FROM ({LANDED_BARS_BY_FILE})"

FILE_AUDIT = f"""
WITH {_PARSED_FILES}, verdicts AS (
  SELECT file_name, len(lines) = 0 AS is_empty, three_line,
         concat_ws(',', CASE WHEN d IS NULL THEN 'Date' END, CASE WHEN c IS NULL THEN 'Close' END,
                   CASE WHEN h IS NULL THEN 'High' END, CASE WHEN l IS NULL THEN 'Low' END,
                   CASE WHEN o IS NULL THEN 'Open' END, CASE WHEN v IS NULL THEN 'Volume' END) AS lacking
  FROM places
)
SELECT file_name, CASE WHEN is_empty THEN 'empty' WHEN lacking = '' THEN 'ok' ELSE 'missing_columns' END AS status,
       CASE WHEN three_line THEN 'three_line' WHEN NOT is_empty THEN 'flat' END AS layout,
       CASE WHEN NOT is_empty THEN nullif(lacking, '') END AS missing_columns,
       coalesce(seen, 0) AS data_lines, coalesce(seen, 0) - coalesce(good, 0) AS invalid_lines,
       coalesce(good - kept, 0) AS superseded_lines, coalesce(kept, 0) AS kept_lines
FROM verdicts
LEFT JOIN (SELECT file_name, count(*) AS seen FROM typed GROUP BY 1) USING (file_name)
LEFT JOIN (SELECT file_name, count(*) AS good, count(DISTINCT trade_date) AS kept FROM valid_lines GROUP BY 1)
  USING (file_name)
"""

REFRESHED_BARS = f"""
WITH kept AS (SELECT * EXCLUDE (row_id) FROM ({CLEAN_BARS})), fresh AS ({LANDED_BARS})
SELECT *, 'stored' AS origin FROM kept ANTI JOIN fresh USING (symbol, trade_date)
UNION ALL SELECT *, 'inserted' FROM fresh ANTI JOIN kept USING (symbol, trade_date)
UNION ALL SELECT *, 'unchanged' FROM (FROM fresh INTERSECT FROM kept)
UNION ALL SELECT *, 'updated' FROM (FROM fresh EXCEPT FROM kept) SEMI JOIN kept USING (symbol, trade_date)
"""

FUND_SLICE = f"""
SELECT * EXCLUDE (row_id), (row_number() OVER (PARTITION BY symbol ORDER BY trade_date))::INT AS day_number,
       (row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) - 1)::INT AS days_left
FROM ({CLEAN_BARS})
WHERE symbol IN ('BENCH', 'TECHS', 'SMALL') AND trade_date >= DATE '2025-01-02' AND trade_date < DATE '2025-07-01'
"""
