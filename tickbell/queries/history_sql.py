"""DuckDB SQL equivalents of the :mod:`tickbell.queries.history` queries expressible in SQL."""

from tickbell.queries.fields_sql import date, integer, number, text

_LISTED = """
SELECT line_id, f[1] AS symbol, f[2] AS company
FROM (SELECT line_id, string_split(rtrim(line, '|'), '|') AS f FROM listing_lines)
WHERE len(f) >= 2
"""

SYMBOL_MASTER = f"SELECT symbol, company FROM ({_LISTED})"

SYMBOL_COVERAGE = f"""
WITH listed AS ({_LISTED}),
seen AS (
    SELECT symbol FROM listed UNION SELECT symbol FROM daily_bars UNION SELECT symbol FROM ticks
)
SELECT symbol,
    (SELECT count(*) FROM listed l WHERE l.symbol = s.symbol) AS n_listings,
    (SELECT arg_min(company, line_id) FROM listed l WHERE l.symbol = s.symbol) AS company,
    (SELECT count(DISTINCT trade_date) FROM daily_bars b WHERE b.symbol = s.symbol) AS n_bar_days,
    (SELECT max(trade_date) FROM daily_bars b WHERE b.symbol = s.symbol) AS last_trade_date,
    (SELECT count(*) FROM ticks t WHERE t.symbol = s.symbol) AS n_ticks
FROM seen s WHERE symbol IS NOT NULL
"""

REQUEST_PLAN = rf"""
WITH plain AS (
    SELECT *, (row_number() OVER (ORDER BY line_id) - 1) // 8 AS chunk_no
    FROM ({_LISTED}) WHERE regexp_full_match(symbol, '\pL+')
), chunks AS (
    SELECT chunk_no, string_agg(symbol, ',' ORDER BY line_id) AS symbols,
        string_agg('symbol = "' || symbol || '"', ' or ' ORDER BY line_id) AS any_symbol
    FROM plain GROUP BY chunk_no
), windows(start_date, end_date) AS (
    SELECT make_date(y, 1, 1), make_date(y, 6, 30) FROM range(2005, 2017) t(y) WHERE y != 2015
    UNION ALL
    SELECT make_date(y, 6, 30), make_date(y, 12, 31) FROM range(2005, 2015) t(y)
)
SELECT chunk_no, start_date, end_date, symbols, '(' || url_encode(any_symbol) || ')'
    || url_encode(' and startDate="' || start_date || '" and endDate="' || end_date || '"')
        AS request
FROM chunks, windows
"""

LOADED_BARS = f"""
SELECT * FROM (
    SELECT line_id, {text("f[1]")} AS symbol, {date("f[2]")} AS trade_date,
        {number("f[3]")} AS open_price, {number("f[4]")} AS high_price,
        {number("f[5]")} AS low_price, {number("f[6]")} AS close_price,
        {integer("f[7]")} AS volume, {number("f[8]")} AS adj_close
    FROM (SELECT line_id, string_split(line, ',') AS f FROM bar_lines)
) WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
"""

DEDUPLICATED_BARS = """
SELECT * EXCLUDE (start_date, end_date) FROM daily_bars
WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY bar_id DESC) = 1
"""

LATEST_BARS = f"""
SELECT symbol, * EXCLUDE (symbol) FROM ({DEDUPLICATED_BARS})
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
"""

BAR_QUALITY = """
WITH bars AS (
    SELECT DISTINCT *, [open_price, high_price, low_price, close_price, adj_close] AS prices
    FROM daily_bars
), checked AS (
    SELECT *,
        trade_date IS NULL OR volume IS NULL
            OR len([p FOR p IN prices IF isfinite(p)]) < 5 AS incomplete,
        count(DISTINCT (prices, volume)) OVER (PARTITION BY symbol, trade_date) > 1 AS conflict
    FROM bars
)
SELECT symbol, count(*) AS n_bars, count(DISTINCT trade_date) AS n_days,
    count(DISTINCT trade_date) FILTER (conflict) AS n_conflict_days,
    count(*) FILTER (incomplete) AS n_incomplete,
    count(*) FILTER (NOT incomplete AND (list_min(prices) <= 0 OR volume < 0
        OR open_price NOT BETWEEN low_price AND high_price
        OR close_price NOT BETWEEN low_price AND high_price)) AS n_impossible
FROM checked GROUP BY symbol
"""

HISTORY_GAPS = f"""
WITH bars AS ({DEDUPLICATED_BARS}),
days AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS n FROM bars GROUP BY 1),
spans AS (SELECT symbol, min(trade_date) AS since, max(trade_date) AS till FROM bars GROUP BY 1),
missing AS (
    SELECT symbol, trade_date, n - row_number() OVER (PARTITION BY symbol ORDER BY n) AS run
    FROM (SELECT * FROM spans JOIN days ON trade_date BETWEEN since AND till)
    ANTI JOIN bars USING (symbol, trade_date)
)
SELECT symbol, min(trade_date) AS first_missing, max(trade_date) AS last_missing, count(*) AS n_days
FROM missing GROUP BY symbol, run
"""
