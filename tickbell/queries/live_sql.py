"""DuckDB SQL for the final results of :mod:`tickbell.queries.live`, where expressible in SQL."""

from tickbell.queries import feeds_sql
from tickbell.queries.alerts_sql import FIRED_ALERT_LINES, RULE_REGISTRY, SESSION_ALERTS
from tickbell.queries.feeds_sql import CLOSING_TICKS, COMPLETE_TICKS, EARLIEST_TICKS
from tickbell.queries.fields_sql import shortest_decimal
from tickbell.queries.history_sql import DEDUPLICATED_BARS
from tickbell.queries.portfolios_sql import PORTFOLIO_VALUES, POSITIONS

FEED_ALERTS = f"""
WITH ticks AS MATERIALIZED (SELECT * RENAME (line_id AS tick_id) FROM ({feeds_sql.PARSED_TICKS})),
alert_rules AS MATERIALIZED (SELECT * RENAME (line_id AS entry_id) FROM ({feeds_sql.PARSED_RULES})),
portfolios AS MATERIALIZED (
    SELECT * RENAME (line_id AS entry_id) FROM ({feeds_sql.PARSED_PORTFOLIOS})
)
SELECT * FROM ({SESSION_ALERTS})
"""

PUBLISHED_FILE_ALERTS = f"""
WITH published AS MATERIALIZED ({feeds_sql.PUBLISHED_TICKS}),
registered AS MATERIALIZED ({RULE_REGISTRY}),
entered AS MATERIALIZED (FROM portfolios),
ticks AS (SELECT * EXCLUDE (line_no) RENAME (file_no AS batch_no) FROM published),
alert_rules AS (SELECT * EXCLUDE (n_entries) REPLACE (0::BIGINT AS batch_no) FROM registered),
portfolios AS (SELECT * REPLACE (0::BIGINT AS batch_no) FROM entered)
SELECT * RENAME (batch_no AS file_no) FROM ({SESSION_ALERTS})
"""

RESTARTED_ALERTS = f"""
SELECT *, if(batch_no <= (SELECT floor(max(batch_no) / 2) FROM ticks), 1, 2)::BIGINT AS run_no
FROM ({SESSION_ALERTS})
"""

_EMAIL_COLUMNS = f"""
email AS recipient, 'Alert triggered!' AS subject,
symbol || op || {shortest_decimal("threshold")} AS body
"""

FEED_EMAILS = f"SELECT symbol, rule_id, batch_no, {_EMAIL_COLUMNS} FROM ({FEED_ALERTS})"

OPENING_EMAILS = f"""
WITH feed_lines AS MATERIALIZED (
    SELECT row_number() OVER () AS line_id, 0::BIGINT AS batch_no, * FROM (
        SELECT 'rules' AS feed, line FROM ({feeds_sql.SUBMITTED_RULES_FROM_ZERO})
        UNION ALL SELECT 'portfolios', line FROM ({feeds_sql.SUBMITTED_PORTFOLIOS})
        UNION ALL SELECT 'ticks', concat_ws(',', tick_time, symbol, price, volume)
        FROM ({feeds_sql.OPENING_TICKS})
    )
)
SELECT rule_id, {_EMAIL_COLUMNS}, observed FROM ({FEED_ALERTS})
"""

LINE_EMAILS = """
SELECT DISTINCT line_id, f[2] AS recipient, 'Alert triggered!' AS subject,
    f[3] || f[7] || f[9] AS body
FROM (SELECT line_id, string_split(rtrim(ltrim(line, '('), ')'), ',') AS f FROM firing_lines)
WHERE len(f) >= 9 AND f[2] != ''
"""

FILE_EMAILS = f"""
SELECT run_no, f[2] AS recipient, 'Alert triggered!' AS subject, f[3] || f[7] || f[9] AS body
FROM (
    SELECT run_no, string_split(rtrim(ltrim(part, '('), ')'), ',') AS f
    FROM (
        SELECT 1::BIGINT AS run_no, line FROM firing_lines
        UNION ALL SELECT 2, line FROM ({FIRED_ALERT_LINES})
    ), unnest(regexp_split_to_array(line, '[\\r\\n]')) AS parts(part)
)
WHERE len(f) >= 9 AND f[2] != ''
"""

PORTFOLIO_TICKS = f"""
SELECT portfolio AS symbol, batch_no, 0::BIGINT AS tick_time, total_value AS price,
    1::BIGINT AS volume
FROM ({PORTFOLIO_VALUES})
QUALIFY total_value IS DISTINCT FROM
    lag(total_value) OVER (PARTITION BY portfolio ORDER BY batch_no)
"""

PRICED_HOLDINGS = f"""
SELECT h.*, price, batch_no AS price_batch, shares * price AS market_value
FROM (
    SELECT portfolio, symbol, sum(shares)::BIGINT AS shares, min(batch_no) AS since_batch
    FROM ({POSITIONS}) GROUP BY ALL
) h LEFT JOIN ({CLOSING_TICKS}) t ON t.symbol = h.symbol
"""

QUOTE_BOARD = f"""
SELECT * REPLACE ((sum(n_ticks) OVER (PARTITION BY symbol))::BIGINT AS n_ticks)
FROM ({EARLIEST_TICKS}) QUALIFY batch_no = max(batch_no) OVER (PARTITION BY symbol)
"""

CLEAN_TICKS = f"""
SELECT * FROM ({COMPLETE_TICKS}) WHERE tick_time >= 2000 * batch_no - 30000
QUALIFY row_number()
    OVER (PARTITION BY tick_time, symbol, price, volume ORDER BY batch_no, tick_id) = 1
"""

INTRADAY_BARS = f"""
SELECT symbol, tick_time // 10000 * 10000 AS bar_start,
    first(price ORDER BY tick_time, tick_id) AS open_price, max(price) AS high_price,
    min(price) AS low_price, last(price ORDER BY tick_time, tick_id) AS close_price,
    sum(volume)::BIGINT AS volume, sum(price * volume) / sum(volume) AS mean_price,
        count(*) AS n_ticks
FROM ({COMPLETE_TICKS}) WHERE tick_time >= 0 AND isfinite(price) AND price > 0 AND volume > 0
GROUP BY symbol, bar_start
"""

SILENCE_WARNINGS = f"""
WITH picked AS ({EARLIEST_TICKS})
SELECT symbol, batch_no AS last_batch, batch_no + 5 AS warned_batch, price AS stale_price
FROM picked p
WHERE batch_no + 5 <= (SELECT max(batch_no) FROM ticks) AND NOT EXISTS (
    SELECT 1 FROM picked n WHERE n.symbol = p.symbol AND n.batch_no - p.batch_no BETWEEN 1 AND 5)
"""

VOLUME_SURGES = f"""
WITH usual AS (
    SELECT symbol, list(volume ORDER BY trade_date DESC)[:20] AS recent
    FROM ({DEDUPLICATED_BARS}) WHERE volume > 0 GROUP BY symbol
), totals AS (
    SELECT symbol, batch_no, sum(sum(volume)) OVER (PARTITION BY symbol ORDER BY batch_no) AS total
    FROM ({COMPLETE_TICKS}) WHERE tick_time >= 0 AND volume > 0 GROUP BY symbol, batch_no
)
SELECT symbol, min(batch_no) AS batch_no, min(total)::BIGINT AS session_volume,
    list_avg(recent) AS usual_volume
FROM totals JOIN usual USING (symbol) WHERE total * 10 * len(recent) > list_sum(recent)
GROUP BY symbol, recent
"""
