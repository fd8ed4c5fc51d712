"""DuckDB SQL equivalents of the :mod:`tickbell.queries.signals` queries expressible in SQL."""

from tickbell.queries.history_sql import DEDUPLICATED_BARS

ADJUSTED_CLOSES = f"""
SELECT symbol, trade_date, adj_close, row_number() OVER w AS n,
    adj_close / lag(adj_close) OVER w AS growth
FROM ({DEDUPLICATED_BARS}) WHERE isfinite(adj_close) AND adj_close > 0
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
"""

SPLIT_EVENTS = f"""
SELECT symbol, trade_date, lag(trade_date) OVER w AS previous_date,
    lag(close_price / adj_close) OVER w / (close_price / adj_close) AS ratio
FROM ({DEDUPLICATED_BARS})
WHERE isfinite(close_price) AND close_price > 0 AND isfinite(adj_close) AND adj_close > 0
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY ratio > 1.25 OR ratio < 0.8
"""

MOVING_AVERAGE_CROSSINGS = f"""
WITH closes AS (SELECT *, adj_close::VARCHAR::DECIMAL(30, 6) AS exact FROM ({ADJUSTED_CLOSES})),
sides AS (
    SELECT c.symbol, c.trade_date, c.adj_close, avg(p.adj_close) AS average,
        sum(c.exact - p.exact) > 0 AS above
    FROM closes c JOIN closes p ON p.symbol = c.symbol AND p.n BETWEEN c.n - 20 AND c.n - 1
    WHERE c.n > 20 GROUP BY ALL
)
SELECT symbol, trade_date, adj_close, average, if(above, 'up', 'down') AS direction FROM sides
QUALIFY above != lag(above, 1, false) OVER (PARTITION BY symbol ORDER BY trade_date)
"""

SMOOTHED_VOLATILITY = f"""
WITH RECURSIVE closes AS MATERIALIZED (SELECT *, ln(growth) AS r FROM ({ADJUSTED_CLOSES})),
smoothed AS (
    SELECT symbol, trade_date, n, r, r * r AS variance, NULL::DOUBLE AS earlier FROM closes
    WHERE n = 2
    UNION ALL
    SELECT c.symbol, c.trade_date, c.n, c.r, 0.94 * s.variance + 0.06 * c.r * c.r, s.variance
    FROM smoothed s JOIN closes c ON c.symbol = s.symbol AND c.n = s.n + 1
)
SELECT symbol, trade_date, r AS log_return, sqrt(variance) AS volatility,
    r / nullif(sqrt(earlier), 0) AS surprise
FROM smoothed
"""

MARKET_BETA = f"""
WITH returns AS (
    SELECT symbol, ln(growth) AS y, avg(ln(growth)) OVER (PARTITION BY trade_date) AS x
    FROM ({ADJUSTED_CLOSES}) WHERE growth IS NOT NULL
)
SELECT symbol, count(*) AS n_returns, covar_pop(y, x) / var_pop(x) AS beta,
    avg(y) - beta * avg(x) AS alpha, if(min(y) < max(y), corr(y, x) ** 2, NULL) AS r_squared
FROM returns GROUP BY symbol HAVING count(*) >= 20 AND min(x) < max(x)
"""
