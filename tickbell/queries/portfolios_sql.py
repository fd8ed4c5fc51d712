"""DuckDB SQL equivalents of the :mod:`tickbell.queries.portfolios` queries expressible in SQL.

These queries price every position in every batch instead of using the Spark job's running sums.
"""

from tickbell.queries.feeds_sql import CLOSING_TICKS, EARLIEST_TICKS
from tickbell.queries.signals_sql import ADJUSTED_CLOSES

POSITIONS = """
SELECT * FROM (
    SELECT entry_id, generate_subscripts(positions, 1) - 1 AS position_no, portfolio,
        unnest(positions, recursive := true), batch_no
    FROM portfolios
) WHERE COLUMNS(*) IS NOT NULL
"""

HOLDINGS = (
    f"SELECT portfolio, symbol, sum(shares) AS shares FROM ({POSITIONS}) GROUP BY ALL"
)

LEGACY_POSITIONS = f"""
SELECT * FROM ({POSITIONS}) h
WHERE batch_no >= (SELECT min(batch_no) FROM ({EARLIEST_TICKS}) t WHERE t.symbol = h.symbol)
QUALIFY batch_no = min(batch_no) OVER (PARTITION BY symbol)
"""

_LAST_BATCH = "greatest((SELECT max(batch_no) FROM ticks), (SELECT max(batch_no) FROM portfolios))"


def priced_positions_sql(
    positions: str = POSITIONS,
    selected_ticks: str = EARLIEST_TICKS,
    last_batch: str = _LAST_BATCH,
) -> str:
    """Return SQL for each position's price and exact market value in every batch since arrival."""
    return f"""
    SELECT g.*, price,
        shares * if(isfinite(price), price, 0)::VARCHAR::DECIMAL(38, 6) AS worth
    FROM (
        SELECT portfolio, symbol, shares, unnest(range(batch_no, {last_batch} + 1)) AS batch_no
        FROM ({positions})
    ) g ASOF LEFT JOIN ({selected_ticks}) p ON g.symbol = p.symbol AND g.batch_no >= p.batch_no
    """


def portfolio_values_sql(priced_positions: str) -> str:
    """Return SQL that aggregates :func:`priced_positions_sql` rows into portfolio values."""
    return f"""
    SELECT portfolio, batch_no, count(*) AS n_positions, count(price) AS n_priced,
        if(bool_and(isfinite(price)), sum(worth)::VARCHAR, 'NaN')::DOUBLE AS total_value
    FROM ({priced_positions}) GROUP BY ALL HAVING n_priced > 0
    """


PORTFOLIO_VALUES = portfolio_values_sql(priced_positions_sql())

LEGACY_VALUES = f"""
SELECT portfolio, batch_no, v.total_value, l.total_value AS legacy_value,
    coalesce(l.n_positions, 0) AS n_legacy
FROM ({PORTFOLIO_VALUES}) v
LEFT JOIN ({portfolio_values_sql(priced_positions_sql(LEGACY_POSITIONS))}) l USING (portfolio, batch_no)
"""

ADMITTED_HOLDINGS = f"""
WITH picked AS ({EARLIEST_TICKS})
SELECT h.*, price, p.batch_no AS price_batch, if(p.batch_no IS NULL,
    (SELECT min(batch_no) FROM picked f WHERE f.symbol = h.symbol), h.batch_no) AS valued_from
FROM ({POSITIONS}) h ASOF LEFT JOIN picked p ON h.symbol = p.symbol AND h.batch_no >= p.batch_no
"""

REPRICINGS = f"""
SELECT g.*, price
FROM (
    SELECT portfolio, symbol, batch_no AS since_batch,
        unnest(range(batch_no, {_LAST_BATCH} + 1)) AS batch_no, shares
    FROM (SELECT portfolio, symbol, batch_no, sum(shares)::BIGINT AS shares FROM ({POSITIONS})
        GROUP BY ALL)
) g ASOF JOIN ({EARLIEST_TICKS}) p ON g.symbol = p.symbol AND g.batch_no >= p.batch_no
QUALIFY price IS DISTINCT FROM
    lag(price) OVER (PARTITION BY portfolio, g.symbol, since_batch ORDER BY g.batch_no)
"""

DRAWDOWNS = f"""
WITH valued AS (
    SELECT *, max(total_value) OVER (PARTITION BY portfolio ORDER BY batch_no) AS peak
    FROM ({PORTFOLIO_VALUES}) WHERE NOT isnan(total_value)
), troughs AS (
    SELECT portfolio, peak - total_value AS max_fall, batch_no AS trough_batch, peak AS peak_value
    FROM valued
    QUALIFY row_number() OVER (PARTITION BY portfolio ORDER BY max_fall DESC, batch_no) = 1
)
SELECT t.*, min(batch_no) AS peak_batch
FROM troughs t JOIN valued v ON v.portfolio = t.portfolio AND total_value = peak_value GROUP BY ALL
"""

SYMBOL_EXPOSURE = f"""
SELECT symbol, count(*) AS n_portfolios, sum(greatest(shares, 0))::BIGINT AS long_shares,
    -sum(least(shares, 0))::BIGINT AS short_shares, price, sum(shares) * price AS net_value
FROM ({HOLDINGS}) LEFT JOIN ({CLOSING_TICKS}) USING (symbol) GROUP BY symbol, price
"""

MONTH_END_VALUES = f"""
WITH closes AS ({ADJUSTED_CLOSES}),
grid AS (
    SELECT * FROM ({POSITIONS}), (SELECT DISTINCT last_day(trade_date) AS month_end FROM closes)
)
SELECT portfolio, month_end, count(*) AS n_positions, count(adj_close) AS n_priced,
    sum(shares * adj_close) AS total_value
FROM grid g ASOF LEFT JOIN closes c ON g.symbol = c.symbol AND month_end >= trade_date
GROUP BY ALL HAVING n_priced > 0
"""

VALUE_AT_RISK = f"""
WITH closes AS ({ADJUSTED_CLOSES}), worths AS (
    SELECT portfolio, symbol, shares * price AS worth
    FROM ({POSITIONS})
    JOIN (SELECT symbol, arg_max(adj_close, trade_date) AS price FROM closes GROUP BY 1)
        USING (symbol)
), losses AS (
    SELECT portfolio, -sum(worth * (growth - 1)) AS loss
    FROM worths JOIN closes USING (symbol) WHERE growth IS NOT NULL GROUP BY portfolio, trade_date
), tails AS (
    SELECT portfolio, list(loss ORDER BY loss DESC)[: (count(*) + 19) // 20] AS worst
    FROM losses GROUP BY portfolio
)
SELECT portfolio, total_value, worst[-1] AS loss_95, list_avg(worst) AS tail_loss
FROM (SELECT portfolio, sum(worth) AS total_value FROM worths GROUP BY 1) LEFT
JOIN tails USING (portfolio)
"""
