"""DuckDB reference queries for :mod:`tickbell.queries.alerts`, where expressible in SQL.

These queries simply join each rule to all of its observations and evaluate them in order.
"""

from tickbell.queries.feeds_sql import (
    CLOSING_TICKS,
    COMPLETE_TICKS,
    EARLIEST_TICKS,
    LATEST_TICKS,
)
from tickbell.queries.fields_sql import shortest_decimal
from tickbell.queries.history_sql import DEDUPLICATED_BARS
from tickbell.queries.portfolios_sql import (
    HOLDINGS,
    LEGACY_POSITIONS,
    PORTFOLIO_VALUES,
    POSITIONS,
    priced_positions_sql,
    portfolio_values_sql,
)

RULE_REGISTRY = """
SELECT symbol, rule_id, entry_id, batch_no, email, delay_ms, op, field, threshold,
    count(*) OVER (PARTITION BY symbol, rule_id) AS n_entries
FROM (SELECT * FROM alert_rules WHERE COLUMNS(*) IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY symbol, rule_id ORDER BY batch_no, entry_id) = 1
"""

_LAST_BATCH = """greatest(
    (SELECT max(batch_no) FROM ticks),
    (SELECT max(batch_no) FROM alert_rules),
    (SELECT max(batch_no) FROM portfolios))"""


def _is_nan(column: str) -> str:
    # DuckDB can constant-fold isnan() to false based on Parquet statistics, which exclude NaN.
    return f"contains({column}::VARCHAR, 'nan')"


def _condition_sql(column: str) -> str:
    return f"""coalesce(NOT {_is_nan(column)} AND NOT {_is_nan("threshold")}
        AND (op = '>' AND {column} > threshold OR op = '<' AND {column} < threshold), false)"""


def _observations_sql(
    selected_ticks: str = EARLIEST_TICKS, positions: str = POSITIONS
) -> str:
    return f"""
    SELECT * FROM (
        SELECT portfolio AS symbol, batch_no, total_value AS price, 1 AS volume,
            true AS is_portfolio
        FROM ({portfolio_values_sql(priced_positions_sql(positions, selected_ticks, _LAST_BATCH))})
        UNION ALL SELECT symbol, batch_no, price, volume, false FROM ({selected_ticks})
    ) QUALIFY row_number() OVER (PARTITION BY symbol, batch_no ORDER BY is_portfolio DESC) = 1
    """


def _evaluations_sql(
    observations: str, order: str = "batch_no", seen: str = "o.batch_no >= r.batch_no"
) -> str:
    return f"""
    SELECT *,
        holds AND NOT lag(holds, 1, false) OVER (PARTITION BY symbol, rule_id ORDER BY {order})
        AS fires
    FROM (
        SELECT o.*, rule_id, email, delay_ms, op, field, threshold,
            CASE field WHEN 'P' THEN price WHEN 'V' THEN volume::DOUBLE END AS observed,
            {_condition_sql("observed")} AS holds
        FROM ({RULE_REGISTRY}) r JOIN ({observations}) o ON o.symbol = r.symbol AND {seen}
    )
    """


def _alerts_sql(evaluations: str) -> str:
    return f"""
    SELECT symbol, rule_id, batch_no, email, op, field, threshold, observed FROM ({evaluations})
    WHERE fires
    """


SECURITY_EVALUATIONS = _evaluations_sql(EARLIEST_TICKS)
_SESSION_EVALUATIONS = _evaluations_sql(_observations_sql())
_TICK_EVALUATIONS = _evaluations_sql(
    COMPLETE_TICKS, order="batch_no, tick_time, tick_id"
)

INSTRUMENT_TICKS = _observations_sql()

SECURITY_ALERTS = _alerts_sql(SECURITY_EVALUATIONS)

SESSION_ALERTS = _alerts_sql(_SESSION_EVALUATIONS)

LATEST_TICK_ALERTS = _alerts_sql(_evaluations_sql(_observations_sql(LATEST_TICKS)))

LEGACY_ALERT_OUTCOMES = f"""
SELECT symbol, rule_id, batch_no, f.observed, l.observed AS legacy_observed,
    CASE WHEN l.email IS NULL THEN 'lost' WHEN f.email IS NULL THEN 'invented' ELSE 'kept' END
        AS outcome
FROM ({SESSION_ALERTS}) f
FULL JOIN ({_alerts_sql(_evaluations_sql(_observations_sql(positions=LEGACY_POSITIONS)))}) l
USING (symbol, rule_id, batch_no)
"""

FIRED_ALERT_LINES = f"""
SELECT symbol, rule_id, batch_no, '(' || concat_ws(',', rule_id, email, symbol, true, delay_ms,
    strftime(TIMESTAMP '2015-02-17 14:30:00' + to_seconds(2 * batch_no), '%Y-%m-%dT%H:%M:%S.%gZ'),
    op, field, {shortest_decimal("threshold")}) || ')' AS line
FROM ({_SESSION_EVALUATIONS}) WHERE fires
"""

COOLDOWN_ALERTS = f"""
WITH RECURSIVE tests AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol, rule_id ORDER BY batch_no) AS n
    FROM ({_SESSION_EVALUATIONS})
), walk AS (
    SELECT symbol, rule_id, 0::BIGINT AS n, false AS active, NULL::BIGINT AS fired_in
    FROM tests WHERE n = 1
    UNION ALL
    SELECT t.symbol, t.rule_id, t.n,
        holds OR (w.active AND 2000 * (batch_no - w.fired_in) <= delay_ms),
        if(holds AND NOT w.active, batch_no, w.fired_in)
    FROM walk w JOIN tests t ON t.symbol = w.symbol AND t.rule_id = w.rule_id AND t.n = w.n + 1
)
SELECT symbol, rule_id, batch_no, email, delay_ms, observed
FROM walk JOIN tests USING (symbol, rule_id, n) WHERE fired_in = batch_no
"""

RULE_STATES = f"""
SELECT symbol, rule_id, count(holds) AS n_observations, count(*) FILTER (fires) AS n_firings,
    coalesce(arg_max(holds, t.batch_no), false) AS active,
    max(t.batch_no) FILTER (fires) AS last_fired_batch,
    coalesce(bool_or(fires AND t.batch_no = {_LAST_BATCH}), false) AS just_fired
FROM ({RULE_REGISTRY}) LEFT JOIN ({_SESSION_EVALUATIONS}) t USING (symbol, rule_id)
GROUP BY symbol, rule_id
"""

ALERT_EPISODES = f"""
SELECT symbol, rule_id, min(batch_no) AS start_batch, min(batch_no) FILTER (NOT holds) AS end_batch,
    count(*) FILTER (holds) AS n_observations,
    if(op = '>', max(observed) FILTER (holds), min(observed) FILTER (holds)) AS extreme
FROM (
    SELECT *, sum(fires::INT) OVER (PARTITION BY symbol, rule_id ORDER BY batch_no) AS episode
    FROM ({_SESSION_EVALUATIONS})
) WHERE episode > 0 GROUP BY symbol, rule_id, op, episode
"""

RECIPIENT_DIGESTS = f"""
WITH fired AS (
    SELECT lower(trim(email, ' ')) AS recipient, floor(batch_no / 15)::BIGINT AS period_no,
        symbol, rule_id
    FROM ({SESSION_ALERTS})
)
SELECT recipient, period_no, count(*) AS n_firings, count(DISTINCT (symbol, rule_id)) AS n_rules,
    count(DISTINCT symbol) AS n_symbols, first(symbol ORDER BY n DESC, symbol) AS top_symbol
FROM (SELECT *, count(*) OVER (PARTITION BY recipient, period_no, symbol) AS n FROM fired)
GROUP BY recipient, period_no
"""

DEAD_RULES = f"""
SELECT * FROM (
    SELECT entry_id, rule_id, symbol, CASE
        WHEN entry_id NOT IN (SELECT entry_id FROM alert_rules WHERE COLUMNS(*) IS NOT NULL)
            THEN 'incomplete'
        WHEN entry_id NOT IN (SELECT entry_id FROM ({RULE_REGISTRY})) THEN 'superseded'
        WHEN op NOT IN ('<', '>') OR field NOT IN ('P', 'V') OR {_is_nan("threshold")}
            THEN 'bad_test'
        WHEN NOT EXISTS (SELECT 1 FROM ticks t WHERE t.symbol = r.symbol)
            AND NOT EXISTS (SELECT 1 FROM portfolios p WHERE p.portfolio = r.symbol)
            THEN 'unknown_symbol'
        WHEN last_seen IS NULL OR last_seen < batch_no THEN 'never_observed' END AS reason
    FROM alert_rules r LEFT JOIN (
        SELECT symbol, max(batch_no) AS last_seen FROM ({_observations_sql()}) GROUP BY symbol
    ) USING (symbol)
) WHERE reason IS NOT NULL
"""

LARGEST_MOVES = f"""
WITH moves AS (
    SELECT portfolio, symbol, batch_no,
        sum(worth) - lag(sum(worth), 1, 0) OVER (PARTITION BY portfolio, symbol ORDER BY batch_no)
            AS move
    FROM ({priced_positions_sql(last_batch=_LAST_BATCH)}) WHERE price IS NOT NULL
    GROUP BY portfolio, symbol, batch_no
)
SELECT portfolio, rule_id, m.batch_no,
    first(m.symbol ORDER BY abs(move) DESC, m.symbol) AS driver_symbol,
    first(move ORDER BY abs(move) DESC, m.symbol)::DOUBLE AS driver_move,
    sum(move)::DOUBLE AS total_move
FROM ({_SESSION_EVALUATIONS}) t JOIN moves m ON m.portfolio = t.symbol AND m.batch_no = t.batch_no
WHERE fires AND is_portfolio AND field = 'P' GROUP BY ALL
"""

SHOCK_ALERTS = f"""
WITH prices AS (SELECT symbol, price FROM ({CLOSING_TICKS}) WHERE isfinite(price)),
closing AS (
    SELECT portfolio, arg_max(total_value, batch_no) AS total FROM ({PORTFOLIO_VALUES}) GROUP BY 1
), shocks(shocked_symbol, symbol, old_level, new_level) AS (
    SELECT symbol, symbol, price, price - price / 10
    FROM prices WHERE symbol NOT IN (SELECT portfolio FROM closing)
    UNION ALL
    SELECT symbol, portfolio, total, total - shares::DOUBLE * price / 10
    FROM ({HOLDINGS}) JOIN prices USING (symbol) JOIN closing USING (portfolio)
    WHERE isfinite(total)
)
SELECT shocked_symbol, symbol, rule_id, old_level, new_level
FROM shocks JOIN ({RULE_REGISTRY}) USING (symbol)
WHERE field = 'P' AND {_condition_sql("new_level")} AND NOT {_condition_sql("old_level")}
"""

MISSED_CROSSINGS = f"""
WITH by_batch AS (SELECT symbol, rule_id, count(*) AS n FROM ({SECURITY_ALERTS}) GROUP BY ALL),
by_tick AS (SELECT symbol, rule_id, count(*) AS n FROM ({_TICK_EVALUATIONS}) WHERE fires GROUP BY ALL)
SELECT symbol, rule_id, coalesce(b.n, 0) AS n_batch_firings, coalesce(t.n, 0) AS n_tick_firings,
    n_tick_firings - n_batch_firings AS n_missed
FROM ({RULE_REGISTRY})
LEFT JOIN by_batch b USING (symbol, rule_id) LEFT JOIN by_tick t USING (symbol, rule_id)
"""

DETECTION_LAG = f"""
WITH touches AS (
    SELECT symbol, rule_id, tick_id, batch_no AS touch_batch FROM ({_TICK_EVALUATIONS}) WHERE holds
    QUALIFY row_number()
        OVER (PARTITION BY symbol, rule_id ORDER BY batch_no, tick_time, tick_id) = 1
), fired AS (
    SELECT symbol, rule_id, min(batch_no) AS fired_batch FROM ({SECURITY_ALERTS}) GROUP BY ALL
)
SELECT *, 2000 * (fired_batch - touch_batch) AS lag_ms
FROM touches LEFT JOIN fired USING (symbol, rule_id)
"""

PRICE_OUTLIERS = f"""
WITH medians AS (
    SELECT symbol, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM ({COMPLETE_TICKS}) WHERE isfinite(price) AND price > 0 GROUP BY symbol
), fired AS (
    SELECT tick_id, count(*) AS n FROM ({SECURITY_EVALUATIONS}) WHERE fires AND field = 'P' GROUP BY 1
)
SELECT tick_id, symbol, batch_no, price, median_price, coalesce(n, 0) AS n_firings
FROM ({COMPLETE_TICKS}) LEFT JOIN medians USING (symbol) LEFT JOIN fired USING (tick_id)
WHERE NOT isfinite(price) OR price <= 0 OR price > 2 * median_price OR price < median_price / 2
"""

_DAYS = f"""
SELECT symbol, trade_date, (high_price + low_price) / 2 AS price, volume FROM ({DEDUPLICATED_BARS})
WHERE price IS NOT NULL AND volume IS NOT NULL
"""

DAILY_BACKTEST = f"""
SELECT symbol, rule_id, count(holds) AS n_days, count(*) FILTER (holds) AS n_true,
    count(*) FILTER (fires) AS n_firings, min(trade_date) FILTER (fires) AS first_fired,
    max(trade_date) FILTER (fires) AS last_fired
FROM ({RULE_REGISTRY})
LEFT JOIN ({_evaluations_sql(_DAYS, order="trade_date", seen="true")}) USING (symbol, rule_id)
GROUP BY symbol, rule_id
"""
