"""DuckDB SQL equivalents of the :mod:`tickbell.queries.feeds` queries expressible in SQL."""

from tickbell.queries.fields_sql import integer, number, text
from tickbell.queries.history_sql import LOADED_BARS

COMPLETE_TICKS = "SELECT * FROM ticks WHERE COLUMNS(*) IS NOT NULL"

OPENING_TICKS = f"""
SELECT -1::BIGINT AS tick_time, symbol, (high_price + low_price) / 2 AS price, volume
FROM ({LOADED_BARS}) WHERE isfinite(high_price) AND isfinite(low_price) AND volume IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC, line_id DESC) = 1
"""

PUBLISHED_TICKS = f"""
SELECT tick_id, n // 1000 AS file_no, n % 1000 AS line_no, tick_time, symbol, price, volume
FROM (SELECT *, row_number() OVER (ORDER BY tick_time, tick_id) - 1 AS n FROM ({COMPLETE_TICKS}))
"""


def _numbered_rules_sql(first_id: str) -> str:
    return f"""
    SELECT rule_id, submission_id, rule_id || ',' || array_to_string(terms, ',') AS line
    FROM (
        SELECT {first_id} + row_number() OVER (ORDER BY submitted_at, submission_id, i) - 1
            AS rule_id, submission_id, f[6 * i + 1 : 6 * i + 6] AS terms
        FROM (
            SELECT *, string_split(line, ',') AS f, unnest(range(len(f) // 6)) AS i
            FROM submissions WHERE kind = 'rule'
        )
    )
    """


SUBMITTED_RULES = _numbered_rules_sql(
    "(SELECT coalesce(max(rule_id) + 1, 0) FROM alert_rules)"
)

SUBMITTED_RULES_FROM_ZERO = _numbered_rules_sql("0")

SUBMITTED_PORTFOLIOS = """
SELECT submission_id, f[1] AS portfolio, (len(f) - 1) // 2 AS n_positions,
    array_to_string([f[1]] || [f[i] || ':' || f[i + 1] FOR i IN range(2, len(f), 2)], ',') AS line
FROM (SELECT *, string_split(line, ',') AS f FROM submissions)
WHERE kind = 'portfolio' AND line != ''
"""

PARSED_TICKS = f"""
SELECT * FROM (
    SELECT line_id, batch_no, {integer("f[1]")} AS tick_time, {text("f[2]")} AS symbol,
        {number("f[3]")} AS price, {integer("f[4]")} AS volume
    FROM (SELECT *, string_split(line, ',') AS f FROM feed_lines WHERE feed = 'ticks')
) WHERE COLUMNS(*) IS NOT NULL
"""

PARSED_RULES = f"""
SELECT * FROM (
    SELECT line_id, batch_no, {integer("f[1]")} AS rule_id, {text("f[2]")} AS email,
        {text("f[3]")} AS symbol, {integer("f[4]")} AS delay_ms, {text("f[5]")} AS op,
        {text("f[6]")} AS field, {number("f[7]")} AS threshold
    FROM (SELECT *, string_split(line, ',') AS f FROM feed_lines WHERE feed = 'rules')
) WHERE COLUMNS(*) IS NOT NULL
"""

PARSED_PORTFOLIOS = f"""
SELECT * FROM (
    SELECT line_id, batch_no, {text("f[1]")} AS portfolio, [
        struct_pack(
            symbol := {text("split_part(item, ':', 1)")},
            shares := {integer("split_part(item, ':', 2)")}
        ) FOR item IN f[2:]
    ] AS positions
    FROM (
        SELECT *, string_split(rtrim(line, ','), ',') AS f FROM feed_lines WHERE feed = 'portfolios'
    )
) WHERE portfolio IS NOT NULL AND len([1 FOR p IN positions IF p.symbol || p.shares IS NULL]) = 0
"""

PARSED_HOLDINGS = f"""
SELECT line_id, generate_subscripts(positions, 1) - 1 AS position_no, batch_no, portfolio,
    unnest(positions, recursive := true)
FROM ({PARSED_PORTFOLIOS})
"""

REJECTED_LINES = f"""
SELECT line_id, feed, batch_no, line, CASE
    WHEN feed NOT IN ('ticks', 'rules', 'portfolios') THEN 'unknown_feed'
    WHEN coalesce(line, '') = '' THEN 'blank'
    WHEN rtrim(line, ',') = '' OR len(string_split(rtrim(line, ','), ','))
        < CASE feed WHEN 'ticks' THEN 4 WHEN 'rules' THEN 7 ELSE 1 END THEN 'too_few_fields'
    ELSE 'bad_value' END AS reason
FROM feed_lines
WHERE line_id NOT IN (SELECT line_id FROM ({PARSED_TICKS}))
    AND line_id NOT IN (SELECT line_id FROM ({PARSED_RULES}))
    AND line_id NOT IN (SELECT line_id FROM ({PARSED_PORTFOLIOS}))
"""

TICK_PREVIEW = f"""
SELECT batch_no, row_number() OVER (PARTITION BY batch_no ORDER BY tick_id) AS place, tick_id,
    tick_time, symbol, price, volume, count(*) OVER (PARTITION BY batch_no) > 10 AS has_more
FROM ({COMPLETE_TICKS}) QUALIFY place <= 10
"""


def _selected_ticks_sql(sort_order: str) -> str:
    return f"""
    SELECT symbol, batch_no, tick_id, tick_time, price, volume,
        count(*) OVER (PARTITION BY symbol, batch_no) AS n_ticks
    FROM ({COMPLETE_TICKS})
    QUALIFY row_number() OVER (
        PARTITION BY symbol, batch_no ORDER BY tick_time {sort_order}, tick_id {sort_order}) = 1
    """


EARLIEST_TICKS = _selected_ticks_sql("ASC")

LATEST_TICKS = _selected_ticks_sql("DESC")

CLOSING_TICKS = f"""
SELECT * FROM ({EARLIEST_TICKS}) QUALIFY batch_no = max(batch_no) OVER (PARTITION BY symbol)
"""

TICK_STATES = f"""
WITH picked AS ({EARLIEST_TICKS}), grid AS (
    SELECT symbol, unnest(range(min(batch_no), (SELECT max(batch_no) + 1 FROM ticks))) AS batch_no
    FROM picked GROUP BY symbol
)
SELECT g.symbol, g.batch_no, tick_time, price, volume, g.batch_no - p.batch_no AS age
FROM grid g ASOF JOIN picked p ON g.symbol = p.symbol AND g.batch_no >= p.batch_no
"""

TOP_MOVERS = f"""
SELECT batch_no,
    row_number() OVER (PARTITION BY batch_no ORDER BY abs(change_ratio) DESC, symbol) AS place,
    symbol, price, previous_price, change_ratio
FROM (
    SELECT *, lag(price) OVER (PARTITION BY symbol ORDER BY batch_no) AS previous_price,
        price / previous_price - 1 AS change_ratio
    FROM ({EARLIEST_TICKS}) WHERE isfinite(price) AND price > 0
) WHERE change_ratio != 0 QUALIFY place <= 10
"""

FEED_HEALTH = f"""
WITH lateness AS (
    SELECT batch_no, count(*) AS n_complete, count(late_ms) AS n_late, max(late_ms) AS max_late_ms
    FROM (
        SELECT *, if(tick_time BETWEEN 0 AND 2000 * batch_no - 1, 2000 * batch_no - tick_time, NULL)
            AS late_ms
        FROM ({COMPLETE_TICKS})
    ) GROUP BY batch_no
), rewinds AS (
    SELECT batch_no, count(*) AS n_symbols, count(*) FILTER (tick_time < earlier) AS n_rewinds
    FROM (
        SELECT *, lag(tick_time) OVER (PARTITION BY symbol ORDER BY batch_no) AS earlier
        FROM ({EARLIEST_TICKS})
    ) GROUP BY batch_no
)
SELECT batch_no, n_ticks, n_ticks - coalesce(n_complete, 0) AS n_incomplete,
    coalesce(n_symbols, 0) AS n_symbols, coalesce(n_late, 0) AS n_late, max_late_ms,
    coalesce(n_rewinds, 0) AS n_rewinds
FROM (SELECT batch_no, count(*) AS n_ticks FROM ticks GROUP BY batch_no)
LEFT JOIN lateness USING (batch_no) LEFT JOIN rewinds USING (batch_no)
"""
