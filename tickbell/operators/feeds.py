"""Parse the three input feeds (ticks, rules, portfolios) into typed records.

All feeds share one *event* schema: ``line_id``, ``batch_no`` and one of the structs ``tick``,
``rule`` or ``portfolio``. Events parsed from text also have ``feed``, ``line`` and ``reason``, which
is null unless the line was rejected. Events from a watched directory include their source ``file``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    inline,
    lit,
    split,
    struct,
    transform,
    when,
)

from tickbell.functions.fields import (
    RULE_LAYOUT,
    TICK_LAYOUT,
    integer,
    parse_fields,
    text,
)

FEEDS = ("ticks", "rules", "portfolios")
POSITION_LAYOUT = {"symbol": text, "shares": integer}

_RECORD_TYPES = {
    "tick": "STRUCT<tick_time: BIGINT, symbol: STRING, price: DOUBLE, volume: BIGINT>",
    "rule": (
        "STRUCT<rule_id: BIGINT, email: STRING, symbol: STRING, delay_ms: BIGINT, op: STRING, "
        "field: STRING, threshold: DOUBLE>"
    ),
    "portfolio": (
        "STRUCT<portfolio: STRING, positions: ARRAY<STRUCT<symbol: STRING, shares: BIGINT>>>"
    ),
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse rows of ``line_id``, ``feed``, ``batch_no`` and ``line`` into events in one pass."""
    records = struct(
        _when_feed("ticks", struct(*parse_fields("fields", TICK_LAYOUT))).alias("tick"),
        _when_feed("rules", struct(*parse_fields("fields", RULE_LAYOUT))).alias("rule"),
        _when_feed("portfolios", _portfolio_record()).alias("portfolio"),
    )
    # Emit the records through a generator so they are parsed once. As plain columns, the parsing
    # expressions would be duplicated in every filter that references them.
    return (
        lines.withColumn("fields", expr("split(trim(TRAILING ',' FROM line), ',')"))
        .select("*", inline(array(records)))
        .withColumn("reason", _rejection_reason())
        .drop("fields")
    )


def union_as_events(
    ticks: DataFrame | None,
    rules: DataFrame | None = None,
    portfolios: DataFrame | None = None,
) -> DataFrame:
    """Union typed tables or streams into a single events DataFrame."""
    inputs = [
        (ticks, "tick_id", "tick", TICK_LAYOUT),
        (rules, "entry_id", "rule", RULE_LAYOUT),
        (portfolios, "entry_id", "portfolio", ("portfolio", "positions")),
    ]
    null_records = {
        name: lit(None).cast(data_type) for name, data_type in _RECORD_TYPES.items()
    }
    event_dfs = (
        df.withColumns({**null_records, name: struct(*columns)}).select(
            col(id_column).alias("line_id"), "batch_no", *null_records
        )
        for df, id_column, name, columns in inputs
        if df is not None
    )
    null_text_columns = dict.fromkeys(
        ["feed", "file", "line", "reason"], lit(None).cast("string")
    )
    return reduce(DataFrame.unionByName, event_dfs).withColumns(null_text_columns)


def accepted_ticks(events: DataFrame) -> DataFrame:
    """Return the accepted tick records in the ``ticks`` table schema."""
    return _extract_records(events, "tick", "tick_id")


def accepted_rules(events: DataFrame) -> DataFrame:
    """Return the accepted rule records in the ``alert_rules`` table schema."""
    return _extract_records(events, "rule", "entry_id")


def accepted_portfolios(events: DataFrame) -> DataFrame:
    """Return the accepted portfolio records in the ``portfolios`` table schema."""
    return _extract_records(events, "portfolio", "entry_id")


def rejected_lines(events: DataFrame) -> DataFrame:
    """Return the rejected lines with their rejection reasons."""
    rejected = events.filter("reason IS NOT NULL")
    return rejected.select("line_id", "feed", "batch_no", "line", "reason")


def _extract_records(
    events: DataFrame, record_column: str, id_column: str
) -> DataFrame:
    accepted = events.filter(f"{record_column} IS NOT NULL AND reason IS NULL")
    return accepted.selectExpr(
        f"line_id AS {id_column}", "batch_no", f"{record_column}.*"
    )


def _when_feed(feed: str, record: Column) -> Column:
    return when(col("feed") == feed, record)


def _portfolio_record() -> Column:
    positions = transform(
        expr("slice(fields, 2, size(fields))"),
        lambda raw_position: struct(
            *parse_fields(split(raw_position, ":"), POSITION_LAYOUT)
        ),
    )
    return struct(
        text(get("fields", 0)).alias("portfolio"), positions.alias("positions")
    )


def _rejection_reason() -> Column:
    def all_not_null(record_column: str, field_names) -> str:
        return " AND ".join(
            f"{record_column}.{name} IS NOT NULL" for name in field_names
        )

    return expr(f"""CASE
            WHEN {all_not_null("tick", TICK_LAYOUT)} OR {all_not_null("rule", RULE_LAYOUT)} THEN NULL
            WHEN portfolio.portfolio IS NOT NULL
                AND forall(portfolio.positions, p -> {all_not_null("p", POSITION_LAYOUT)}) THEN NULL
            WHEN feed IS NULL OR feed NOT IN {FEEDS} THEN 'unknown_feed'
            WHEN line IS NULL OR line = '' THEN 'blank'
            WHEN feed = 'ticks' AND size(fields) < {len(TICK_LAYOUT)}
                OR feed = 'rules' AND size(fields) < {len(RULE_LAYOUT)}
                OR fields = array('') THEN 'too_few_fields'
            ELSE 'bad_value'
        END""")
