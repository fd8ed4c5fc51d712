"""Daily bars: read them, settle repeats, merge new ones in and audit the history.

Repeats of a day are folded by partial aggregation before anything is ordered. After that a symbol
has at most one row per calendar day, however many it had in the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    expr,
    lag,
    lit,
    split,
    struct,
)

from tickbell.functions.clock import OPENING_TICK_TIME
from tickbell.functions.fields import BAR_LAYOUT, parse_fields
from tickbell.functions.numbers import is_finite, is_valid_price
from tickbell.operators.ordering import get_latest_records

BAR_KEY = ["symbol", "trade_date"]
BAR_VALUES = [name for name in BAR_LAYOUT if name not in BAR_KEY]
BAR_PRICES = [name for name in BAR_VALUES if name != "volume"]
HAS_KEY = "symbol IS NOT NULL AND trade_date IS NOT NULL"


def symbol_date_window() -> WindowSpec:
    """A symbol's bars in date order."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def parse_lines(bar_lines: DataFrame) -> DataFrame:
    """Add the eight typed fields of each bar line; whatever cannot be read is null."""
    return bar_lines.withColumn(
        "fields", split("line", ",", len(BAR_LAYOUT) + 1)
    ).select("line_id", "line", *parse_fields("fields", BAR_LAYOUT))


def deduplicate_bars(daily_bars: DataFrame) -> DataFrame:
    """One bar per symbol and day: the one loaded last."""
    # Rows with equal bar_id are copies, so column-wise picks all come from one bar. Kept apart,
    # they run as a hash aggregate and the columns that a job ignores are never read.
    return (
        daily_bars.filter(HAS_KEY)
        .groupBy(*BAR_KEY)
        .agg(*(expr(f"max_by({name}, bar_id) AS {name}") for name in BAR_VALUES))
    )


def get_adjusted_closes(daily_bars: DataFrame) -> DataFrame:
    """Each symbol's series of valid adjusted closes."""
    valid = deduplicate_bars(daily_bars).filter(is_valid_price("adj_close"))
    return valid.select(*BAR_KEY, "adj_close")


def get_latest_bars(daily_bars: DataFrame) -> DataFrame:
    """The most recent whole bar of each symbol."""
    bars = daily_bars.filter(HAS_KEY).select(
        "symbol", "bar_id", "trade_date", *BAR_VALUES
    )
    return get_latest_records(bars, ["symbol"], ["trade_date", "bar_id"])


def can_open_session() -> Column:
    """Whether a bar has all that an opening tick is made from. Never null."""
    whole = expr(f"{HAS_KEY} AND volume IS NOT NULL")
    return coalesce(
        whole & is_finite("high_price") & is_finite("low_price"), lit(False)
    )


def get_opening_bars(parsed_lines: DataFrame) -> DataFrame:
    """Each symbol's latest bar line that can open a session; of equal days, the later line."""
    usable = parsed_lines.filter(can_open_session()).select(
        *BAR_KEY, "line_id", "high_price", "low_price", "volume"
    )
    return get_latest_records(usable, ["symbol"], ["trade_date", "line_id"]).drop(
        "line_id"
    )


def to_opening_ticks(bars: DataFrame) -> DataFrame:
    """Turn bars into ticks from before the session: the day's middle price and whole volume."""
    tick = {
        "tick_time": lit(OPENING_TICK_TIME).cast("bigint"),
        "price": expr("(high_price + low_price) / 2"),
    }
    return bars.withColumns(tick).drop("high_price", "low_price")


def detect_history_changes(
    stored: DataFrame, fetched: DataFrame, call_order: list[str]
) -> DataFrame:
    """The fetched bars that alter the stored history, as ``inserted`` or ``updated``.

    Of several for one symbol and day, the last quote of the last call in ``call_order`` counts.
    """
    recency = [*call_order, "quote_no"]
    incoming = get_latest_records(
        fetched.filter(HAS_KEY).select(*BAR_LAYOUT, *recency), BAR_KEY, recency
    )
    before = stored.select(*BAR_KEY, struct(*BAR_VALUES).alias("before"))
    unchanged = " AND ".join(f"{name} <=> before.{name}" for name in BAR_VALUES)
    return (
        incoming.join(before, BAR_KEY, "left")
        .filter(f"before IS NULL OR NOT ({unchanged})")
        .selectExpr(*BAR_LAYOUT, "IF(before IS NULL, 'inserted', 'updated') AS outcome")
    )


def audit_bar_quality(daily_bars: DataFrame) -> DataFrame:
    """Count each symbol's bars and days, and those that conflict, lack a value or cannot be."""
    prices = ", ".join(BAR_PRICES)
    all_finite = " AND ".join(
        f"abs({name}) < double('Infinity')" for name in BAR_PRICES
    )
    complete = (
        f"(trade_date IS NOT NULL AND volume IS NOT NULL AND {all_finite}) IS TRUE"
    )
    impossible = (
        f"least({prices}) <= 0 OR volume < 0 OR greatest(open_price, close_price) > high_price"
        " OR least(open_price, close_price) < low_price"
    )
    # Grouping by the values themselves compares null with null and NaN with NaN as equal.
    versions = daily_bars.groupBy(*BAR_LAYOUT).agg(count_distinct("bar_id").alias("n"))
    days = versions.groupBy(*BAR_KEY).agg(
        expr("sum(n) AS n_bars"),
        expr("count(*) AS n_versions"),
        expr(f"sum(IF({complete}, 0, n)) AS n_incomplete"),
        expr(f"sum(IF({complete} AND ({impossible}), n, 0)) AS n_impossible"),
    )
    return days.groupBy("symbol").agg(
        expr("sum(n_bars) AS n_bars"),
        expr("count(trade_date) AS n_days"),
        expr("count_if(trade_date IS NOT NULL AND n_versions > 1) AS n_conflict_days"),
        expr("sum(n_incomplete) AS n_incomplete"),
        expr("sum(n_impossible) AS n_impossible"),
    )


def find_history_gaps(daily_bars: DataFrame) -> DataFrame:
    """The runs of trading days missing inside each symbol's history.

    A trading day is a day on which any symbol has a bar.
    """
    days = daily_bars.filter(HAS_KEY).select(*BAR_KEY)
    # At most one row per calendar day, whatever the size of the history.
    calendar = days.selectExpr(
        "sort_array(collect_set(trade_date)) AS days"
    ).selectExpr(
        """inline(transform(days, (day, n) -> struct(day, n, get(days, n - 1), get(days, n + 1))))
            AS (trade_date, day_no, day_before, day_after)"""
    )
    return (
        days.distinct()
        .join(broadcast(calendar), "trade_date")
        .select(
            "symbol",
            lag("day_after").over(symbol_date_window()).alias("first_missing"),
            col("day_before").alias("last_missing"),
            (col("day_no") - lag("day_no").over(symbol_date_window()) - 1)
            .cast("bigint")
            .alias("n_days"),
        )
        .filter("n_days > 0")
    )
