"""Signals derived from daily bars, used to set or invalidate alert thresholds."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    lag,
    last,
    log,
    row_number,
    try_divide,
    try_sum,
)

from tickbell.functions.numbers import is_valid_price
from tickbell.operators.bars import (
    BAR_KEY,
    get_adjusted_closes,
    symbol_date_window,
    deduplicate_bars,
)


def log_returns(daily_bars: DataFrame) -> DataFrame:
    """Compute log returns between each symbol's consecutive valid adjusted closes."""
    log_return = log(col("adj_close") / lag("adj_close").over(symbol_date_window()))
    return (
        get_adjusted_closes(daily_bars)
        .select(*BAR_KEY, log_return.alias("log_return"))
        .filter("log_return IS NOT NULL")
    )


def split_events(
    daily_bars: DataFrame, upper_bound: float = 1.25, lower_bound: float = 0.8
) -> DataFrame:
    """Detect stock splits: changes in the adjustment factor too large to be dividends."""
    adj_factor = col("close_price") / col("adj_close")
    return (
        deduplicate_bars(daily_bars)
        .filter(is_valid_price("close_price") & is_valid_price("adj_close"))
        .select(
            *BAR_KEY,
            lag("trade_date").over(symbol_date_window()).alias("previous_date"),
            try_divide(lag(adj_factor).over(symbol_date_window()), adj_factor).alias(
                "ratio"
            ),
        )
        .filter(~col("ratio").between(lower_bound, upper_bound))
    )


def moving_average_crossings(daily_bars: DataFrame, n_bars: int = 20) -> DataFrame:
    """Find days when the adjusted close crosses its moving average over the prior ``n_bars``."""
    trailing_window = symbol_date_window().rowsBetween(-n_bars, -1)
    # Compare as decimals so ties are exact. Fall back to doubles only when the sum reaches 1e32.
    decimal_close = col("adj_close").try_cast("decimal(38, 6)")
    decimal_comparison = (
        f"IF(n_exact = {n_bars}, try_multiply(exact, {n_bars}) > total, NULL)"
    )
    is_above = expr(f"coalesce({decimal_comparison}, adj_close > average)")
    return (
        get_adjusted_closes(daily_bars)
        .withColumn("exact", decimal_close)
        .withColumns(
            {
                "n_before": row_number().over(symbol_date_window()) - 1,
                "n_exact": count("exact").over(trailing_window),
                "total": try_sum("exact").over(trailing_window),
                "average": avg("adj_close").over(trailing_window),
            }
        )
        .filter(col("n_before") >= n_bars)
        .withColumn("above", is_above)
        .withColumn("was_above", lag("above", 1, False).over(symbol_date_window()))
        .filter("above != was_above")
        .selectExpr(
            *BAR_KEY, "adj_close", "average", "IF(above, 'up', 'down') AS direction"
        )
    )


def smoothed_volatility(daily_bars: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute EWMA volatility and standardize each return by the previous day's volatility.

    The recurrence ``v = decay * v + (1 - decay) * r**2`` becomes a running sum once each term is
    divided by ``decay`` to the power of its row index. That would overflow on a long history, so
    the index resets in each block and a block's final variance is carried into the next. Its
    contribution to later blocks is negligible at double precision.
    """
    block_size = int(200 / -math.log10(decay))
    block_window = Window.partitionBy("symbol", "block").orderBy("trade_date")
    scaled_term = expr(
        f"IF(place = 0, 1, 1 - {decay}D) * log_return * log_return / fade"
    )
    block_end_variance = expr(f"IF(place % {block_size} = {block_size - 1}, own, NULL)")
    preceding_rows = symbol_date_window().rowsBetween(Window.unboundedPreceding, -1)
    return (
        log_returns(daily_bars)
        .withColumn("place", row_number().over(symbol_date_window()) - 1)
        .selectExpr(
            "*",
            f"place div {block_size} AS block",
            f"pow({decay}D, place % {block_size}) AS fade",
        )
        .withColumn("own", F.sum(scaled_term).over(block_window) * col("fade"))
        .withColumn(
            "carried", last(block_end_variance, ignorenulls=True).over(preceding_rows)
        )
        .withColumn(
            "volatility", expr(f"sqrt(own + coalesce(carried, 0) * fade * {decay}D)")
        )
        .select(
            *BAR_KEY,
            "log_return",
            "volatility",
            try_divide(
                "log_return", lag("volatility").over(symbol_date_window())
            ).alias("surprise"),
        )
    )


def market_beta(daily_bars: DataFrame, min_returns: int = 20) -> DataFrame:
    """Regress each symbol's log returns on the equal-weighted daily market return."""
    returns = log_returns(daily_bars)
    # Safe to broadcast: at most one row per calendar day, regardless of input size.
    market_returns = returns.groupBy("trade_date").agg(
        avg("log_return").alias("market")
    )
    return (
        returns.join(broadcast(market_returns), "trade_date")
        .groupBy("symbol")
        .agg(
            expr("count(*) AS n_returns"),
            expr("regr_slope(log_return, market) AS beta"),
            expr("regr_intercept(log_return, market) AS alpha"),
            expr(
                "IF(min(log_return) < max(log_return), regr_r2(log_return, market), NULL)"
                " AS r_squared"
            ),
            expr("min(market) < max(market) AS market_moved"),
        )
        .filter(f"n_returns >= {min_returns} AND market_moved")
        .drop("market_moved")
    )
