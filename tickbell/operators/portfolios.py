"""Track positions and portfolio values over a session.

A portfolio is revalued only in batches where one of its prices or positions changes. Each delta is
shares times the price change, and the running sum of the deltas gives the value. The sum is an
exact decimal, so it neither drifts nor depends on Spark's aggregation order, and strict threshold
comparisons are deterministic.

Prices are rounded to six decimals, and market values are exact while they fit a DECIMAL(38, 6),
i.e. below 1e32. Larger values go into the ``wild_*`` columns and are added to the exact sum in
floating point. A non-finite price makes the value NaN. If the exact sum itself overflows, the value
is NaN from then on.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag

from tickbell.operators.ordering import expand_range
from tickbell.operators.skew import JoinSizeEstimates, fan_out_join, lookup_join
from tickbell.operators.ticks import get_closing_ticks, valid_until_batch
from tickbell.sources.scratch import materialize

UnpricedPolicy = Literal["wait", "drop"]
LateHolderPolicy = Literal["include", "ignore"]

# With fewer than 1e20 shares, only a price this large can overflow the decimal market value.
IS_EXTREME = "abs(price) >= 1e12"
_EXACT_PRICE = "try_cast(price AS DECIMAL(38, 6))"
_APPROX_PRICE = "IF(abs(price) < double('Infinity'), price, double('NaN'))"
_NET_SHARES = "sum(CAST(shares AS DECIMAL(19, 0))) AS shares"


def explode_positions(portfolios: DataFrame) -> DataFrame:
    """Explode portfolio entries into one row per valid position, with its array index."""
    return (
        portfolios.filter("portfolio IS NOT NULL")
        .selectExpr("*", "posexplode(positions) AS (position_no, position)")
        .selectExpr(
            "entry_id",
            "bigint(position_no) AS position_no",
            "batch_no",
            "portfolio",
            "position.symbol",
            "position.shares",
        )
        .filter("symbol IS NOT NULL AND shares IS NOT NULL")
    )


def lots(portfolios: DataFrame) -> DataFrame:
    """Aggregate net shares and position count per portfolio, symbol and batch."""
    return (
        explode_positions(portfolios)
        .groupBy("portfolio", "symbol", "batch_no")
        .agg(expr(_NET_SHARES), expr("count(*) AS n_positions"))
    )


def net_holdings(portfolios: DataFrame) -> DataFrame:
    """Aggregate net shares and position count per portfolio and symbol across all batches."""
    return (
        explode_positions(portfolios)
        .groupBy("portfolio", "symbol")
        .agg(expr(_NET_SHARES), expr("count(*) AS n_positions"))
    )


def filter_eligible_lots(
    lots_df: DataFrame,
    batch_ticks: DataFrame,
    unpriced: UnpricedPolicy = "wait",
    late_holders: LateHolderPolicy = "include",
) -> DataFrame:
    """Return the lots to include in valuations, which by default is all of them.

    The non-default policies reproduce the legacy service. ``unpriced="drop"`` excludes lots that
    arrive before their symbol has ticked. ``late_holders="ignore"`` excludes lots that arrive after
    their symbol's first batch of eligible lots.
    """
    if unpriced == "wait" and late_holders == "include":
        return lots_df
    arrivals = lots_df.select("symbol", "batch_no").distinct()
    if unpriced == "drop":
        first_ticks = batch_ticks.groupBy("symbol").agg(
            F.min("batch_no").alias("first_tick")
        )
        arrivals = arrivals.join(first_ticks, "symbol").filter("first_tick <= batch_no")
    first_arrivals = arrivals.groupBy("symbol").agg(F.min("batch_no").alias("opened"))
    is_eligible = (
        "batch_no = opened" if late_holders == "ignore" else "batch_no >= opened"
    )
    return (
        lookup_join(lots_df, first_arrivals, "symbol")
        .filter(is_eligible)
        .drop("opened")
    )


def positions_with_arrival_prices(
    portfolios: DataFrame, batch_ticks: DataFrame
) -> DataFrame:
    """Return each position with its price as of arrival and the first batch it is valued in."""
    positions = explode_positions(portfolios)
    arrivals = positions.select("symbol", "batch_no").distinct()
    quotes = batch_ticks.selectExpr(
        "symbol", "batch_no", "struct(batch_no AS price_batch, price) AS quote"
    )
    symbol_window = Window.partitionBy("symbol")
    # The default RANGE frame covers the whole current batch, so a same-batch tick is included.
    arrival_prices = (
        arrivals.unionByName(quotes, allowMissingColumns=True)
        .withColumns(
            {
                "standing": F.max("quote").over(symbol_window.orderBy("batch_no")),
                "first_tick": F.min("quote.price_batch").over(symbol_window),
            }
        )
        .filter("quote IS NULL")
        .select("symbol", "batch_no", "standing.*", "first_tick")
    )
    return lookup_join(positions, arrival_prices, "symbol", "batch_no").selectExpr(
        "entry_id",
        "position_no",
        "portfolio",
        "symbol",
        "shares",
        "batch_no",
        "price",
        "price_batch",
        "IF(price_batch IS NULL, first_tick, batch_no) AS valued_from",
    )


def repricings(
    lots_df: DataFrame, batch_ticks: DataFrame, last_batch: int
) -> DataFrame:
    """Return each lot's price as of arrival and every subsequent price change."""
    prev_price = lag("price").over(Window.partitionBy("symbol").orderBy("batch_no"))
    prices = (
        batch_ticks.select("symbol", "batch_no", "price", prev_price.alias("before"))
        .filter("price IS DISTINCT FROM before")
        .withColumn("until", valid_until_batch("symbol", last_batch))
    )
    holdings = lots_df.withColumnRenamed("batch_no", "since_batch")
    return (
        fan_out_join(holdings, prices, "symbol", "batch_no")
        .filter("until >= since_batch")
        .selectExpr(
            "portfolio",
            "symbol",
            "since_batch",
            "greatest(batch_no, since_batch) AS batch_no",
            "try_cast(shares AS BIGINT) AS shares",
            "price",
        )
    )


def price_intervals(
    batch_ticks: DataFrame, last_batch: int, after: int | None = None
) -> DataFrame:
    """Return each price with its validity interval and the previous price.

    If ``after`` is set, only intervals extending past that batch are kept. Extreme prices are
    repeated in every batch, because an overflowed market value cannot be part of the running sum.
    """
    over_clause = "OVER (PARTITION BY symbol ORDER BY batch_no)"
    intervals = batch_ticks.selectExpr(
        "symbol",
        "batch_no",
        f"{IS_EXTREME} AS restated",
        f"{_EXACT_PRICE} AS exact",
        f"{_APPROX_PRICE} AS rough",
    ).withColumns(
        {
            "until": valid_until_batch("symbol", last_batch),
            "old_exact": expr(f"lag(exact) {over_clause}"),
            "old_rough": expr(f"lag(rough) {over_clause}"),
        }
    )
    start = "batch_no"
    if after is not None:
        intervals = intervals.filter(f"until > {after}L")
        start = f"greatest(batch_no, {after}L)"
    explode_sql = (
        f"explode(sequence({start}, IF(restated, until, {start}))) AS stated_in"
    )
    return intervals.selectExpr("*", explode_sql).selectExpr(
        "symbol",
        "stated_in AS batch_no",
        "IF(restated, stated_in, until) AS until",
        "exact",
        "rough",
        "IF(stated_in = batch_no, old_exact, exact) AS old_exact",
        "IF(stated_in = batch_no, old_rough, rough) AS old_rough",
    )


def lot_moves(
    lots_df: DataFrame,
    intervals: DataFrame,
    sizes: JoinSizeEstimates = JoinSizeEstimates(),
) -> DataFrame:
    """Compute each lot's market value deltas over :func:`price_intervals`, from its first price.

    ``move`` is the exact delta and ``newly_priced`` counts positions priced for the first time.
    While the market value does not fit the decimal type, it is held entirely in ``wild_worth``;
    ``wild_move`` is the delta of that column, treating NaN as 0.
    """
    holdings = lots_df.withColumnRenamed("batch_no", "since")
    return (
        fan_out_join(holdings, intervals, "symbol", "batch_no", sizes)
        .filter("until >= since")
        .selectExpr(
            "*",
            "batch_no <= since OR old_rough IS NULL AS opens",
            "try_multiply(shares, exact) AS worth",
            "IF(opens, 0, try_multiply(shares, old_exact)) AS old_worth",
        )
        .selectExpr(
            "portfolio",
            "symbol",
            "greatest(batch_no, since) AS batch_no",
            "try_subtract(coalesce(worth, 0), coalesce(old_worth, 0)) AS move",
            "IF(opens, n_positions, 0) AS newly_priced",
            "IF(worth IS NULL, shares * rough, NULL) AS wild_worth",
            "IF(worth IS NULL, nanvl(shares * rough, 0), 0)"
            " - IF(old_worth IS NULL, nanvl(shares * old_rough, 0), 0) AS wild_move",
        )
    )


def sum_moves_sql(over_clause: str = "") -> str:
    """Build SQL that sums ``move``, yielding null if the sum or any term has overflowed."""
    return f"IF(bool_or(move IS NULL) {over_clause}, NULL, try_sum(move) {over_clause})"


def value_changes(moves: DataFrame) -> DataFrame:
    """Aggregate :func:`lot_moves` per portfolio and batch."""
    return moves.groupBy("portfolio", "batch_no").agg(
        expr(f"{sum_moves_sql()} AS move"), expr("sum(wild_worth) AS wild_worth")
    )


def compact_value_changes(changes: DataFrame) -> DataFrame:
    """Compact :func:`value_changes` into one row per portfolio, at its latest batch."""
    compacted = changes.groupBy("portfolio").agg(
        expr("max(batch_no) AS last_batch"),
        expr(f"{sum_moves_sql()} AS move"),
        expr("max_by(wild_worth, batch_no) AS wild_worth"),
    )
    return compacted.withColumnRenamed("last_batch", "batch_no")


def portfolio_value_expr(exact_sql: str, overflow_sql: str = "wild_worth") -> Column:
    """Build the portfolio value from its exact decimal and floating-point overflow components."""
    return expr(
        f"coalesce(double({exact_sql}), double('NaN')) + coalesce({overflow_sql}, 0)"
    )


def running_value(window_sql: str) -> Column:
    """Compute the portfolio value by accumulating :func:`value_changes` over ``window_sql``."""
    return portfolio_value_expr(sum_moves_sql(f"OVER {window_sql}"))


def value_intervals(
    lots_df: DataFrame,
    batch_ticks: DataFrame,
    last_batch: int,
    sizes: JoinSizeEstimates = JoinSizeEstimates(),
) -> DataFrame:
    """Value each portfolio at every price or position change, valid through batch ``until``."""
    arrivals = lots_df.selectExpr("portfolio", "batch_no", "n_positions", "0 AS move")
    running_window = (
        "(PARTITION BY portfolio ORDER BY batch_no ROWS UNBOUNDED PRECEDING)"
    )
    return (
        lot_moves(lots_df, price_intervals(batch_ticks, last_batch), sizes)
        .unionByName(arrivals, allowMissingColumns=True)
        .groupBy("portfolio", "batch_no")
        .agg(
            expr(f"{sum_moves_sql()} AS move"),
            *(
                F.sum(name).alias(name)
                for name in ("wild_worth", "n_positions", "newly_priced")
            ),
        )
        .select(
            "portfolio",
            "batch_no",
            valid_until_batch("portfolio", last_batch).alias("until"),
            expr(f"sum(n_positions) OVER {running_window} AS n_positions"),
            expr(f"sum(newly_priced) OVER {running_window} AS n_priced"),
            running_value(running_window).alias("total_value"),
        )
        .filter("n_priced > 0")
    )


def values(lots_df: DataFrame, batch_ticks: DataFrame, last_batch: int) -> DataFrame:
    """Return each portfolio's value in every batch, starting from its first priced position."""
    intervals = value_intervals(lots_df, batch_ticks, last_batch)
    return expand_range(intervals, "batch_no", "until", "batch_no").drop("until")


def closing_values(priced_holdings: DataFrame) -> DataFrame:
    """Compute ``total_value`` for each portfolio with at least one priced holding."""
    value = portfolio_value_expr(
        "try_sum(coalesce(worth, 0))", "sum(IF(worth IS NULL, rough_worth, 0))"
    )
    return (
        priced_holdings.filter("price IS NOT NULL")
        .selectExpr(
            "portfolio",
            f"try_multiply(shares, {_EXACT_PRICE}) AS worth",
            f"shares * {_APPROX_PRICE} AS rough_worth",
        )
        .groupBy("portfolio")
        .agg(value.alias("total_value"))
    )


def compare_with_legacy(
    lots_df: DataFrame, batch_ticks: DataFrame, last_batch: int
) -> DataFrame:
    """Join :func:`values` to what the legacy service, which dropped some lots, would report."""
    batch_ticks = materialize(
        batch_ticks.select("symbol", "batch_no", "price"), "picked-ticks"
    )
    legacy_lots = filter_eligible_lots(
        lots_df, batch_ticks, unpriced="drop", late_holders="ignore"
    )
    legacy_values = values(legacy_lots, batch_ticks, last_batch).selectExpr(
        "portfolio", "batch_no", "total_value AS legacy_value", "n_priced AS n_legacy"
    )
    full_values = values(lots_df, batch_ticks, last_batch).select(
        "portfolio", "batch_no", "total_value"
    )
    return full_values.join(
        legacy_values.hint("merge"), ["portfolio", "batch_no"], "left"
    ).fillna(0, ["n_legacy"])


def to_portfolio_ticks(intervals: DataFrame) -> DataFrame:
    """Emit a synthetic tick for each change in value, using the portfolio as the symbol."""
    prev_value = lag("total_value").over(
        Window.partitionBy("portfolio").orderBy("batch_no")
    )
    return (
        intervals.withColumn("before", prev_value)
        .filter("total_value IS DISTINCT FROM before")
        .selectExpr(
            "portfolio AS symbol",
            "batch_no",
            "0L AS tick_time",
            "total_value AS price",
            "1L AS volume",
        )
    )


def mark_to_market(lots_df: DataFrame, batch_ticks: DataFrame) -> DataFrame:
    """Value net holdings at their latest prices, with the batch in which each last changed."""
    holdings = lots_df.groupBy("portfolio", "symbol").agg(
        expr("sum(shares) AS net_shares"),
        expr("min(batch_no) AS since_batch"),
        expr("max(batch_no) AS added_batch"),
    )
    prices = get_closing_ticks(batch_ticks).selectExpr(
        "symbol", "price", "batch_no AS price_batch"
    )
    return lookup_join(holdings, prices, "symbol").selectExpr(
        "portfolio",
        "symbol",
        "try_cast(net_shares AS BIGINT) AS shares",
        "since_batch",
        "price",
        "price_batch",
        "net_shares * price AS market_value",
        "greatest(added_batch, price_batch) AS changed_batch",
    )
