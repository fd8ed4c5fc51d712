"""Portfolio risk metrics: exposure, drawdown, historical values, value at risk and price shocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_set,
    expr,
    isnotnull,
    lag,
    last_day,
    lead,
    max_by,
    trunc,
)

from tickbell.functions.numbers import is_finite
from tickbell.functions.thresholds import (
    breaches_threshold,
    is_valid_rule,
    normalize_direction,
)
from tickbell.operators.bars import get_adjusted_closes, symbol_date_window
from tickbell.operators.ordering import aggregate_earlier, expand_range
from tickbell.operators.portfolios import closing_values
from tickbell.operators.rules import RULE_KEY
from tickbell.operators.skew import fan_out_join, lookup_join
from tickbell.operators.ticks import get_closing_ticks
from tickbell.sources.scratch import materialize


def exposure(holdings: DataFrame, batch_ticks: DataFrame) -> DataFrame:
    """Sum long and short shares per symbol across portfolios, with net value at the last price."""
    totals = holdings.groupBy("symbol").agg(
        expr("count(*) AS n_portfolios"),
        expr("bigint(sum(greatest(shares, 0))) AS long_shares"),
        expr("bigint(sum(greatest(-shares, 0))) AS short_shares"),
    )
    return totals.join(
        get_closing_ticks(batch_ticks).select("symbol", "price"), "symbol", "left"
    ).withColumn("net_value", expr("(long_shares - short_shares) * price"))


def drawdown(value_intervals: DataFrame) -> DataFrame:
    """Compute each portfolio's maximum drawdown. Ties resolve to the earliest trough and peak."""
    running_window = Window.partitionBy("portfolio").orderBy("batch_no")
    peak = F.min(expr("struct(-total_value, batch_no, total_value)")).over(
        running_window
    )
    return (
        value_intervals.filter("NOT isnan(total_value)")
        .withColumn("peak", peak)
        .withColumn("fall", expr("peak.total_value - total_value"))
        .groupBy("portfolio")
        .agg(expr("min(struct(-fall, batch_no, fall, peak)) AS trough"))
        .selectExpr(
            "portfolio",
            "trough.fall AS max_fall",
            "trough.batch_no AS trough_batch",
            "trough.peak.total_value AS peak_value",
            "trough.peak.batch_no AS peak_batch",
        )
    )


def month_end_values(holdings: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Value current holdings at each historical month end, forward-filling adjusted closes."""
    monthly = (
        get_adjusted_closes(daily_bars)
        .groupBy("symbol", last_day("trade_date").alias("month_end"))
        .agg(max_by("adj_close", "trade_date").alias("price"))
    )
    # The set stays small: twelve entries per year of history, regardless of the symbol count.
    months = monthly.agg(collect_set("month_end")).scalar()
    next_month_end = lead("month_end").over(
        Window.partitionBy("symbol").orderBy("month_end")
    )
    months_to_fill = (
        "filter(months, m -> m >= month_end AND (m < following OR following IS NULL))"
    )
    prices = monthly.withColumns(
        {"following": next_month_end, "months": months}
    ).selectExpr("symbol", f"explode({months_to_fill}) AS month_end", "price")
    position_counts = holdings.groupBy("portfolio").agg(
        F.sum("n_positions").alias("n_positions")
    )
    return (
        fan_out_join(holdings, prices, "symbol", "month_end")
        .groupBy("portfolio", "month_end")
        .agg(
            expr("sum(n_positions) AS n_priced"),
            expr("sum(shares * price) AS total_value"),
        )
        .join(position_counts.hint("merge"), "portfolio")
        .select("portfolio", "month_end", "n_positions", "n_priced", "total_value")
    )


def value_at_risk(holdings: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Compute each portfolio's historical 95% value at risk and expected shortfall.

    Returns are shuffled as one array per holding and quarter, and exploded only in the task that
    aggregates that portfolio and quarter. This avoids shuffling one row per holding and day.
    """
    closes = get_adjusted_closes(daily_bars)
    # A symbol's first bar has no return, so it gets a null date and carries the holding's value.
    daily_returns = closes.select(
        "symbol",
        "trade_date",
        (col("adj_close") / lag("adj_close").over(symbol_date_window()) - 1).alias(
            "change"
        ),
        max_by("adj_close", "trade_date")
        .over(Window.partitionBy("symbol"))
        .alias("price"),
    ).withColumn("trade_date", expr("IF(change IS NULL, NULL, trade_date)"))
    returns_by_quarter = (
        daily_returns.groupBy("symbol", trunc("trade_date", "quarter").alias("quarter"))
        .agg(
            expr("max(price) AS price"),
            expr("collect_list((trade_date, change)) AS days"),
        )
        .selectExpr(
            "symbol",
            "quarter",
            "price",
            "transform(days, day -> tinyint(datediff(day.trade_date, quarter))) AS day_nos",
            "days.change AS changes",
        )
    )
    holding_shares = holdings.selectExpr(
        "portfolio", "symbol", "double(shares) AS shares"
    )
    return (
        fan_out_join(holding_shares, returns_by_quarter, "symbol", "quarter")
        .selectExpr(
            "portfolio", "quarter", "shares * price AS worth", "day_nos", "changes"
        )
        .repartition("portfolio", "quarter")
        .selectExpr("*", "posexplode(changes) AS (place, change)")
        .groupBy("portfolio", "quarter", expr("day_nos[place]"))
        .agg(expr("sum(worth) AS worth"), expr("0 - sum(worth * change) AS loss"))
        .groupBy("portfolio", "quarter")
        .agg(expr("max(worth) AS worth"), expr("collect_list(loss) AS losses"))
        .groupBy("portfolio")
        .agg(
            expr("max(IF(quarter IS NULL, worth, NULL)) AS total_value"),
            expr("sort_array(flatten(collect_list(losses)), false) AS losses"),
        )
        .withColumn("worst", expr("slice(losses, 1, int(ceil(size(losses) / 20)))"))
        .selectExpr(
            "portfolio",
            "total_value",
            "array_min(worst) AS loss_95",
            "try_divide(aggregate(worst, 0D, (sum, loss) -> sum + loss), size(worst)) AS tail_loss",
        )
    )


def shock_alerts(
    holdings: DataFrame, batch_ticks: DataFrame, rules: DataFrame
) -> DataFrame:
    """Find the price rules that a 10% drop in any single security would newly trigger.

    Joining each of a portfolio's rules to each of its holdings would be quadratic. Instead, rules
    and shocks are sorted together: a shock that crosses n thresholds triggers the rules ranked
    below n, so only matching pairs are generated.
    """
    prices = materialize(
        get_closing_ticks(batch_ticks).select("symbol", "price"), "last-prices"
    )
    priced_holdings = materialize(
        lookup_join(holdings, prices, "symbol"), "marked-holdings"
    )
    portfolios = closing_values(priced_holdings).selectExpr(
        "portfolio AS symbol", "total_value"
    )
    levels = (
        prices.join(portfolios, "symbol", "full")
        .selectExpr(
            "symbol",
            "coalesce(total_value, price) AS old_level",
            "total_value IS NOT NULL AS is_portfolio",
        )
        .filter(is_finite("old_level"))
    )
    levels = materialize(levels, "levels")
    security_shocks = levels.filter("NOT is_portfolio").selectExpr(
        "symbol AS shocked_symbol",
        "symbol",
        "old_level",
        "old_level - old_level / 10 AS new_level",
    )
    losses = priced_holdings.filter(is_finite("price")).selectExpr(
        "symbol AS shocked_symbol",
        "portfolio AS symbol",
        "double(shares) * price / 10 AS loss",
    )
    portfolio_shocks = lookup_join(losses, levels, "symbol").selectExpr(
        "shocked_symbol", "symbol", "old_level", "old_level - loss AS new_level"
    )
    shocks = (
        security_shocks.union(portfolio_shocks)
        .filter("new_level != old_level AND NOT isnan(new_level)")
        .withColumn("op", expr("IF(new_level > old_level, '>', '<')"))
        .withColumn("level", normalize_direction("new_level"))
    )
    unbreached_rules = (
        lookup_join(
            rules.filter(is_valid_rule()).filter("field = 'P'"), levels, "symbol"
        )
        .filter(isnotnull("old_level") & ~breaches_threshold("old_level"))
        .select(*RULE_KEY, "op", normalize_direction("threshold").alias("level"))
    )
    ranked = aggregate_earlier(
        shocks.unionByName(unbreached_rules, allowMissingColumns=True),
        ["symbol", "op"],
        ["level", asc_nulls_first("rule_id"), "shocked_symbol"],
        "sum",
        isnotnull("rule_id").cast("int"),
        "n_below",
    )
    breaches = expand_range(
        ranked.filter("rule_id IS NULL"), "0L", "n_below - 1", "n_below"
    )
    thresholds = ranked.filter("rule_id IS NOT NULL").select(
        "symbol", "op", "n_below", "rule_id"
    )
    return (
        breaches.drop("rule_id")
        .join(thresholds.hint("merge"), ["symbol", "op", "n_below"])
        .select("shocked_symbol", *RULE_KEY, "old_level", "new_level")
    )
