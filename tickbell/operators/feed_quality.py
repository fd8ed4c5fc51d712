"""Data quality metrics for the tick feed: late ticks, price outliers, top movers and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    desc_nulls_first,
    expr,
    lag,
    percentile_approx,
    row_number,
    when,
)

from tickbell.functions.clock import batch_start_ms
from tickbell.functions.numbers import is_valid_price
from tickbell.operators import alerts
from tickbell.operators.ordering import aggregate_earlier
from tickbell.operators.skew import lookup_join
from tickbell.operators.ticks import is_complete, select_tick_per_batch, filter_trades
from tickbell.sources.scratch import materialize

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def compute_feed_health(ticks: DataFrame) -> DataFrame:
    """Count incomplete and late ticks per batch, and symbols whose selected tick is out of order."""
    is_late = is_complete() & col("tick_time").between(0, batch_start_ms() - 1)
    # Incomplete ticks are counted under a null symbol.
    symbol_stats = (
        ticks.select(
            "batch_no",
            "tick_time",
            when(is_complete(), col("symbol")).alias("symbol"),
            when(is_late, batch_start_ms() - col("tick_time")).alias("late_ms"),
        )
        .groupBy("symbol", "batch_no")
        .agg(
            expr("count(*) AS n"),
            expr("count(late_ms) AS n_late"),
            expr("max(late_ms) AS late_ms"),
            expr("min(tick_time) AS earliest"),
        )
    )
    previous_earliest = lag("earliest").over(
        Window.partitionBy("symbol").orderBy("batch_no")
    )
    return (
        symbol_stats.withColumn("before", previous_earliest)
        .groupBy("batch_no")
        .agg(
            expr("sum(n) AS n_ticks"),
            expr("sum(IF(symbol IS NULL, n, 0)) AS n_incomplete"),
            expr("count(symbol) AS n_symbols"),
            expr("sum(n_late) AS n_late"),
            expr("max(late_ms) AS max_late_ms"),
            expr("count_if(symbol IS NOT NULL AND earliest < before) AS n_rewinds"),
        )
    )


def top_movers(selected_ticks: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` symbols in each batch by magnitude of relative price change."""
    symbol_window = Window.partitionBy("symbol").orderBy("batch_no")
    rank_window = Window.partitionBy("batch_no").orderBy(
        F.abs("change_ratio").desc(), "symbol"
    )
    return (
        selected_ticks.filter(is_valid_price("price"))
        .withColumn("previous_price", lag("price").over(symbol_window))
        .withColumn("change_ratio", expr("price / previous_price - 1"))
        .filter("change_ratio != 0")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .withColumn("place", col("place").cast("bigint"))
        .select(
            "batch_no", "place", "symbol", "price", "previous_price", "change_ratio"
        )
    )


def median_prices(ticks: DataFrame) -> DataFrame:
    """Compute the exact lower median of each symbol's valid prices.

    Ticks are counted per price, and the counts feed a distributed running sum. A leading offset row
    subtracts half the symbol's total, so the median is the price at which that sum reaches zero.
    """
    price_counts = (
        ticks.filter(is_complete() & is_valid_price("price"))
        .groupBy("symbol", "price")
        .count()
    )
    offsets = price_counts.groupBy("symbol").agg(
        expr("-((sum(count) + 1) div 2) AS count")
    )
    counts_with_offsets = price_counts.unionByName(offsets, allowMissingColumns=True)
    return (
        aggregate_earlier(
            counts_with_offsets,
            ["symbol"],
            [asc_nulls_first("price")],
            "sum",
            "count",
            "short",
        )
        .filter("short < 0 AND short + count >= 0")
        .selectExpr("symbol", "price AS median_price")
    )


def find_price_outliers(ticks: DataFrame, rules: DataFrame) -> DataFrame:
    """Find ticks priced outside 0.5x to 2x their symbol's median and count their price alerts."""
    is_near_median = expr("price BETWEEN median_price / 2 AND median_price * 2")
    is_plausible = is_valid_price("price") & is_near_median
    tick_prices = ticks.filter(is_complete()).select(
        "tick_id", "symbol", "batch_no", "price"
    )
    outliers = lookup_join(tick_prices, median_prices(ticks), "symbol").filter(
        ~is_plausible
    )
    observations = alerts.security_observations(select_tick_per_batch(ticks))
    firing_counts = (
        alerts.evaluate_rules(rules.filter("field = 'P'"), observations)
        .groupBy("tick_id")
        .agg(expr("count_if(holds AND NOT held) AS n_firings"))
        .filter("n_firings > 0")
    )
    return outliers.join(firing_counts, "tick_id", "left").fillna(0, ["n_firings"])


def trade_quantiles(ticks: DataFrame) -> DataFrame:
    """Compute approximate trade price and volume quantiles per symbol using mergeable sketches."""
    approx_quantiles = materialize(
        filter_trades(ticks)
        .groupBy("symbol")
        .agg(
            count("*").alias("n_ticks"),
            percentile_approx("price", [0.05, 0.5, 0.95], QUANTILE_ACCURACY).alias(
                "prices"
            ),
            percentile_approx("volume", 0.99, QUANTILE_ACCURACY).alias("estimate"),
        ),
        "quantiles",
    )
    return approx_quantiles.join(
        _resolve_exact_volumes(approx_quantiles, ticks, 0.99), "symbol", "left"
    ).selectExpr(
        "symbol",
        "n_ticks",
        "prices[0] AS price_p05",
        "prices[1] AS price_p50",
        "prices[2] AS price_p95",
        "coalesce(volume, estimate) AS volume_p99",
    )


def _resolve_exact_volumes(
    approx_quantiles: DataFrame, ticks: DataFrame, quantile: float
) -> DataFrame:
    """Map estimates back to actual traded volumes where doubles lose integer precision (>= 2**53).

    At most 1,025 volumes round to an estimate. Of those, the one nearest the target rank is used.
    """
    large_volume_counts = (
        filter_trades(ticks)
        .filter(col("volume") >= 2**53)
        .groupBy("symbol", "volume")
        .count()
    )
    volume_desc_window = Window.partitionBy("symbol").orderBy(
        desc_nulls_first("volume")
    )
    target_rank_sql = f"n_ticks - ceil({quantile} * n_ticks) + 1"
    return (
        large_volume_counts.join(approx_quantiles, "symbol")
        .filter("double(volume) >= estimate")
        .withColumn("volume", expr("IF(double(volume) = estimate, volume, NULL)"))
        .groupBy("symbol", "n_ticks", "volume")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", F.sum("count").over(volume_desc_window))
        .groupBy("symbol")
        .agg(
            expr(
                f"coalesce(max(IF(rank >= {target_rank_sql}, volume, NULL)), min(volume)) AS volume"
            )
        )
    )
