"""Statistics and models that guide the choice of alert thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickbell.operators import feed_quality, models, signals
from tickbell.operators.rules import build_registry
from tickbell.sources.tables import read_table


def split_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stock splits, which invalidate price thresholds and share counts."""
    return signals.split_events(read_table(spark, data_dir, "daily_bars"))


def moving_average_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert whenever a symbol's close crosses its 20-bar moving average."""
    return signals.moving_average_crossings(read_table(spark, data_dir, "daily_bars"))


def smoothed_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's exponentially weighted volatility and standardized daily returns."""
    return signals.smoothed_volatility(read_table(spark, data_dir, "daily_bars"))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each symbol's daily returns on the market returns."""
    return signals.market_beta(read_table(spark, data_dir, "daily_bars"))


def threshold_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest price and volume thresholds from approximate quantiles of each symbol's trades."""
    return feed_quality.trade_quantiles(read_table(spark, data_dir, "ticks"))


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into four groups by price, liquidity and volatility."""
    return models.cluster_symbols(read_table(spark, data_dir, "daily_bars"))


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's daily volume for the last 20 trading days from earlier history."""
    return models.forecast_volume(read_table(spark, data_dir, "daily_bars"))


def rule_firing_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each new rule on a security fires before the session ends."""
    return models.predict_firing_probabilities(
        read_table(spark, data_dir, "ticks"),
        build_registry(read_table(spark, data_dir, "alert_rules")),
        read_table(spark, data_dir, "daily_bars"),
    )
