"""Queries for holdings, portfolio valuation and portfolio risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickbell.operators import nesting, portfolios, risk
from tickbell.operators.ticks import get_max_batch_no
from tickbell.queries.feeds import batch_ticks
from tickbell.sources.tables import read_table


def holding_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new holding with its last known price and the first batch it can be valued in."""
    entries = read_table(spark, data_dir, "portfolios")
    return portfolios.positions_with_arrival_prices(
        entries, batch_ticks(spark, data_dir)
    )


def holding_repricings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every price that each holding is marked to during the session."""
    return portfolios.repricings(*_read_valuation_inputs(spark, data_dir))


def portfolio_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value every portfolio in every batch at the last known prices."""
    return portfolios.values(*_read_valuation_inputs(spark, data_dir))


def portfolio_values_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare full valuations with those of the legacy service, which dropped some holdings."""
    return portfolios.compare_with_legacy(*_read_valuation_inputs(spark, data_dir))


def portfolio_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's maximum drawdown during the session."""
    return risk.drawdown(
        portfolios.value_intervals(*_read_valuation_inputs(spark, data_dir))
    )


def nested_portfolio_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value nested portfolios to any depth and flag circular references."""
    return nesting.resolve_nested_values(
        _read_holdings(spark, data_dir), batch_ticks(spark, data_dir)
    )


def symbol_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate end-of-session exposure per symbol across all portfolios."""
    return risk.exposure(_read_holdings(spark, data_dir), batch_ticks(spark, data_dir))


def portfolio_month_end_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value the current portfolios at each historical month end."""
    daily_bars = read_table(spark, data_dir, "daily_bars")
    return risk.month_end_values(_read_holdings(spark, data_dir), daily_bars)


def portfolio_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each portfolio's one-day historical value at risk (VaR) from daily bars."""
    return risk.value_at_risk(
        _read_holdings(spark, data_dir), read_table(spark, data_dir, "daily_bars")
    )


def _read_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolios.net_holdings(read_table(spark, data_dir, "portfolios"))


def _read_valuation_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, int]:
    entries = read_table(spark, data_dir, "portfolios")
    last_batch = get_max_batch_no(entries, read_table(spark, data_dir, "ticks"))
    return portfolios.lots(entries), batch_ticks(spark, data_dir), last_batch
