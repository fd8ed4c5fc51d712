"""Streaming jobs for portfolio value ticks and mark-to-market holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickbell.operators import portfolios
from tickbell.sources.change_log import KeyedTable
from tickbell.streaming import triggers
from tickbell.streaming.session_state import Step, for_each_step
from tickbell.streaming.triggers import DEFAULT_INTERVAL

_TICK_SCHEMA = (
    "symbol STRING, batch_no BIGINT, tick_time BIGINT, price DOUBLE, volume BIGINT"
)
_HOLDING_SCHEMA = (
    "portfolio STRING, symbol STRING, shares BIGINT, since_batch BIGINT, price DOUBLE, "
    "price_batch BIGINT, market_value DOUBLE"
)


def start_portfolio_ticks(
    events: DataFrame, folder: str, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Append a tick for a portfolio in every batch in which its value changes."""

    def append_ticks(step: Step, trigger_no: int) -> None:
        running_window = (
            "(PARTITION BY portfolio ORDER BY batch_no ROWS UNBOUNDED PRECEDING)"
        )
        values_df = step.changes.withColumn(
            "total_value", portfolios.running_value(running_window)
        )
        triggers.append_idempotent(
            step.new(portfolios.to_portfolio_ticks(values_df)),
            f"{folder}/ticks",
            trigger_no,
        )

    return for_each_step(events, append_ticks, folder, interval)


def read_portfolio_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Read all portfolio ticks published so far."""
    return triggers.read_appended(spark, f"{folder}/ticks", _TICK_SCHEMA)


def start_priced_holdings(
    events: DataFrame, folder: str, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Maintain a table of holdings at the latest prices, upserting only new and repriced rows."""
    holdings = _holdings_table(events.sparkSession, folder)

    def upsert_holdings(step: Step, trigger_no: int) -> None:
        priced_df = portfolios.mark_to_market(
            step.touched.select_from(step.lots), step.picked
        )
        holdings.upsert(
            step.new(priced_df, "changed_batch").drop("changed_batch"), trigger_no
        )

    return for_each_step(events, upsert_holdings, folder, interval, values="net")


def read_priced_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Read all holdings, each valued at its symbol's latest price."""
    return _holdings_table(spark, folder).read().drop("version")


def _holdings_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{folder}/holdings", _HOLDING_SCHEMA, ["portfolio", "symbol"]
    )
