"""Schemas for the service's tables, and Parquet read and write helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import expr

BAR_VALUES_SCHEMA = (
    "open_price DOUBLE, high_price DOUBLE, low_price DOUBLE, close_price DOUBLE, volume BIGINT, "
    "adj_close DOUBLE"
)

SCHEMAS = {
    "listing_lines": "line_id BIGINT, listing STRING, line STRING",
    "quote_responses": (
        "response_id BIGINT, start_date DATE, end_date DATE, symbols ARRAY<STRING>, "
        "fetched_at TIMESTAMP, body STRING"
    ),
    "daily_bars": (
        f"bar_id BIGINT, symbol STRING, trade_date DATE, {BAR_VALUES_SCHEMA}, "
        "start_date DATE, end_date DATE"
    ),
    "bar_lines": "line_id BIGINT, line STRING",
    "ticks": (
        "tick_id BIGINT, batch_no BIGINT, tick_time BIGINT, symbol STRING, price DOUBLE, "
        "volume BIGINT"
    ),
    "alert_rules": (
        "entry_id BIGINT, batch_no BIGINT, rule_id BIGINT, email STRING, symbol STRING, "
        "delay_ms BIGINT, op STRING, field STRING, threshold DOUBLE"
    ),
    "portfolios": (
        "entry_id BIGINT, batch_no BIGINT, portfolio STRING, "
        "positions ARRAY<STRUCT<symbol: STRING, shares: BIGINT>>"
    ),
    "feed_lines": "line_id BIGINT, feed STRING, batch_no BIGINT, line STRING",
    "submissions": "submission_id BIGINT, submitted_at TIMESTAMP, kind STRING, line STRING",
    "firing_lines": "line_id BIGINT, folder STRING, line STRING",
    "service_quotes": (
        "quote_id BIGINT, symbol STRING, trade_date DATE, offline BOOLEAN, body STRING"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``data_dir/name.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def partitioned_writer(
    df: DataFrame,
    partition_by: Sequence[str] = (),
    observation: Observation | None = None,
) -> DataFrameWriter:
    """Build a Parquet writer partitioned by ``partition_by``; ``observation`` records ``n_rows``.

    Rebalancing writes a small partition as a single file and splits a large one across tasks.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    if observation:
        df = df.observe(observation, expr("count(*) AS n_rows"))
    writer = df.write.format("parquet")
    return writer.partitionBy(*partition_by) if partition_by else writer


def store(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back."""
    partitioned_writer(df, partition_by).save(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    # Partition columns are read back last, so restore the original column order.
    return stored.select(df.columns) if partition_by else stored
