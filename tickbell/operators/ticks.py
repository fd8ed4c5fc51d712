"""Reduce raw ticks to one per symbol and batch for rule evaluation and portfolio valuation.

The reduction uses partial aggregation before the shuffle. Afterwards each symbol has at most one
row per batch, so windows partitioned by symbol are safe from skew.
"""

from __future__ import annotations

from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number

from tickbell.functions.numbers import is_valid_price
from tickbell.operators.ordering import expand_range, add_row_numbers

TickSelection = Literal["earliest", "latest"]

TICKS_PER_FILE = 1_000


def is_complete() -> Column:
    """Check that a tick has no null fields. NaN prices are allowed, which rules out ``dropna``."""
    return expr(
        "tick_time IS NOT NULL AND symbol IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL"
    )


def filter_trades(ticks: DataFrame) -> DataFrame:
    """Keep complete ticks with a valid price and a positive volume, excluding opening ticks."""
    return ticks.filter(is_complete() & is_valid_price("price")).filter(
        "tick_time >= 0 AND volume > 0"
    )


def get_max_batch_no(*tables: DataFrame) -> int:
    """Return the maximum ``batch_no`` across the tables, or 0 if they are all empty."""
    batches = reduce(DataFrame.union, (table.select("batch_no") for table in tables))
    return batches.agg(F.max("batch_no")).first()[0] or 0


def select_tick_per_batch(
    ticks: DataFrame, pick: TickSelection = "earliest"
) -> DataFrame:
    """Return the earliest or latest complete tick per symbol and batch, with the tick count."""
    agg_func = {"earliest": F.min, "latest": F.max}[pick]
    return (
        ticks.filter(is_complete())
        .groupBy("symbol", "batch_no")
        .agg(
            agg_func(expr("struct(tick_time, tick_id, price, volume)")).alias("tick"),
            expr("count(*) AS n_ticks"),
        )
        .selectExpr(
            "symbol",
            "batch_no",
            "tick.tick_id",
            "tick.tick_time",
            "tick.price",
            "tick.volume",
            "n_ticks",
        )
    )


def get_closing_ticks(selected_ticks: DataFrame) -> DataFrame:
    """Return the selected tick from each symbol's latest batch."""
    closing_ticks = selected_ticks.groupBy("symbol").agg(
        expr("max(batch_no) AS last_batch"),
        expr("max_by(price, batch_no) AS price"),
        expr("max_by(volume, batch_no) AS volume"),
    )
    return closing_ticks.withColumnRenamed("last_batch", "batch_no")


def valid_until_batch(key: str, last_batch: int) -> Column:
    """Return the batch before the next row with the same ``key``, or ``last_batch`` if none."""
    next_batch_sql = f"lead(batch_no) OVER (PARTITION BY {key} ORDER BY batch_no)"
    return expr(f"coalesce({next_batch_sql} - 1, {last_batch}L)")


def forward_fill_ticks(selected_ticks: DataFrame, last_batch: int) -> DataFrame:
    """Forward-fill each symbol's ticks through ``last_batch``, adding their age in batches."""
    intervals = selected_ticks.withColumns(
        {"set_in": col("batch_no"), "until": valid_until_batch("symbol", last_batch)}
    )
    return expand_range(intervals, "set_in", "until", "batch_no").selectExpr(
        "symbol", "batch_no", "tick_time", "price", "volume", "batch_no - set_in AS age"
    )


def preview(ticks: DataFrame, size: int = 10) -> DataFrame:
    """Return the first ``size`` complete ticks of each batch, with a ``has_more`` flag."""
    batch_window = Window.partitionBy("batch_no")
    # Spark applies a limit on row_number before the shuffle. Keep one extra row to set has_more.
    return (
        ticks.filter(is_complete())
        .withColumn("place", row_number().over(batch_window.orderBy("tick_id")))
        .filter(col("place") <= size + 1)
        .withColumn("has_more", count("*").over(batch_window) > size)
        .filter(col("place") <= size)
        .selectExpr(
            "batch_no",
            "bigint(place) AS place",
            "tick_id",
            "tick_time",
            "symbol",
            "price",
            "volume",
            "has_more",
        )
    )


def extend_preview(
    previous_preview: DataFrame, ticks: DataFrame, size: int = 10
) -> DataFrame:
    """Return the :func:`preview` of the batches in ``ticks``, merged with their previous rows."""
    new_preview = preview(ticks, size)
    batch_window = Window.partitionBy("batch_no")
    return (
        new_preview.unionByName(previous_preview.join(new_preview, "batch_no", "semi"))
        .withColumns(
            {
                "place": row_number()
                .over(batch_window.orderBy("tick_id"))
                .cast("bigint"),
                "has_more": F.max("has_more").over(batch_window)
                | (count("*").over(batch_window) > size),
            }
        )
        .filter(col("place") <= size)
    )


def assign_file_numbers(
    ticks: DataFrame, ticks_per_file: int = TICKS_PER_FILE
) -> DataFrame:
    """Assign complete ticks a ``file_no`` and ``line_no`` by time; the last file may be partial."""
    numbered_ticks = add_row_numbers(
        ticks.filter(is_complete()), ["tick_time", "tick_id"], "place"
    )
    return numbered_ticks.withColumns(
        {
            "file_no": expr(f"place div {ticks_per_file}"),
            "line_no": col("place") % ticks_per_file,
        }
    ).drop("place")
