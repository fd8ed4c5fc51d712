"""Compare each symbol's session volume with its average daily volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, desc, expr, row_number

from tickbell.operators.bars import deduplicate_bars
from tickbell.operators.ticks import is_complete

_EXACT_SUM = "sum(CAST(volume AS DECIMAL(28, 0)))"


def baseline_volumes(daily_bars: DataFrame, n_bars: int = 20) -> DataFrame:
    """Compute each symbol's exact ``recent_volume`` over its last ``recent_days`` trading days."""
    recency_window = Window.partitionBy("symbol").orderBy(desc("trade_date"))
    return (
        deduplicate_bars(daily_bars)
        .filter("volume > 0")
        .withColumn("age", row_number().over(recency_window))
        .filter(col("age") <= n_bars)
        .groupBy("symbol")
        .agg(
            expr(f"{_EXACT_SUM} AS recent_volume"),
            expr("count(*) AS recent_days"),
        )
    )


def running_volumes(ticks: DataFrame, previous_totals: DataFrame) -> DataFrame:
    """Compute each symbol's cumulative volume ``before`` each batch and its ``total`` after.

    Opening ticks are excluded. ``previous_totals`` is this function's result for earlier batches.
    """
    initial_totals = previous_totals.groupBy("symbol").agg(
        F.max("total").alias("volume")
    )
    batch_volumes = (
        ticks.filter(is_complete())
        .filter("tick_time >= 0 AND volume > 0")
        .groupBy("symbol", "batch_no")
        .agg(expr(f"{_EXACT_SUM} AS volume"))
    )
    cumulative_window = Window.partitionBy("symbol").orderBy(
        asc_nulls_first("batch_no")
    )
    return (
        batch_volumes.unionByName(initial_totals, allowMissingColumns=True)
        .withColumn("total", F.sum("volume").over(cumulative_window))
        .filter("batch_no IS NOT NULL")
        .selectExpr("symbol", "batch_no", "total - volume AS before", "total")
    )


def last_volumes(running_totals: DataFrame) -> DataFrame:
    """Return each symbol's latest row of :func:`running_volumes`, whose values only increase."""
    max_exprs = (F.max(name).alias(name) for name in ("batch_no", "before", "total"))
    return running_totals.groupBy("symbol").agg(*max_exprs)


def volume_surges(
    running_totals: DataFrame, baselines: DataFrame, divisor: int = 10
) -> DataFrame:
    """Find the batch where a symbol's total first exceeds ``1 / divisor`` of its daily average."""
    # Totals are integers, so rounding the threshold down keeps the comparison exact.
    threshold_sql = f"recent_volume div (recent_days * {divisor})"
    return (
        running_totals.join(baselines, "symbol")
        .filter(f"before <= {threshold_sql} AND total > {threshold_sql}")
        .selectExpr(
            "symbol",
            "batch_no",
            "try_cast(total AS BIGINT) AS session_volume",
            "double(recent_volume) / recent_days AS usual_volume",
        )
    )
