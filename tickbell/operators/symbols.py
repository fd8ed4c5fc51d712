"""Parse the symbol master and report symbol coverage across tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, min_by


def parse_listing_lines(
    listing_lines: DataFrame, headers: Sequence[str] = ()
) -> DataFrame:
    """Return ``line_id``, ``symbol`` and ``company`` for each listing line that has both fields.

    Header lines can recur anywhere, so they are identified only by a first field in ``headers``.
    """
    return (
        listing_lines.withColumn(
            "fields", expr("split(trim(TRAILING '|' FROM line), '[|]', 3)")
        )
        .filter("size(fields) >= 2")
        .selectExpr("line_id", "fields[0] AS symbol", "fields[1] AS company")
        .filter(~col("symbol").isin(list(headers)))
    )


def parse_master_lines(master_lines: DataFrame) -> DataFrame:
    """Parse the ``symbol|company`` lines of a stored symbol master. Either field may be empty."""
    return master_lines.selectExpr(
        "line_id",
        "split_part(line, '|', 1) AS symbol",
        "split_part(line, '|', 2) AS company",
    )


def filter_plain_symbols(master: DataFrame) -> DataFrame:
    """Keep letter-only symbols. Warrants, units and share classes contain other characters."""
    return master.filter(col("symbol").rlike(r"\A\p{L}+\z"))


def coverage(master: DataFrame, daily_bars: DataFrame, ticks: DataFrame) -> DataFrame:
    """Count the listings, days of history and ticks for every symbol in any input table."""
    listing_stats = master.groupBy("symbol").agg(
        count("*").alias("n_listings"), min_by("company", "line_id").alias("company")
    )
    bar_stats = daily_bars.groupBy("symbol").agg(
        count_distinct("trade_date").alias("n_bar_days"),
        F.max("trade_date").alias("last_trade_date"),
    )
    tick_stats = ticks.groupBy("symbol").agg(count("*").alias("n_ticks"))
    all_stats = listing_stats.unionByName(bar_stats, True).unionByName(tick_stats, True)
    return (
        all_stats.filter("symbol IS NOT NULL")
        .groupBy("symbol")
        .agg(*(F.max(name).alias(name) for name in all_stats.columns[1:]))
        .fillna(0, ["n_listings", "n_bar_days", "n_ticks"])
    )
