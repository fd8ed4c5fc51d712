"""Latest records, row numbers and running aggregates over groups of any size.

A window function processes each group in a single task. These operators instead range-partition by
the sort order, compute within each partition, and carry one value per partition forward. Range
boundaries depend on sampling, so the partitioned data is materialized before use: a retried task
must see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tickbell.sources.scratch import materialize

_BLOCK_SIZE = 10_000

# Maps a name to (aggregate, merge). Merge combines two partial results; either may be null.
_AGGREGATES = {
    "sum": (F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0))),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, as sorted by ``order``."""
    value_cols = df.drop(*key_cols).columns
    latest = max_by(struct(*value_cols), struct(*order))
    return df.groupBy(*key_cols).agg(latest.alias("last")).select(*key_cols, "last.*")


def add_row_numbers(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add column ``name`` with consecutive, zero-based global row numbers sorted by ``order``."""
    partitioned = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        ),
        "numbered",
    )
    stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    start_rows = accumulate((count for _, _, count in stats), initial=0)
    offsets = [0] * (stats[-1][0] + 1 if stats else 1)
    for (partition_id, min_id, _), start_row in zip(stats, start_rows):
        offsets[partition_id] = start_row - min_id
    offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]")
    return partitioned.withColumn(name, col("_place") + offset).drop("_range", "_place")


def aggregate_earlier(
    df: DataFrame,
    within: Sequence[str],
    order: Sequence[Column | str],
    how: str,
    value: Column | str,
    name: str,
) -> DataFrame:
    """Add ``name``: the ``sum``, ``min`` or ``max`` of ``value`` over a group's preceding rows.

    For the first row of a group, ``sum`` is 0 and ``min`` and ``max`` are null.
    """
    agg_fn, merge_fn = _AGGREGATES[how]
    partitioned = materialize(
        df.repartitionByRange(*within, *order).withColumn(
            "_range", spark_partition_id()
        ),
        "ranges",
    )
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_partitions = preceding.partitionBy(*within).orderBy("_range")
    preceding_rows = preceding.partitionBy(*within, "_range").orderBy(*order)
    # Safe to broadcast: only one group can span a boundary, giving at most one row per partition.
    prefix_aggregates = (
        partitioned.groupBy(*within, "_range")
        .agg(agg_fn(value).alias("_total"))
        .select(
            *within,
            "_range",
            agg_fn("_total").over(preceding_partitions).alias("_carried"),
        )
        .filter("_carried IS NOT NULL")
    )
    return (
        partitioned.withColumn(name, agg_fn(value).over(preceding_rows))
        .join(broadcast(prefix_aggregates), [*within, "_range"], "left")
        .select(*df.columns, merge_fn(col(name), col("_carried")).alias(name))
    )


def expand_range(df: DataFrame, start: str, end: str, name: str) -> DataFrame:
    """Repeat each row for every integer from ``start`` to ``end`` inclusive, as column ``name``.

    Ranges are exploded in blocks to avoid holding a long range in a single array.
    """
    block_sql = (
        f"explode(sequence(_block, _block + least({end} - _block, {_BLOCK_SIZE - 1})))"
    )
    return (
        df.filter(f"{start} <= {end}")
        .withColumn(
            "_block", expr(f"explode(sequence({start}, {end}, {_BLOCK_SIZE}L))")
        )
        .withColumn(name, expr(block_sql))
        .drop("_block")
    )
