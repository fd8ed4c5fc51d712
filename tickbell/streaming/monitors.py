"""Live monitors of the tick feed: a preview, inactive symbols, volume surges and hot symbols."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    lit,
    pmod,
    session_window,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickbell.functions.clock import BATCH_MS, batch_start_ms, event_time
from tickbell.operators.ticks import extend_preview, is_complete
from tickbell.operators.volumes import last_volumes, running_volumes, volume_surges
from tickbell.session import cached
from tickbell.sources.change_log import ChangeLog, KeyedTable
from tickbell.streaming import triggers
from tickbell.streaming.arrivals import Touched, name_bytes
from tickbell.streaming.triggers import DEFAULT_INTERVAL

SILENT_BATCHES = 5
# With this many counters, each count is underestimated by at most 1/401 of all ticks.
HOT_COUNTERS = 400
HOT_BUCKETS = 4
HOT_SHARE = 0.01

_PREVIEW_SCHEMA = (
    "batch_no BIGINT, place BIGINT, tick_id BIGINT, tick_time BIGINT, symbol STRING, "
    "price DOUBLE, volume BIGINT, has_more BOOLEAN"
)
_WARNING_SCHEMA = (
    "symbol STRING, last_batch BIGINT, warned_batch BIGINT, stale_price DOUBLE"
)
_TOTAL_SCHEMA = (
    "symbol STRING, batch_no BIGINT, before DECIMAL(38, 0), total DECIMAL(38, 0)"
)
_SURGE_SCHEMA = (
    "symbol STRING, batch_no BIGINT, session_volume BIGINT, usual_volume DOUBLE"
)
_COUNTERS_SCHEMA = "n_ticks BIGINT, symbols ARRAY<STRING>, counts ARRAY<BIGINT>"
_SUMMARY_SCHEMA = f"bucket BIGINT, {_COUNTERS_SCHEMA}"


def start_tick_preview(
    ticks: DataFrame, folder: str, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Keep the first ten ticks of every feed batch, even if it spans several micro-batches."""
    previews = _preview_table(ticks.sparkSession, folder)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_previews = previews.read(batch_id - 1).drop("version")
        previews.upsert(extend_preview(existing_previews, batch_df), batch_id)

    return triggers.for_each_trigger(
        ticks, upsert_batch, f"{folder}/checkpoint", interval
    )


def read_tick_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Read the previews of all feed batches processed so far."""
    return _preview_table(spark, folder).read().drop("version")


def start_silence_warnings(
    ticks: DataFrame, folder: str, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Append one warning when a symbol misses :data:`SILENT_BATCHES` consecutive feed batches.

    A symbol's activity is tracked as a session window over batch start times. Any tick advances
    the watermark that closes the window, so the warning needs no new tick from the inactive symbol.
    """
    gap = f"{SILENT_BATCHES * BATCH_MS} milliseconds"
    latest_first = expr("struct(-batch_no, tick_time, tick_id, batch_no, price)")
    warnings = (
        ticks.withColumn("arrived_at", event_time(batch_start_ms()))
        .withWatermark("arrived_at", "0 seconds")
        # Keep incomplete ticks under a null symbol so that they still advance the watermark.
        .withColumn("symbol", when(is_complete(), col("symbol")))
        .groupBy("symbol", session_window("arrived_at", gap))
        .agg(F.min(when(isnotnull("symbol"), latest_first)).alias("last"))
        .where("last IS NOT NULL")
        .selectExpr(
            "symbol",
            "last.batch_no AS last_batch",
            f"last.batch_no + {SILENT_BATCHES} AS warned_batch",
            "last.price AS stale_price",
        )
    )
    return triggers.append_to_table(
        warnings, f"{folder}/warnings", f"{folder}/checkpoint", interval
    )


def read_silence_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Read all inactivity warnings emitted so far."""
    return spark.read.schema(_WARNING_SCHEMA).parquet(f"{folder}/warnings")


def start_volume_surges(
    ticks: DataFrame,
    baselines: DataFrame,
    folder: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Append one alert when a symbol's session volume exceeds 10% of its baseline daily volume."""
    spark = ticks.sparkSession
    totals = ChangeLog(
        spark, f"{folder}/checkpoint/totals", _TOTAL_SCHEMA, last_volumes
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.select("symbol").distinct()) as symbols:
            affected = Touched(
                symbols, symbols.agg(F.sum(name_bytes("symbol"))).first()[0] or 0
            )
            previous_totals = affected.select_from(totals.rows(batch_id - 1))
            totals.append(running_volumes(batch_df, previous_totals), batch_id)
            surges = volume_surges(
                totals.version(batch_id), affected.select_from(baselines)
            )
            triggers.append_idempotent(surges, f"{folder}/surges", batch_id)

    return triggers.for_each_trigger(
        ticks, process_batch, f"{folder}/checkpoint/progress", interval
    )


def read_volume_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Read all volume surge alerts emitted so far."""
    return triggers.read_appended(spark, f"{folder}/surges", _SURGE_SCHEMA)


def start_hot_symbols(
    ticks: DataFrame, folder: str, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Maintain a Misra-Gries summary of tick counts: a fixed number of counters per hash bucket."""
    summaries = (
        ticks.select("symbol")
        .where("symbol IS NOT NULL")
        .mapInPandas(_summarize_partition, "symbol STRING, n BIGINT")
        .withColumn("bucket", pmod(xxhash64("symbol"), lit(HOT_BUCKETS)))
        .groupBy("bucket")
        .applyInPandasWithState(
            _update_summary,
            outputStructType=_SUMMARY_SCHEMA,
            stateStructType=_COUNTERS_SCHEMA,
            outputMode="update",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )
    table = _summary_table(ticks.sparkSession, folder)
    return triggers.for_each_update(
        summaries, table.upsert, f"{folder}/checkpoint", interval
    )


def read_hot_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Return every symbol whose true share of ticks may be at least :data:`HOT_SHARE`."""
    summaries = _summary_table(spark, folder).read()
    return (
        summaries.selectExpr(
            "inline(arrays_zip(symbols, counts)) AS (symbol, n_estimated)"
        )
        .withColumn("n_total", summaries.agg(F.sum("n_ticks")).scalar())
        .where(col("n_estimated") >= col("n_total") * (HOT_SHARE - 1 / HOT_COUNTERS))
    )


def _preview_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{folder}/preview", _PREVIEW_SCHEMA, ["batch_no", "place"]
    )


def _summary_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/summaries", _SUMMARY_SCHEMA, ["bucket"])


def _summarize_partition(pdf_iter: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pre-aggregate a partition into one summary, with discarded counts under a null symbol.

    Spark partially aggregates for built-ins, but shuffles every row to a custom stateful function.
    """
    n_ticks, counters = 0, pd.Series(dtype="int64")
    for pdf in pdf_iter:
        n_ticks += len(pdf)
        counters = _merge_counters(counters, pdf["symbol"].value_counts())
    yield pd.DataFrame(
        {"symbol": [*counters.index, None], "n": [*counters, n_ticks - counters.sum()]}
    )


def _update_summary(
    key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    n_ticks, symbols, counts = state.get if state.exists else (0, [], [])
    counters = pd.Series(counts, index=symbols, dtype="int64")
    for pdf in pdf_iter:
        n_ticks += int(pdf["n"].sum())
        counters = _merge_counters(counters, pdf.dropna().set_index("symbol")["n"])
    summary = (n_ticks, counters.index.tolist(), counters.tolist())
    state.update(summary)
    yield pd.DataFrame(
        [(*key, *summary)], columns=["bucket", "n_ticks", "symbols", "counts"]
    )


def _merge_counters(counters: pd.Series, new_counts: pd.Series) -> pd.Series:
    """Merge two summaries, then decrement all counts until at most :data:`HOT_COUNTERS` remain."""
    merged = pd.concat([counters, new_counts]).groupby(level=0).sum()
    if len(merged) <= HOT_COUNTERS:
        return merged
    threshold = merged.nlargest(HOT_COUNTERS + 1).iloc[-1]
    return merged[merged > threshold] - threshold
