"""Live market tables: clean ticks, the quote board, intraday bars and the opening snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from tickbell.functions.clock import BATCH_MS, batch_start_ms, event_time
from tickbell.functions.fields import TICK_LAYOUT
from tickbell.functions.numbers import floor_div
from tickbell.operators import bars, quotes
from tickbell.operators.ordering import get_latest_records
from tickbell.operators.ticks import is_complete, filter_trades
from tickbell.session import cached
from tickbell.sources.change_log import KeyedTable
from tickbell.sources.tables import SCHEMAS
from tickbell.streaming import triggers
from tickbell.streaming.copies import append_deduplicated
from tickbell.streaming.triggers import DEFAULT_INTERVAL

BAR_MS = 10_000
MAX_LATENESS_MS = 30_000

_BOARD_SCHEMA = (
    "symbol STRING, batch_no BIGINT, tick_id BIGINT, tick_time BIGINT, price DOUBLE, "
    "volume BIGINT, n_ticks BIGINT"
)
_BAR_SCHEMA = (
    "symbol STRING, bar_start BIGINT, open_price DOUBLE, high_price DOUBLE, low_price DOUBLE, "
    "close_price DOUBLE, volume BIGINT, mean_price DOUBLE, n_ticks BIGINT"
)
_SNAPSHOT_SCHEMA = (
    "symbol STRING, trade_date DATE, fetched BOOLEAN, fetched_at TIMESTAMP, source_id BIGINT, "
    "quote_no INT, volume BIGINT, tick_time BIGINT, price DOUBLE"
)
# Sort order for a symbol's bars; the snapshot uses the last one.
_SNAPSHOT_ORDER = ["trade_date", "fetched", "fetched_at", "source_id", "quote_no"]


def start_tick_cleaning(
    ticks: DataFrame, folder: str, interval: str | None = DEFAULT_INTERVAL
) -> list[StreamingQuery]:
    """Append deduplicated trades to ``clean``, and incomplete or late ticks to ``quarantine``.

    A trade's state expires once a duplicate would be rejected as late anyway. Returns both queries.
    """
    reason = when(~is_complete(), "incomplete").when(
        col("tick_time") < batch_start_ms() - MAX_LATENESS_MS, "too_late"
    )
    validated = ticks.withColumn("reason", reason)
    valid = validated.filter("reason IS NULL").select(
        "batch_no",
        "tick_id",
        *TICK_LAYOUT,
        event_time(col("tick_time")).alias("traded_at"),
    )
    # A tick timestamped after its own batch must not advance the watermark past upcoming ticks.
    is_future = col("tick_time") >= batch_start_ms() + BATCH_MS
    delay = f"{MAX_LATENESS_MS + BATCH_MS} milliseconds"
    watermarked = (
        valid.filter(~is_future)
        .withWatermark("traded_at", delay)
        .union(valid.filter(is_future))
    )
    clean_path = f"{folder}/clean"
    checkpoint_path = f"{folder}/checkpoint/clean"
    invalid = validated.filter("reason IS NOT NULL")
    return [
        append_deduplicated(
            watermarked,
            [*TICK_LAYOUT],
            "traded_at",
            clean_path,
            checkpoint_path,
            interval,
        ),
        triggers.append_to_table(
            invalid, f"{folder}/quarantine", f"{folder}/checkpoint/quarantine", interval
        ),
    ]


def read_clean_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the deduplicated ticks, one per trade."""
    return triggers.read_appended(spark, f"{folder}/clean", SCHEMAS["ticks"])


def start_quote_board(
    ticks: DataFrame, folder: str, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Maintain a table of each symbol's current quote: the earliest tick of its latest batch."""
    current_quotes = (
        ticks.filter(is_complete())
        .groupBy("symbol")
        .agg(
            expr(
                "min(struct(-batch_no, tick_time, tick_id, batch_no, price, volume)) AS tick"
            ),
            expr("count(*) AS n_ticks"),
        )
        .select(
            "symbol",
            "tick.batch_no",
            "tick.tick_id",
            "tick.tick_time",
            "tick.price",
            "tick.volume",
            "n_ticks",
        )
    )
    board = _quote_board_table(ticks.sparkSession, folder)
    return triggers.for_each_update(
        current_quotes, board.upsert, f"{folder}/checkpoint", interval
    )


def read_quote_board(spark: SparkSession, folder: str) -> DataFrame:
    """Read each symbol's current quote and tick count."""
    return _quote_board_table(spark, folder).read().drop("version")


def start_intraday_bars(
    ticks: DataFrame,
    folder: str,
    interval: str | None = DEFAULT_INTERVAL,
    bar_ms: int = BAR_MS,
) -> StreamingQuery:
    """Maintain a table of OHLCV bars per symbol. Ticks update their bar with no lateness limit."""
    updated_bars = (
        filter_trades(ticks)
        .groupBy("symbol", (floor_div("tick_time", bar_ms) * bar_ms).alias("bar_start"))
        .agg(
            expr("min_by(price, struct(tick_time, tick_id)) AS open_price"),
            expr("max(price) AS high_price"),
            expr("min(price) AS low_price"),
            expr("max_by(price, struct(tick_time, tick_id)) AS close_price"),
            expr("try_sum(volume) AS total_volume"),
            expr("sum(price * volume) / sum(double(volume)) AS mean_price"),
            expr("count(*) AS n_ticks"),
        )
        .withColumnRenamed("total_volume", "volume")
    )
    table = _intraday_bars_table(ticks.sparkSession, folder)
    return triggers.for_each_update(
        updated_bars, table.upsert, f"{folder}/checkpoint", interval
    )


def read_intraday_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version of each intraday bar."""
    return _intraday_bars_table(spark, folder).read().drop("version")


def start_snapshot_refresh(
    responses: DataFrame,
    daily_bars: DataFrame,
    folder: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain each symbol's opening tick, derived from its latest stored or fetched bar.

    The first run seeds the snapshot from ``daily_bars``. Bad responses go to ``folder/rejected``.
    """
    snapshot = _snapshot_table(responses.sparkSession, folder)
    stored_bars = daily_bars.selectExpr(
        "*",
        "false AS fetched",
        "timestamp(NULL) AS fetched_at",
        "bar_id AS source_id",
        "0 AS quote_no",
    )
    snapshot.upsert(_latest_opening_ticks(stored_bars), 0)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        fetched_bars = quotes.extract_bars(batch_df).selectExpr(
            "*", "true AS fetched", "response_id AS source_id"
        )
        current = snapshot.read(batch_id).select(
            "symbol", struct(*_SNAPSHOT_ORDER).alias("standing")
        )
        is_newer = isnull("standing") | (struct(*_SNAPSHOT_ORDER) > col("standing"))
        updates = (
            _latest_opening_ticks(fetched_bars)
            .join(current, "symbol", "left")
            .filter(is_newer)
        )
        rejected = quotes.rejected_responses(batch_df)
        with cached(batch_df):
            triggers.append_idempotent(rejected, f"{folder}/rejected", batch_id)
            snapshot.upsert(updates.drop("standing"), batch_id + 1)

    validated = quotes.clear_parsed_bodies(quotes.validate_responses(responses))
    return triggers.for_each_trigger(
        validated, process_batch, f"{folder}/checkpoint", interval
    )


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Read each symbol's opening tick, the date of its bar, and whether that bar was fetched."""
    columns = ["symbol", "trade_date", "tick_time", "price", "volume", "fetched"]
    return _snapshot_table(spark, folder).read().select(columns)


def _latest_opening_ticks(candidate_bars: DataFrame) -> DataFrame:
    valid_bars = candidate_bars.filter(bars.can_open_session()).select(
        "symbol", *_SNAPSHOT_ORDER, "high_price", "low_price", "volume"
    )
    return bars.to_opening_ticks(
        get_latest_records(valid_bars, ["symbol"], _SNAPSHOT_ORDER)
    )


def _quote_board_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/board", _BOARD_SCHEMA, ["symbol"])


def _intraday_bars_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/bars", _BAR_SCHEMA, ["symbol", "bar_start"])


def _snapshot_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/snapshot", _SNAPSHOT_SCHEMA, ["symbol"])
