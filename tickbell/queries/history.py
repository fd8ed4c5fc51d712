"""Queries for symbols, quote service requests and responses, and daily bar history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, size

from tickbell.functions.fields import BAR_LAYOUT
from tickbell.operators import bars, quotes, requests, symbols
from tickbell.operators.quotes import WINDOW_COLUMNS
from tickbell.plans import history
from tickbell.sources.scratch import create_scratch_folder
from tickbell.sources.tables import read_table


def symbol_master_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the exchange listings into the master table of symbols and company names."""
    listings = read_table(spark, data_dir, "listing_lines")
    folder = f"{create_scratch_folder(spark, 'master')}/master"
    return history.build_symbol_master(listings, folder).select("symbol", "company")


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's coverage across listings, daily bars and ticks."""
    return symbols.coverage(
        symbols.parse_listing_lines(read_table(spark, data_dir, "listing_lines")),
        read_table(spark, data_dir, "daily_bars"),
        read_table(spark, data_dir, "ticks"),
    )


def quote_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a backfill with one URL-encoded request per eight-symbol chunk and half-year window."""
    symbol_master = symbols.parse_listing_lines(
        read_table(spark, data_dir, "listing_lines")
    )
    return requests.plan_backfill(symbol_master).withColumn(
        "symbols", array_join("symbols", ",")
    )


def history_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest bars from recorded quote responses by date window and quarantine invalid responses."""
    responses = read_table(spark, data_dir, "quote_responses")
    ingested_bars = history.ingest_responses(
        responses, create_scratch_folder(spark, "ingest")
    )
    return ingested_bars.select("response_id", *WINDOW_COLUMNS, *BAR_LAYOUT)


def fetch_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quote responses by date window and failure reason."""
    return quotes.failure_report(_read_validated_responses(spark, data_dir))


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch the symbols still missing after failed requests into retry requests."""
    return requests.plan_refetch(
        _read_validated_responses(spark, data_dir)
    ).withColumns(
        {
            "symbols": array_join("symbols", ","),
            "n_symbols": size("symbols").cast("bigint"),
        }
    )


def bar_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily-bar text into a typed table, and quarantine lines without symbol or date."""
    return history.load_bar_lines(
        read_table(spark, data_dir, "bar_lines"), create_scratch_folder(spark, "bars")
    )


def bar_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly fetched bars into the history table, keyed by symbol and trade date."""
    folder = create_scratch_folder(spark, "history")
    table = history.init_history_table(
        read_table(spark, data_dir, "daily_bars"), f"{folder}/history"
    )
    responses = read_table(spark, data_dir, "quote_responses")
    return history.merge_responses(table, responses, f"{folder}/set-aside")


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest daily bar for each symbol."""
    return bars.get_latest_bars(read_table(spark, data_dir, "daily_bars"))


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's conflicting, incomplete and out-of-range bars."""
    return bars.audit_bar_quality(read_table(spark, data_dir, "daily_bars"))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive trading days missing from each symbol's history."""
    return bars.find_history_gaps(read_table(spark, data_dir, "daily_bars"))


def _read_validated_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.validate_responses(read_table(spark, data_dir, "quote_responses"))
