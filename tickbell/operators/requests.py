"""Plan quote service requests, each limited to a few symbols and one date window."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    every,
    explode,
    expr,
    format_string,
    lit,
)

from tickbell.functions.text import percent_encode
from tickbell.operators.ordering import aggregate_earlier, add_row_numbers
from tickbell.operators.quotes import WINDOW_COLUMNS, is_rejected
from tickbell.operators.symbols import filter_plain_symbols

DateWindow = tuple[date, date]

SYMBOLS_PER_REQUEST = 8


def half_years(years: Iterable[int], overlap: bool = True) -> list[DateWindow]:
    """Return two half-year date windows per year. With ``overlap``, both include 30 June."""
    windows = []
    for year in years:
        mid_year = date(year, 6, 30)
        windows.append((date(year, 1, 1), mid_year))
        windows.append((mid_year if overlap else date(year, 7, 1), date(year, 12, 31)))
    return windows


# The standard backfill: 2005 to 2014, and the first half of 2016.
STANDARD_WINDOWS = (*half_years(range(2005, 2015)), half_years([2016])[0])


def chunk_symbols(
    master: DataFrame, chunk_size: int = SYMBOLS_PER_REQUEST
) -> DataFrame:
    """Chunk the master's plain symbols, in listing order, into ``(chunk_no, symbols)`` rows."""
    symbols = filter_plain_symbols(master).select("line_id", "symbol")
    return _group_into_chunks(
        add_row_numbers(symbols, ["line_id"], "place"), [], chunk_size
    )


def plan_backfill(
    master: DataFrame, windows: Sequence[DateWindow] = STANDARD_WINDOWS
) -> DataFrame:
    """Build one request per symbol chunk and date window."""
    bounds = lit([[str(start), str(end)] for start, end in windows]).cast(
        "array<array<date>>"
    )
    return with_request_text(
        chunk_symbols(master)
        .withColumn("bounds", explode(bounds))
        .selectExpr(
            "chunk_no", "bounds[0] AS start_date", "bounds[1] AS end_date", "symbols"
        )
    )


def plan_refetch(
    validated: DataFrame, chunk_size: int = SYMBOLS_PER_REQUEST
) -> DataFrame:
    """Build retry chunks per date window from the symbols whose responses were all rejected."""
    missing = (
        validated.select(
            *WINDOW_COLUMNS,
            is_rejected().alias("failed"),
            explode("symbols").alias("symbol"),
        )
        .filter("symbol IS NOT NULL")
        .groupBy(*WINDOW_COLUMNS, "symbol")
        .agg(every("failed").alias("owed"))
        .filter("owed")
    )
    numbered = aggregate_earlier(
        missing, WINDOW_COLUMNS, ["symbol"], "sum", lit(1), "place"
    )
    return _group_into_chunks(numbered, WINDOW_COLUMNS, chunk_size)


def with_request_text(chunks: DataFrame) -> DataFrame:
    """Add ``request``, the percent-encoded filter for each row's symbols and date window."""
    condition = format_string(
        '(symbol = "%s") and startDate="%s" and endDate="%s"',
        array_join("symbols", '" or symbol = "'),
        *(col(name).cast("string") for name in WINDOW_COLUMNS),
    )
    return chunks.withColumn("request", percent_encode(condition))


def _group_into_chunks(
    df: DataFrame, group_cols: Sequence[str], chunk_size: int
) -> DataFrame:
    return df.groupBy(*group_cols, expr(f"place div {chunk_size} AS chunk_no")).agg(
        expr("sort_array(collect_list(struct(place, symbol))).symbol AS symbols")
    )
