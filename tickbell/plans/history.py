"""Build the symbol master and the daily history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tickbell.functions.fields import BAR_LAYOUT, join_fields
from tickbell.operators import bars, quotes, symbols
from tickbell.operators.quotes import WINDOW_COLUMNS
from tickbell.operators.requests import plan_refetch, with_request_text
from tickbell.session import overriding, run_concurrently
from tickbell.sources.change_log import KeyedTable
from tickbell.sources.quote_service import Fetcher, fetch
from tickbell.sources.scratch import materialize
from tickbell.sources.tables import BAR_VALUES_SCHEMA, partitioned_writer, store
from tickbell.sources.text import read_lines, write_lines

_BAR_SCHEMA = f"symbol STRING, trade_date DATE, {BAR_VALUES_SCHEMA}"
_CALL_SCHEMA = "start_date DATE, end_date DATE, symbols ARRAY<STRING>, status STRING"
# Spark would otherwise send a Python worker thousands of response bodies in one Arrow batch.
_SMALL_ARROW_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 1024 * 1024)
}


def build_symbol_master(
    listing_lines: DataFrame, folder: str, headers: Sequence[str] = ()
) -> DataFrame:
    """Write the listings as ``symbol|company`` lines in input order, then read them back."""
    master = symbols.parse_listing_lines(listing_lines, headers).orderBy("line_id")
    write_lines(master, join_fields(["symbol", "company"], "|"), folder)
    return read_symbol_master(listing_lines.sparkSession, folder)


def read_symbol_master(spark: SparkSession, folder: str) -> DataFrame:
    """Read a stored symbol master as ``line_id``, ``symbol`` and ``company``."""
    return symbols.parse_master_lines(read_lines(spark, folder, line_end="\n"))


def validate_and_materialize(responses: DataFrame) -> DataFrame:
    """Validate and materialize responses so each is fetched and parsed once for all outputs."""
    with overriding(responses.sparkSession, _SMALL_ARROW_BATCH_SETTINGS):
        validated = quotes.clear_parsed_bodies(quotes.validate_responses(responses))
        return materialize(validated, "responses")


def ingest_responses(responses: DataFrame, folder: str) -> DataFrame:
    """Write the bars from valid responses to ``bars`` and invalid responses to ``rejected``.

    Both are partitioned by date window, with no partition for an empty window. ``statuses`` records
    the parameters and status of every request. Returns the typed bars.
    """
    validated = validate_and_materialize(responses)
    fetched_bars = quotes.extract_bars(validated)
    rejected_writer = partitioned_writer(
        quotes.rejected_responses(validated), WINDOW_COLUMNS
    )
    writes = [
        lambda: write_lines(
            fetched_bars, join_fields(BAR_LAYOUT), f"{folder}/bars", WINDOW_COLUMNS
        ),
        lambda: rejected_writer.save(f"{folder}/rejected"),
        lambda: validated.select(*WINDOW_COLUMNS, "symbols", "status").write.parquet(
            f"{folder}/statuses"
        ),
    ]
    run_concurrently(responses.sparkSession, writes)
    return fetched_bars


def backfill(
    requests: DataFrame, fetcher: Fetcher, folder: str, connections: int | None = None
) -> DataFrame:
    """Send each planned request once, ingest the responses, and return the stored bars."""
    ingest_responses(fetch(requests, fetcher, connections), folder)
    return read_partitioned_bars(requests.sparkSession, f"{folder}/bars")


def get_pending_requests(
    spark: SparkSession, ingest_folders: Sequence[str]
) -> DataFrame:
    """Build requests for the data that no call recorded in ``ingest_folders`` has fetched."""
    statuses = spark.read.schema(_CALL_SCHEMA).parquet(
        *(f"{folder}/statuses" for folder in ingest_folders)
    )
    return with_request_text(plan_refetch(statuses))


def read_partitioned_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Read ingested bars with their date windows. Filtering on the window prunes partitions."""
    stored_bars = spark.read.csv(
        folder, f"{_BAR_SCHEMA}, start_date DATE, end_date DATE", quote=""
    )
    return stored_bars.select(*WINDOW_COLUMNS, *BAR_LAYOUT)


def load_bar_lines(bar_lines: DataFrame, folder: str) -> DataFrame:
    """Load bar lines into the typed table ``bars``, and those without a key into ``quarantine``."""
    parsed = bars.parse_lines(bar_lines)
    has_key = expr(bars.HAS_KEY)
    parsed.filter(~has_key).select("line_id", "line").write.parquet(
        f"{folder}/quarantine"
    )
    return store(parsed.filter(has_key).drop("line"), f"{folder}/bars")


def history_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the history table: one bar per symbol and day, with the ``outcome`` of its upsert."""
    return KeyedTable(spark, folder, f"{_BAR_SCHEMA}, outcome STRING", bars.BAR_KEY)


def init_history_table(daily_bars: DataFrame, folder: str) -> KeyedTable:
    """Create the history table from loaded bars if it does not already exist."""
    history = history_table(daily_bars.sparkSession, folder)
    history.upsert(
        bars.deduplicate_bars(daily_bars).withColumn("outcome", lit("inserted")), 0
    )
    return history


def merge_responses(
    history: KeyedTable, responses: DataFrame, quarantine_folder: str
) -> DataFrame:
    """Upsert the bars from the responses and return the full table with each bar's merge outcome.

    Only new or changed bars are written, so the merge is idempotent.
    Rejected responses and bars without a key are written under ``quarantine_folder``.
    """
    return _merge(history, responses, quarantine_folder, ["fetched_at", "response_id"])


def refetch_and_merge(
    history: KeyedTable,
    requests: DataFrame,
    fetcher: Fetcher,
    quarantine_folder: str,
    connections: int | None = None,
) -> DataFrame:
    """Send each request once and merge the responses as :func:`merge_responses` does.

    Where date windows overlap, the response for the later window takes precedence.
    """
    return _merge(
        history,
        fetch(requests, fetcher, connections),
        quarantine_folder,
        [*WINDOW_COLUMNS, "chunk_no"],
    )


def _merge(
    history: KeyedTable,
    responses: DataFrame,
    quarantine_folder: str,
    order_cols: list[str],
) -> DataFrame:
    validated = validate_and_materialize(responses)
    fetched_bars = quotes.extract_bars(validated)
    version = history.next_version()
    writes = [
        lambda: store(
            quotes.rejected_responses(validated),
            f"{quarantine_folder}/rejected",
            WINDOW_COLUMNS,
        ),
        lambda: store(
            fetched_bars.filter(f"NOT ({bars.HAS_KEY})"), f"{quarantine_folder}/keyless"
        ),
    ]
    run_concurrently(responses.sparkSession, writes)
    history.upsert(
        bars.detect_history_changes(history.read(), fetched_bars, order_cols), version
    )
    outcome = expr(f"IF(version = {version}, outcome, 'kept')")
    return history.read().withColumn("outcome", outcome).drop("version")
