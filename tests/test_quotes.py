"""Tests for quote response processing against a DOM-based reference parser."""

import math
import re
from collections import Counter, defaultdict
from datetime import date
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pytest

from tests.support import (
    assert_same_rows,
    read_output_lines,
    collect_sorted_rows,
    table,
)
from tickbell.operators import requests, symbols
from tickbell.plans import history as jobs
from tickbell.queries import history, live
from tickbell.sources.tables import read_table
from tickbell.streaming import market
from tickbell.streaming.playback import Playback

PRICE_PATTERN = re.compile(
    r"[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)", re.ASCII
)
FIELD_PARSERS = {
    "Date": (re.compile(r"\d{4}-\d\d-\d\d", re.ASCII), date.fromisoformat),
    "Open": (PRICE_PATTERN, float),
    "High": (PRICE_PATTERN, float),
    "Low": (PRICE_PATTERN, float),
    "Close": (PRICE_PATTERN, float),
    "Volume": (re.compile(r"[+-]?\d{1,18}", re.ASCII), int),
    "Adj_Close": (PRICE_PATTERN, float),
}


@pytest.fixture(params=["odd_dir", "larger_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def children(node, tag):
    return [child for child in node.childNodes if child.nodeName == tag]


def parse_quote_field(quote, tag):
    pattern, convert = FIELD_PARSERS[tag]
    text = "".join(
        part.data for child in children(quote, tag) for part in child.childNodes
    ).strip()
    try:
        return convert(text) if pattern.fullmatch(text) else None
    except ValueError:
        return None


def parse_response_body(body):
    """Return the status and parsed bars of a response body."""
    if body is None or body.startswith("INVALID"):
        return "failed", []
    if len(body) <= 100:
        return "short", []
    try:
        root = minidom.parseString(body).documentElement
    except ExpatError:
        return "malformed", []
    bars = [
        (
            quote.getAttribute("Symbol").strip() or None,
            *(parse_quote_field(quote, tag) for tag in FIELD_PARSERS),
        )
        for results in children(root, "results")
        for quote in children(results, "quote")
    ]
    return "good" if bars else "no_quotes", bars


def responses(spark, data_dir):
    """Return each response with its status and bars, oldest first."""
    df = read_table(spark, data_dir, "quote_responses").orderBy(
        "fetched_at", "response_id"
    )
    return [(row, *parse_response_body(row.body)) for row in df.collect()]


def read_stored_bars(spark, data_dir):
    return [
        row[1:9]
        for row in read_table(spark, data_dir, "daily_bars").orderBy("bar_id").collect()
    ]


def test_ingest_returns_all_quotes_from_valid_responses(spark, tables):
    expected = [
        (*row[:3], *bar) for row, _, bars in responses(spark, tables) for bar in bars
    ]
    assert_same_rows(history.history_ingest(spark, tables).collect(), expected)


def test_failure_report_counts_each_status(spark, tables):
    counts = defaultdict(Counter)
    for row, status, _ in responses(spark, tables):
        counts[row.start_date, row.end_date][status] += 1
    statuses = ["failed", "short", "malformed", "no_quotes", "good"]
    expected = [
        (*window, n.total(), *(n[name] for name in statuses))
        for window, n in counts.items()
    ]
    assert_same_rows(history.fetch_failure_report(spark, tables).collect(), expected)


def test_refetch_requests_only_pending_symbols(spark, tables, as_if_large):
    failed = defaultdict(set)
    succeeded = defaultdict(set)
    for row, status, _ in responses(spark, tables):
        outcome = succeeded if status in ("good", "no_quotes") else failed
        outcome[row.start_date, row.end_date].update(set(row.symbols) - {None})
    expected = []
    for window in failed:
        pending = sorted(failed[window] - succeeded[window])
        chunks = [pending[start : start + 8] for start in range(0, len(pending), 8)]
        expected += [
            (*window, n, ",".join(chunk), len(chunk)) for n, chunk in enumerate(chunks)
        ]
    assert_same_rows(history.refetch_plan(spark, tables).collect(), expected)


def test_upsert_keeps_latest_fetched_quote(spark, tables):
    stored = {bar[:2]: bar for bar in read_stored_bars(spark, tables)}
    fetched = {bar[:2]: bar for _, _, bars in responses(spark, tables) for bar in bars}

    def get_outcome(key, bar):
        if key not in stored:
            return "inserted"
        return "kept" if repr(tuple(stored[key])) == repr(tuple(bar)) else "updated"

    merged = {**stored, **fetched}
    expected = [
        (*bar, get_outcome(key, bar)) for key, bar in merged.items() if None not in key
    ]
    assert_same_rows(history.bar_history_upsert(spark, tables).collect(), expected)


def test_snapshot_uses_latest_valid_bar(spark, tables):
    candidates = [(bar, False) for bar in read_stored_bars(spark, tables)]
    candidates += [
        (bar, True) for _, _, bars in responses(spark, tables) for bar in bars
    ]
    snapshot = {}
    for (symbol, day, _, high, low, _, volume, _), is_fetched in candidates:
        if None in (symbol, day, high, low, volume) or not math.isfinite(high + low):
            continue
        if symbol not in snapshot or day >= snapshot[symbol][1]:
            snapshot[symbol] = (symbol, day, -1, (high + low) / 2, volume, is_fetched)
    assert_same_rows(
        live.stream_seed_refresh(spark, tables).collect(), snapshot.values()
    )


def test_merge_is_idempotent(spark, odd_dir, tmp_path):
    stored = jobs.init_history_table(
        read_table(spark, odd_dir, "daily_bars"), f"{tmp_path}/history"
    )
    fetched = read_table(spark, odd_dir, "quote_responses")
    first_run = jobs.merge_responses(stored, fetched, f"{tmp_path}/first").collect()
    rerun = jobs.merge_responses(stored, fetched, f"{tmp_path}/again").collect()
    assert {row.outcome for row in first_run} == {"kept", "updated", "inserted"}
    assert_same_rows(rerun, [(*row[:-1], "kept") for row in first_run])


def test_merge_and_snapshot_quarantine_invalid_records(spark, odd_dir, tmp_path):
    daily_bars, fetched = (
        read_table(spark, odd_dir, n) for n in ("daily_bars", "quote_responses")
    )
    jobs.merge_responses(
        jobs.init_history_table(daily_bars, f"{tmp_path}/bars"), fetched, str(tmp_path)
    )
    playback = Playback(spark, str(tmp_path), cuts=[])
    stream = playback.table("responses", fetched)
    playback.run(market.start_snapshot_refresh, stream, daily_bars, f"{tmp_path}/live")

    parsed = responses(spark, odd_dir)
    rejected = [
        (row[0], row.body, s) for row, s, _ in parsed if s not in ("good", "no_quotes")
    ]
    null_keys = [
        (row[0], *bar[:2]) for row, _, bars in parsed for bar in bars if None in bar[:2]
    ]
    for folder, columns, expected in [
        ("rejected", ["body", "status"], rejected),
        ("live/rejected", ["body", "status"], rejected),
        ("keyless", ["symbol", "trade_date"], null_keys),
    ]:
        quarantined = spark.read.parquet(f"{tmp_path}/{folder}").select(
            "response_id", *columns
        )
        assert expected
        assert_same_rows(quarantined.collect(), expected)


def test_pending_requests_exclude_successful_retries_across_folders(
    spark, larger_dir, tmp_path
):
    fetched = read_table(spark, larger_dir, "quote_responses")
    for half in (0, 1):
        jobs.ingest_responses(
            fetched.filter(f"response_id % 2 = {half}"), f"{tmp_path}/{half}"
        )
    pending = jobs.get_pending_requests(
        spark, [f"{tmp_path}/0", f"{tmp_path}/1"]
    ).collect()
    expected = history.refetch_plan(spark, larger_dir).drop("n_symbols").collect()
    assert_same_rows([(*row[:3], ",".join(row.symbols)) for row in pending], expected)


def test_refetch_prefers_later_window_and_quarantines_failures(spark, tmp_path):
    day, first, second, third = (date(2015, 1, n) for n in (9, 1, 2, 3))
    bars = table(
        spark, "daily_bars", [(0, symbol, day, *[None] * 4, 1) for symbol in "AZ"]
    )
    stored = jobs.init_history_table(bars, f"{tmp_path}/history")
    plan = spark.createDataFrame(
        [(0, start, day, ["A", "B"]) for start in (first, second, third)],
        "chunk_no BIGINT, start_date DATE, end_date DATE, symbols ARRAY<STRING>",
    )

    def fetcher(request):
        if request["start_date"] == third:
            raise TimeoutError
        bar = f"<Date>{day}</Date><Volume>{request['start_date'].day}</Volume>"
        quotes = "".join(
            f'<quote Symbol="{name}">{bar}</quote>' for name in request["symbols"]
        )
        return f"<query><results>{quotes}</results></query>"

    merged = jobs.refetch_and_merge(stored, plan, fetcher, f"{tmp_path}/first")
    expected = [("A", 2, "updated"), ("B", 2, "inserted"), ("Z", 1, "kept")]
    assert collect_sorted_rows(merged, "symbol", "volume", "outcome") == expected
    failed = spark.read.parquet(f"{tmp_path}/first/rejected/start_date={third}")
    assert collect_sorted_rows(failed, "body") == [("INVALID,A,B",)]
    rerun = jobs.refetch_and_merge(stored, plan, fetcher, f"{tmp_path}/again")
    assert collect_sorted_rows(rerun, "outcome") == [("kept",)] * 3


def test_backfill_sends_each_request_once_and_partitions_failures_by_window(
    spark, tmp_path
):
    listings = [(n, "main", f"{'ABCDEFGHIJ'[n]}|Company") for n in range(10)]
    master = symbols.parse_listing_lines(table(spark, "listing_lines", listings))
    plan = requests.plan_backfill(master, requests.half_years([2014], overlap=False))
    call_log = tmp_path / "calls"

    def fetcher(request):
        with call_log.open("a") as log:
            log.write(f"{request['chunk_no']} {request['start_date']}\n")
        if (request["chunk_no"], request["start_date"].month) == (1, 7):
            raise TimeoutError
        quote = f"<Date>{request['end_date']}</Date><High>NaN</High><Volume>7</Volume>"
        symbol = request["symbols"][0]
        return f'<query><results><quote Symbol="{symbol}">{quote}</quote></results></query>'

    stored = jobs.backfill(plan, fetcher, str(tmp_path))

    assert collect_sorted_rows(stored, "symbol", "start_date", "volume") == [
        ("A", date(2014, 1, 1), 7),
        ("A", date(2014, 7, 1), 7),
        ("I", date(2014, 1, 1), 7),
    ]
    assert sorted(Counter(call_log.read_text().splitlines()).values()) == [1, 1, 1, 1]
    assert read_output_lines(tmp_path / "bars" / "start_date=2014-07-01") == [
        "A,2014-12-31,,NaN,,,7,"
    ]
    assert [path.name for path in tmp_path.glob("rejected/start*")] == [
        "start_date=2014-07-01"
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/rejected"), "body") == [
        ("INVALID,I,J",)
    ]
