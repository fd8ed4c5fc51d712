"""Tests for the files written by the batch jobs."""

import math
import statistics

import pytest
from pyspark.errors import AnalysisException

from tests.support import read_output_lines, collect_sorted_rows, table
from tickbell.operators.alerts import detect_firings
from tickbell.plans import history
from tickbell.queries.feeds import intraday_tick_upsample
from tickbell.sources.tables import read_table

BAR_LINES = [
    "AAA,2015-12-31,1,900,800,1,5,1",
    "AAA,2016-01-04,10.5,12,10,11.5,500000,11.5",
    "PENNY,2016-01-04,,0.02,0.01,,3",
    "MINUS,2016-01-04,,-4,-6,,-90000",
    "ZERO,2016-01-04,,0,0,,0",
    "BAD,2016-02-30,1,1,1,1,1,1",
    None,
]


@pytest.fixture
def bar_lines(spark):
    return table(spark, "bar_lines", enumerate(BAR_LINES))


def parse_tick(line):
    time, symbol, price, volume = line.split(",")
    return repr((int(time), symbol, float(price), int(volume)))


def test_symbol_master_keeps_listing_order_and_is_never_overwritten(
    spark, tmp_path, as_if_large
):
    lines = ["ZZZ|Last|Q", "BBB", "CCC|", "DDD||x", "|Name", "E.W|Warrant", "ZZZ|Again"]
    listings = table(
        spark, "listing_lines", [(n, "main", line) for n, line in enumerate(lines)]
    )
    master = history.build_symbol_master(listings, f"{tmp_path}/master")
    assert read_output_lines(tmp_path) == [
        "ZZZ|Last",
        "DDD|",
        "|Name",
        "E.W|Warrant",
        "ZZZ|Again",
    ]
    read_back = [
        f"{row.symbol}|{row.company}" for row in master.orderBy("line_id").collect()
    ]
    assert read_back == read_output_lines(tmp_path)
    with pytest.raises(AnalysisException, match="already exists"):
        history.build_symbol_master(listings, f"{tmp_path}/master")


def test_bar_lines_without_symbol_or_date_are_quarantined(spark, bar_lines, tmp_path):
    assert history.load_bar_lines(bar_lines, str(tmp_path)).count() == 5
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/quarantine")) == [
        (5, BAR_LINES[5]),
        (6, None),
    ]


def test_upsampling_stored_bars_generates_twenty_ticks_per_line(spark, data_dir):
    total = 20 * read_table(spark, data_dir, "bar_lines").count()
    tick_counts = collect_sorted_rows(
        intraday_tick_upsample(spark, data_dir).groupBy("symbol").count(), "count"
    )
    assert set(tick_counts) == {(math.ceil(total / len(tick_counts)),)}
