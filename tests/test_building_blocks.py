"""Tests for salted joins, distributed ordering, keyed tables and text functions."""

import math
import random
import struct
from datetime import date, timedelta
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.support import INF, assert_same_rows, collect_sorted_rows, table
from tickbell.functions import fields
from tickbell.functions.text import percent_encode, shortest_decimal
from tickbell.operators import ordering, signals, skew
from tickbell.sources import change_log, scratch
from tickbell.sources.change_log import KeyedTable


def evaluate_expression(spark, dtype, values, expression):
    df = spark.createDataFrame(list(enumerate(values)), f"n INT, x {dtype}")
    return [value for _, value in sorted(df.select("n", expression).collect())]


@pytest.fixture
def crowd(spark):
    """Return a skewed DataFrame: 50% one hot key, 25% null keys and 25% unique keys."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id END AS key"
    return spark.range(4000).selectExpr("id", key_expr)


def largest_partition_share(df):
    sizes = [
        size
        for (size,) in collect_sorted_rows(
            df.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    return max(sizes) / sum(sizes)


def test_fan_out_join_matches_inner_join_without_partition_skew(
    spark, crowd, as_if_large
):
    series_df = spark.range(6000).selectExpr("id div 3 AS key", "id % 3 AS time")
    joined_df = skew.fan_out_join(crowd, series_df, "key", "time")
    assert collect_sorted_rows(joined_df, "id", "time") == collect_sorted_rows(
        crowd.join(series_df, "key"), "id", "time"
    )
    assert (
        largest_partition_share(joined_df)
        < 0.5
        < largest_partition_share(crowd.join(series_df, "key"))
    )


def test_lookup_join_matches_left_join_without_partition_skew(
    spark, crowd, as_if_large
):
    lookup_df = spark.range(2000).selectExpr("id AS key", "-id AS fact")
    joined_df = skew.lookup_join(crowd, lookup_df, "key")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        crowd.join(lookup_df, "key", "left")
    )
    assert (
        largest_partition_share(joined_df)
        < 0.5
        < largest_partition_share(crowd.join(lookup_df, "key", "left"))
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark, as_if_large):
    df = spark.range(1000).selectExpr("id * 7919 % 1000 AS x")
    assert collect_sorted_rows(ordering.add_row_numbers(df, ["x"], "n")) == [
        (n, n) for n in range(1000)
    ]


@pytest.mark.parametrize(
    ("how", "step", "first"), [("sum", None, 0), ("min", min, None), ("max", max, None)]
)
def test_running_aggregates_span_range_partitions(spark, as_if_large, how, step, first):
    rng = random.Random(0)
    groups = {
        name: [rng.randint(-999, 999) for _ in range(n)]
        for name, n in zip("abc", (3, 400, 1))
    }
    rows = [
        (name, n, value)
        for name, values in groups.items()
        for n, value in enumerate(values)
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "name STRING, n INT, value INT"
    )
    result_df = ordering.aggregate_earlier(df, ["name"], ["n"], how, "value", "earlier")
    expected = [
        (name, n, earlier)
        for name, values in groups.items()
        for n, earlier in enumerate([first, *accumulate(values[:-1], step)])
    ]
    assert collect_sorted_rows(result_df, "name", "n", "earlier") == expected


def test_ranges_expand_across_blocks(spark):
    ranges_df = spark.createDataFrame(
        [(-1, 25_000), (5, 4)], "first BIGINT, last BIGINT"
    )
    expanded_df = ordering.expand_range(ranges_df, "first", "last", "n")
    assert collect_sorted_rows(expanded_df, "n") == [(n,) for n in range(-1, 25_001)]


def test_smoothed_volatility_matches_untruncated_ewma(spark):
    rng = random.Random(0)
    closes = [rng.uniform(1, 2) for _ in range(20_000)]
    start = date(1950, 1, 1)
    bars = [
        (
            n,
            "AAA",
            start + timedelta(n),
            None,
            None,
            None,
            None,
            None,
            close,
            start,
            start,
        )
        for n, close in enumerate(closes)
    ]
    squared_returns = [
        math.log(curr / prev) ** 2 for prev, curr in zip(closes, closes[1:])
    ]
    expected = [
        math.sqrt(v)
        for v in accumulate(squared_returns, lambda acc, x: 0.94 * acc + 0.06 * x)
    ]
    result_df = signals.smoothed_volatility(table(spark, "daily_bars", bars)).orderBy(
        "trade_date"
    )
    assert [row.volatility for row in result_df.collect()] == pytest.approx(
        expected, rel=1e-11
    )


def test_large_constant_price_does_not_cross_moving_average(spark):
    days = [date(2014, 1, 1) + timedelta(n) for n in range(21)]
    prices = [1.1e23 * (1 + n / 7) for n in range(20)]
    rows = [
        (0, str(price), day, *[1.0] * 4, 1, price) for price in prices for day in days
    ]
    assert (
        signals.moving_average_crossings(table(spark, "daily_bars", rows)).collect()
        == []
    )


def test_keyed_table_compacts_and_deletes_only_versions_it_wrote(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(change_log, "MAX_PARTS", 2)

    def open_table():
        return KeyedTable(spark, str(tmp_path), "key INT, value INT", ["key"])

    def make_row_df(key, value):
        return spark.sql(f"SELECT {key} AS key, {value} AS value")

    open_table().upsert(make_row_df(9, 0), 0)
    keyed_table = open_table()
    for version in range(1, 8):
        assert keyed_table.upsert(make_row_df(version % 3, version), version)
    assert not keyed_table.upsert(make_row_df(1, -1), 7)

    assert collect_sorted_rows(keyed_table.read(), "key", "value") == [
        (0, 6),
        (1, 7),
        (2, 5),
        (9, 0),
    ]
    assert collect_sorted_rows(keyed_table.read(through=6), "key", "value") == [
        (0, 6),
        (1, 4),
        (2, 5),
        (9, 0),
    ]
    assert sorted(int(path.name.split("-")[0]) for path in tmp_path.iterdir()) == [
        0,
        4,
        5,
        6,
        6,
        7,
    ]


def test_scratch_folder_requires_shared_directory_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=context), "job"
        )


@pytest.mark.parametrize(
    ("read", "good", "bad"),
    [
        (
            fields.integer,
            {"+007": 7, str(-(2**63)): -(2**63)},
            [" 1", "1\n", "1.0", "٣", str(2**63)],
        ),
        (
            fields.number,
            {" 1e2 ": 100.0, ".5": 0.5, "-Infinity": -INF},
            ["1d", "inf", "\t1", ".", "0x1p3"],
        ),
        (
            fields.date,
            {"2016-02-29": date(2016, 2, 29)},
            ["2015-02-29", "2015-2-3", "2015", "2015-02-03 "],
        ),
    ],
)
def test_fields_are_parsed_strictly(spark, read, good, bad):
    values = [*good, *bad, "", None]
    assert evaluate_expression(spark, "STRING", values, read(col("x"))) == [
        good.get(x) for x in values
    ]


def test_percent_encode_preserves_only_ascii_alphanumerics_hyphens_and_parentheses(
    spark,
):
    (encoded,) = evaluate_expression(
        spark, "STRING", ['(a-Z9 +É"._*~%28)'], percent_encode(col("x"))
    )
    assert encoded == "(a-Z9%20%2B%C3%89%22%2E%5F%2A%7E%2528)"


def test_shortest_decimal_round_trips_with_fewest_digits(spark):
    cases = {
        100.0: "100.0",
        12_500_000.0: "1.25E7",
        0.001: "0.001",
        -0.0001: "-1.0E-4",
        2e23: "2.0E23",
    }
    assert evaluate_expression(spark, "DOUBLE", cases, shortest_decimal("x")) == list(
        cases.values()
    )

    rng = random.Random(0)
    values = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(2000)]
    values = [
        float(f"{x:.{rng.randrange(17)}e}") for x in values if 1e-300 < abs(x) < 1e300
    ]
    formatted = evaluate_expression(spark, "DOUBLE", values, shortest_decimal("x"))

    def count_digits(text):
        return len(text.lower().partition("e")[0].replace(".", "").strip("-0"))

    assert_same_rows(
        [(float(s), count_digits(s)) for s in formatted],
        [(x, count_digits(repr(x))) for x in values],
    )
