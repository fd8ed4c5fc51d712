"""Tests for physical plan properties that matter at scale, and for empty input tables."""

import re

import pytest

from tests.odd_tables import write_tables
from tests.support import collect_sorted_rows, table
from tickbell.operators import crossings
from tickbell.operators.ordering import aggregate_earlier
from tickbell.queries import alerts, feeds, history, live, portfolios, signals
from tickbell.session import overriding

UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]


def by_name(query):
    return query.__name__


@pytest.fixture
def plan_of(spark, capsys):
    """Capture a DataFrame's physical plan, with AQE disabled so reuse shows before execution."""

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield explain


@pytest.mark.parametrize(
    "query",
    [
        alerts.security_alerts,
        alerts.holdoff_alerts,
        alerts.rule_states,
        portfolios.portfolio_values,
    ],
    ids=by_name,
)
def test_ticks_are_scanned_once_and_aggregated_before_shuffle(
    spark, data_dir, plan_of, as_if_large, query
):
    plan = plan_of(query(spark, data_dir))
    assert plan.count("/ticks.parquet]") == 1
    assert "partial_min(struct(tick_time" in plan
    assert not [name for name in UNSCALABLE_OPERATORS if name in plan]


def test_only_salt_counts_of_skewed_keys_are_broadcast_above_size_limit(
    spark, data_dir, plan_of, as_if_large
):
    plan = plan_of(alerts.alerts_latest_tick(spark, data_dir))
    broadcasts = re.findall(r"\) BroadcastExchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert {re.sub(r"#\w+", "", columns) for columns in broadcasts} == {"symbol, lanes"}


@pytest.mark.parametrize("query", [feeds.tick_preview, feeds.top_movers], ids=by_name)
def test_top_n_limit_is_applied_before_shuffle_by_batch(
    spark, data_dir, plan_of, query
):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query(spark, data_dir)))


def test_history_jobs_prune_columns_and_push_down_filters(spark, data_dir, plan_of):
    plan = plan_of(signals.smoothed_volatility(spark, data_dir))
    assert (
        "struct<bar_id:bigint,symbol:string,trade_date:date,adj_close:double>" in plan
    )
    assert "PushedFilters: [IsNotNull(symbol), IsNotNull(trade_date)]" in plan


def test_ticks_are_sorted_only_when_batch_summary_is_inconclusive(spark, monkeypatch):
    sort_inputs = []

    def spy(df, *args, **kwargs):
        sort_inputs.append(df)
        return aggregate_earlier(df, *args, **kwargs)

    monkeypatch.setattr(crossings, "aggregate_earlier", spy)
    prices = {
        ("CROSSES", 0): [9.0, 11.0, 9.0, 11.0],
        ("CROSSES", 1): [8.0, 9.0],
        ("ABOVE", 0): [11.0, 12.0],
        ("UNWATCHED", 0): [9.0, 11.0],
    }
    trades = [(*key, price) for key, series in prices.items() for price in series]
    ticks = [
        (n, batch, n, symbol, price, 1)
        for n, (symbol, batch, price) in enumerate(trades)
    ]
    watched = enumerate(["CROSSES", "ABOVE"])
    rules = [(n, 0, n, None, symbol, 0, ">", "P", 10.0) for n, symbol in watched]
    missed = crossings.count_missed_crossings(
        table(spark, "ticks", ticks), table(spark, "alert_rules", rules)
    )
    assert collect_sorted_rows(missed) == [
        ("ABOVE", 1, 1, 1, 0),
        ("CROSSES", 0, 0, 2, 2),
    ]
    assert (
        collect_sorted_rows(sort_inputs[0], "symbol", "batch_no")
        == [("CROSSES", 0)] * 4
    )


@pytest.mark.parametrize(
    "query",
    [
        history.bar_history_upsert,
        feeds.intraday_tick_upsample,
        feeds.tick_feed_publish,
        portfolios.nested_portfolio_values,
        alerts.alert_replay,
        signals.symbol_clusters,
        signals.volume_forecast,
        signals.rule_firing_model,
        live.live_notifications,
    ],
    ids=by_name,
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path, {})).collect() == []
