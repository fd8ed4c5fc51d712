"""Tests for sketch and model accuracy against exact results and held-out data."""

import math
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tests.odd_tables import write_tables
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, table
from tickbell.functions.fields import RULE_LAYOUT
from tickbell.operators import models
from tickbell.queries import alerts, alerts_sql, feeds, live, signals
from tickbell.queries.feeds_sql import COMPLETE_TICKS
from tickbell.queries.history_sql import DEDUPLICATED_BARS
from tickbell.queries.portfolios_sql import HOLDINGS
from tickbell.sources.tables import read_table


@pytest.fixture(params=["odd_dir", "larger_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    statement = f"""
        SELECT symbol, list(price ORDER BY price), list(volume ORDER BY volume)
        FROM ({COMPLETE_TICKS})
        WHERE tick_time >= 0 AND isfinite(price) AND price > 0 AND volume > 0 GROUP BY symbol"""
    exact = {symbol: rest for symbol, *rest in run_sql(statement, tables).fetchall()}
    rows = signals.threshold_quantiles(spark, tables).collect()
    assert sorted(row.symbol for row in rows) == sorted(exact)
    for symbol, n, *estimates in rows:
        prices, volumes = exact[symbol]
        assert n == len(prices)
        quantile_specs = [
            (0.05, prices),
            (0.5, prices),
            (0.95, prices),
            (0.99, volumes),
        ]
        for (quantile, values), estimate in zip(quantile_specs, estimates):
            ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
            assert any(abs(rank - quantile * n) <= 0.005 * n + 1 for rank in ranks)


def test_audience_has_exact_rule_counts_and_approximate_recipient_counts(spark, tables):
    statement = f"""
        WITH rules AS ({alerts_sql.RULE_REGISTRY})
        SELECT symbol, count(*), count(DISTINCT lower(trim(email))) FROM (
            SELECT symbol, entry_id, email FROM rules
            UNION SELECT h.symbol, entry_id, email FROM rules r
            JOIN ({HOLDINGS}) h ON portfolio = r.symbol
        ) GROUP BY symbol ORDER BY symbol"""
    exact = run_sql(statement, tables).fetchall()
    rows = collect_sorted_rows(alerts.symbol_audience(spark, tables))
    assert [row[:2] for row in rows] == [row[:2] for row in exact]
    assert [row[2] for row in rows] == pytest.approx(
        [row[2] for row in exact], rel=0.05
    )


def test_hot_symbols_finds_heavy_hitters_within_error_bounds(spark, larger_dir):
    statement = (
        "SELECT symbol, count(*) FROM ticks WHERE symbol IS NOT NULL GROUP BY symbol"
    )
    exact = dict(run_sql(statement, larger_dir).fetchall())
    total = sum(exact.values())
    rows = live.stream_hot_symbols(spark, larger_dir).collect()
    assert {row.symbol for row in rows} >= {
        name for name, n in exact.items() if n >= total / 100
    }
    for symbol, estimate, n_total in rows:
        assert n_total == total
        assert exact[symbol] >= total / 200
        assert abs(exact[symbol] - estimate) <= total / 400


def test_upsampled_backtest_matches_replay_of_upsampled_ticks(spark, odd_dir, tmp_path):
    upsampled_df = feeds.intraday_tick_upsample(spark, odd_dir).selectExpr(
        "tick_time AS tick_id",
        "tick_time div 1000",
        "tick_time",
        "symbol",
        "price",
        "volume",
    )
    rules_df = alerts.rule_registry(spark, odd_dir).selectExpr(
        "entry_id", "0", *RULE_LAYOUT
    )
    portfolios_df = read_table(spark, odd_dir, "portfolios").withColumn(
        "batch_no", lit(0)
    )
    rows_by_table = {
        "ticks": upsampled_df.collect(),
        "alert_rules": rules_df.collect(),
        "portfolios": portfolios_df.collect(),
    }
    columns = [
        "symbol",
        "rule_id",
        "n_observations",
        "n_firings",
        "active",
        "last_fired_batch",
    ]
    statement = f"SELECT {', '.join(columns)} FROM ({alerts_sql.RULE_STATES})"
    expected = run_sql(statement, write_tables(tmp_path, rows_by_table)).fetchall()
    assert_same_rows(
        alerts.upsampled_rule_backtest(spark, odd_dir).select(columns).collect(),
        expected,
    )


def compute_inertia(points, labels):
    return sum(
        ((points[labels == c] - points[labels == c].mean(0)) ** 2).sum()
        for c in set(labels)
    )


def lloyd_kmeans(points, seed):
    centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
    for _ in range(50):
        labels = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
        centroids = np.array([points[labels == c].mean(0) for c in set(labels)])
    return labels


def test_cluster_inertia_is_close_to_best_reference_kmeans_run(spark, tables):
    statement = f"""
        SELECT symbol, avg(ln(adj_close)), avg(ln(volume)), stddev_samp(change) FROM (
            SELECT *, ln(adj_close / lag(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date))
                AS change
            FROM ({DEDUPLICATED_BARS}) WHERE isfinite(adj_close) AND adj_close > 0 AND volume > 0
        ) GROUP BY symbol HAVING count(*) >= 20"""
    rows = collect_sorted_rows(signals.symbol_clusters(spark, tables))
    assert_same_rows([row[:4] for row in rows], run_sql(statement, tables).fetchall())

    points, labels = np.array([row[1:4] for row in rows]), np.array(
        [row[4] for row in rows]
    )
    points = (points - points.mean(0)) / points.std(0)
    assert set(labels) == {0, 1, 2, 3}
    assert compute_inertia(points, labels) <= 1.2 * min(
        compute_inertia(points, lloyd_kmeans(points, n)) for n in range(50)
    )

    repartitioned_df = read_table(spark, tables, "daily_bars").repartition(7)
    assert collect_sorted_rows(
        models.cluster_symbols(repartitioned_df), "symbol", "cluster_no"
    ) == [row[::4] for row in rows]


def test_volume_forecast_outperforms_previous_day_baseline(spark, tables):
    statement = f"""
        SELECT symbol, trade_date, ln(volume), lag(ln(volume)) OVER w
        FROM ({DEDUPLICATED_BARS}) WHERE volume > 0
        WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
        QUALIFY row_number() OVER w > 5 AND dense_rank() OVER (ORDER BY trade_date DESC) <= 20"""
    rows = signals.volume_forecast(spark, tables).collect()
    assert_same_rows([row[:4] for row in rows], run_sql(statement, tables).fetchall())
    actual, baseline, predicted = zip(*(row[2:] for row in rows))
    assert math.dist(actual, predicted) <= 0.95 * math.dist(actual, baseline)


@pytest.mark.parametrize("n_examples, most_error", [(1, math.inf), (99, 0.1)])
def test_volume_forecast_fits_small_training_sets(spark, n_examples, most_error):
    days = [date(2014, 1, 1) + timedelta(n) for n in range(5 + n_examples + 20)]
    rows = [
        (n, "AAA", day, *[1.0] * 4, int(1e6 * 1.05**n)) for n, day in enumerate(days)
    ]
    forecast = models.forecast_volume(table(spark, "daily_bars", rows)).collect()
    actual, baseline, predicted = zip(*(row[2:] for row in forecast))
    assert math.dist(actual, predicted) < most_error * math.dist(actual, baseline)


def test_volume_forecast_has_no_target_leakage(spark, data_dir):
    bars_df = read_table(spark, data_dir, "daily_bars")
    last_day = bars_df.agg(F.max("trade_date")).first()[0]
    perturbed_df = bars_df.withColumn(
        "volume", expr(f"volume * IF(trade_date = '{last_day}', 50, 1)")
    )
    before_df, after_df = (
        models.forecast_volume(df).drop("log_volume") for df in (bars_df, perturbed_df)
    )
    assert collect_sorted_rows(before_df) == collect_sorted_rows(after_df)


def test_firing_model_scores_initially_false_rules(spark, odd_dir):
    statement = f"""
        SELECT symbol, rule_id, bool_or(fires), rule_id % 5 = 0 FROM ({alerts_sql.SECURITY_EVALUATIONS})
        WHERE op IN ('<', '>') AND field IN ('P', 'V') AND isfinite(threshold)
        GROUP BY symbol, rule_id HAVING NOT arg_min(holds, batch_no)"""
    rows = signals.rule_firing_model(spark, odd_dir).collect()
    assert_same_rows([row[:4] for row in rows], run_sql(statement, odd_dir).fetchall())
    assert all(0 <= row.probability <= 1 for row in rows)


def test_firing_model_meets_holdout_auc_threshold_and_is_deterministic(
    spark, larger_dir
):
    rows = collect_sorted_rows(signals.rule_firing_model(spark, larger_dir))
    scores = defaultdict(list)
    for _, _, fired, held_out, probability in rows:
        scores[fired, held_out].append(probability)
    margins = np.subtract.outer(scores[True, True], scores[False, True])
    assert (np.sign(margins).mean() + 1) / 2 >= 0.8
    assert collect_sorted_rows(signals.rule_firing_model(spark, larger_dir)) == rows
