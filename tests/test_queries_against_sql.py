"""Check each named query's rows, column names and types against its reference SQL.

Each query runs on the stored tables, and on the edge-case tables with large-data plans forced.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql
from tickbell.queries import (
    alerts,
    alerts_sql,
    feeds,
    feeds_sql,
    history,
    history_sql,
    live,
    live_sql,
    portfolios,
    portfolios_sql,
    signals,
    signals_sql,
)
from tickbell.session import overriding

REFERENCE_SQL = {
    history.symbol_master_build: history_sql.SYMBOL_MASTER,
    history.symbol_coverage: history_sql.SYMBOL_COVERAGE,
    history.quote_request_plan: history_sql.REQUEST_PLAN,
    history.bar_file_load: history_sql.LOADED_BARS,
    history.latest_bars: history_sql.LATEST_BARS,
    history.bar_quality_audit: history_sql.BAR_QUALITY,
    history.history_gaps: history_sql.HISTORY_GAPS,
    feeds.seed_tick_snapshot: feeds_sql.OPENING_TICKS,
    feeds.tick_feed_publish: feeds_sql.PUBLISHED_TICKS,
    feeds.rule_submission_intake: feeds_sql.SUBMITTED_RULES,
    feeds.portfolio_submission_intake: feeds_sql.SUBMITTED_PORTFOLIOS,
    feeds.tick_feed_parse: feeds_sql.PARSED_TICKS,
    feeds.rule_feed_parse: feeds_sql.PARSED_RULES,
    feeds.portfolio_feed_parse: feeds_sql.PARSED_HOLDINGS,
    feeds.feed_quarantine: feeds_sql.REJECTED_LINES,
    feeds.tick_preview: feeds_sql.TICK_PREVIEW,
    feeds.batch_ticks: feeds_sql.EARLIEST_TICKS,
    feeds.tick_state_history: feeds_sql.TICK_STATES,
    feeds.top_movers: feeds_sql.TOP_MOVERS,
    feeds.feed_health: feeds_sql.FEED_HEALTH,
    portfolios.holding_admission: portfolios_sql.ADMITTED_HOLDINGS,
    portfolios.holding_repricings: portfolios_sql.REPRICINGS,
    portfolios.portfolio_values: portfolios_sql.PORTFOLIO_VALUES,
    portfolios.portfolio_values_legacy: portfolios_sql.LEGACY_VALUES,
    portfolios.portfolio_drawdown: portfolios_sql.DRAWDOWNS,
    portfolios.symbol_exposure: portfolios_sql.SYMBOL_EXPOSURE,
    portfolios.portfolio_month_end_values: portfolios_sql.MONTH_END_VALUES,
    portfolios.portfolio_value_at_risk: portfolios_sql.VALUE_AT_RISK,
    alerts.rule_registry: alerts_sql.RULE_REGISTRY,
    alerts.instrument_ticks: alerts_sql.INSTRUMENT_TICKS,
    alerts.security_alerts: alerts_sql.SECURITY_ALERTS,
    alerts.alert_replay: alerts_sql.SESSION_ALERTS,
    alerts.alerts_latest_tick: alerts_sql.LATEST_TICK_ALERTS,
    alerts.alert_replay_legacy: alerts_sql.LEGACY_ALERT_OUTCOMES,
    alerts.fired_alert_export: alerts_sql.FIRED_ALERT_LINES,
    alerts.holdoff_alerts: alerts_sql.COOLDOWN_ALERTS,
    alerts.rule_states: alerts_sql.RULE_STATES,
    alerts.alert_episodes: alerts_sql.ALERT_EPISODES,
    alerts.recipient_digest: alerts_sql.RECIPIENT_DIGESTS,
    alerts.dead_rules: alerts_sql.DEAD_RULES,
    alerts.portfolio_alert_drivers: alerts_sql.LARGEST_MOVES,
    alerts.price_shock_alerts: alerts_sql.SHOCK_ALERTS,
    alerts.missed_crossings: alerts_sql.MISSED_CROSSINGS,
    alerts.alert_detection_lag: alerts_sql.DETECTION_LAG,
    alerts.bad_print_alerts: alerts_sql.PRICE_OUTLIERS,
    alerts.rule_backtest_daily: alerts_sql.DAILY_BACKTEST,
    signals.split_events: signals_sql.SPLIT_EVENTS,
    signals.moving_average_alerts: signals_sql.MOVING_AVERAGE_CROSSINGS,
    signals.smoothed_volatility: signals_sql.SMOOTHED_VOLATILITY,
    signals.market_beta: signals_sql.MARKET_BETA,
    live.live_alerts: live_sql.FEED_ALERTS,
    live.live_alerts_restart: live_sql.RESTARTED_ALERTS,
    live.published_tick_alerts: live_sql.PUBLISHED_FILE_ALERTS,
    live.fired_file_mails: live_sql.FILE_EMAILS,
    live.stream_holdoff_alerts: alerts_sql.COOLDOWN_ALERTS,
    live.live_notifications: live_sql.FEED_EMAILS,
    live.opening_notifications: live_sql.OPENING_EMAILS,
    live.notification_outbox: live_sql.LINE_EMAILS,
    live.stream_portfolio_ticks: live_sql.PORTFOLIO_TICKS,
    live.stream_priced_holdings: live_sql.PRICED_HOLDINGS,
    live.stream_quote_board: live_sql.QUOTE_BOARD,
    live.stream_tick_dedup: live_sql.CLEAN_TICKS,
    live.stream_intraday_bars: live_sql.INTRADAY_BARS,
    live.stream_tick_preview: feeds_sql.TICK_PREVIEW,
    live.stream_silent_symbols: live_sql.SILENCE_WARNINGS,
    live.stream_volume_surges: live_sql.VOLUME_SURGES,
}


def compare(spark, query, folder, settings):
    isolated_session = spark.newSession()
    with overriding(isolated_session, settings):
        return assert_matches_sql(
            query(isolated_session, folder), REFERENCE_SQL[query], folder
        )


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, odd_dir):
    """Run the selected comparisons in a thread pool, since each mostly waits on query planning."""
    inputs = {"stored": (data_dir, {}), "odd": (odd_dir, LARGE_DATA_SETTINGS)}
    selected = (
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    )
    pool = ThreadPoolExecutor(5)
    yield {
        (case["query"], case["tables"]): pool.submit(
            compare, spark, case["query"], *inputs[case["tables"]]
        )
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["stored", "odd"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query, tables):
    n_rows = comparisons[query, tables].result()
    # The edge-case tables are built so that every query returns at least one row.
    assert n_rows > 0 or tables == "stored"
