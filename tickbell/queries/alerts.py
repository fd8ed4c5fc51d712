"""Queries for the alerts of a stored session and for analyzing the underlying rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickbell.operators import alerts, bars, crossings, feed_quality, risk, rule_insight
from tickbell.operators.ordering import expand_range
from tickbell.operators.portfolios import net_holdings
from tickbell.operators.rules import build_registry
from tickbell.operators.upsample import upsample
from tickbell.plans import replay
from tickbell.plans.replay import SESSION_TABLES, read_session
from tickbell.queries.feeds import UPSAMPLED_TICKS_PER_BAR_LINE, batch_ticks
from tickbell.sources.scratch import create_scratch_folder
from tickbell.sources.tables import read_table

ALERT_COLUMNS = [
    "symbol",
    "rule_id",
    "batch_no",
    "email",
    "op",
    "field",
    "threshold",
    "observed",
]
COOLDOWN_ALERT_COLUMNS = [
    "symbol",
    "rule_id",
    "batch_no",
    "email",
    "delay_ms",
    "observed",
]
# A stored session has no date. Exports start it at 2015-02-17 14:30 UTC, the first market open
# after the latest bars.
SESSION_START_MS = 1_424_183_400_000


def rule_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rules in effect, keeping the first definition for each symbol and rule id."""
    return build_registry(read_table(spark, data_dir, "alert_rules"))


def instrument_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the security ticks and portfolio values that rules are evaluated on in each batch."""
    observations = read_session(spark, data_dir).observations()
    per_batch = expand_range(observations, "batch_no", "until", "batch_no")
    return per_batch.select("symbol", "batch_no", "price", "volume", "is_portfolio")


def security_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the price and volume rules that fired on securities, with the batch of each firing."""
    evaluations = alerts.evaluate_security_rules(
        *_read_ticks_and_rules(spark, data_dir)
    )
    return alerts.detect_firings(evaluations).select(ALERT_COLUMNS)


def alert_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a session and write all security and portfolio alerts, partitioned by batch."""
    folder = f"{create_scratch_folder(spark, 'replay')}/firings"
    return replay.write_firings(read_session(spark, data_dir), folder).select(
        ALERT_COLUMNS
    )


def alerts_latest_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a session using each batch's latest tick instead of its earliest."""
    session = read_session(spark, data_dir, pick="latest")
    return alerts.detect_firings(session.tests()).select(ALERT_COLUMNS)


def alert_replay_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify matching, missed and spurious alerts in the legacy service, which drops holdings."""
    full_session = read_session(spark, data_dir)
    legacy_session = read_session(
        spark, data_dir, unpriced="drop", late_holders="ignore"
    )
    return alerts.compare_firings(
        alerts.detect_firings(full_session.tests()),
        alerts.detect_firings(legacy_session.tests()),
    )


def fired_alert_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a session's alerts as the parenthesized text lines that the line mailer consumes."""
    folder = f"{create_scratch_folder(spark, 'export')}/fired"
    return replay.write_fired_lines(
        read_session(spark, data_dir), folder, SESSION_START_MS
    )


def holdoff_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a session with each rule's cooldown to debounce alerts on oscillating prices."""
    return alerts.debounce_firings(read_session(spark, data_dir).tests()).select(
        COOLDOWN_ALERT_COLUMNS
    )


def rule_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's end-of-session state: whether it is active and when it last fired."""
    return alerts.get_final_states(read_session(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration and most extreme observed value of each threshold breach."""
    return alerts.find_breach_episodes(read_session(spark, data_dir).tests())


def recipient_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one alert digest per recipient and 30-second window to an outbox table."""
    outbox_folder = f"{create_scratch_folder(spark, 'digests')}/outbox"
    return replay.write_digests(read_session(spark, data_dir), outbox_folder)


def dead_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rule entries that can never fire, with the reason for each."""
    tables = (read_table(spark, data_dir, name) for name in SESSION_TABLES)
    return rule_insight.dead_entries(*tables)


def portfolio_alert_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each portfolio value alert to the holding whose value changed most."""
    return rule_insight.largest_moves(read_session(spark, data_dir))


def symbol_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many recipients a move in each symbol affects, including via portfolios."""
    portfolio_entries = read_table(spark, data_dir, "portfolios")
    return rule_insight.audience(rule_registry(spark, data_dir), portfolio_entries)


def price_shock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the alerts that a 10% price drop in any single security would trigger."""
    holdings = net_holdings(read_table(spark, data_dir, "portfolios"))
    return risk.shock_alerts(
        holdings, batch_ticks(spark, data_dir), rule_registry(spark, data_dir)
    )


def missed_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the threshold crossings that each rule misses by evaluating one tick per batch."""
    return crossings.count_missed_crossings(*_read_ticks_and_rules(spark, data_dir))


def alert_detection_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time from the first tick that satisfies a rule to its first alert."""
    return crossings.detection_lag(*_read_ticks_and_rules(spark, data_dir))


def bad_print_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers (bad prints) and count the false alerts that each one triggered."""
    return feed_quality.find_price_outliers(*_read_ticks_and_rules(spark, data_dir))


def rule_backtest_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every rule against its symbol's full daily history."""
    daily_bars = read_table(spark, data_dir, "daily_bars")
    return rule_insight.backtest_daily(rule_registry(spark, data_dir), daily_bars)


def upsampled_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest rules and portfolios on upsampled ticks in batches of 1,000; one row per rule."""
    bar_lines = read_table(spark, data_dir, "bar_lines")
    n_ticks = UPSAMPLED_TICKS_PER_BAR_LINE * bar_lines.count()
    return rule_insight.backtest_intraday(
        upsample(bars.get_opening_bars(bars.parse_lines(bar_lines)), n_ticks),
        read_table(spark, data_dir, "alert_rules"),
        read_table(spark, data_dir, "portfolios"),
    )


def _read_ticks_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ticks"), rule_registry(spark, data_dir)
