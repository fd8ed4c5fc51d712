"""Queries that run the streaming jobs by replaying stored tables into watched folders.

Unless it uses a processing-time trigger, a job is restarted for each increment of input, so all of
these queries also exercise checkpoint recovery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickbell.operators.feeds import FEEDS, union_as_events, parse_lines
from tickbell.operators.rules import build_registry
from tickbell.operators.ticks import get_max_batch_no
from tickbell.operators.volumes import baseline_volumes
from tickbell.plans import feeds as publishing
from tickbell.plans.replay import SESSION_TABLES, read_session, write_fired_lines
from tickbell.queries.alerts import (
    ALERT_COLUMNS,
    COOLDOWN_ALERT_COLUMNS,
    SESSION_START_MS,
)
from tickbell.session import run_concurrently
from tickbell.sources.scratch import materialize, create_scratch_folder
from tickbell.sources.tables import read_table
from tickbell.sources.text import watch_lines, write_lines
from tickbell.streaming import alerts, mailer, market, monitors, portfolios
from tickbell.streaming.playback import Playback, trickle_feeds
from tickbell.streaming.triggers import run_available_now


def live_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the three text feeds, value portfolios and emit an alert when a rule becomes true."""
    folder, playback, feed_folders = _prepare_text_feed_playback(spark, data_dir)
    playback.run(alerts.start_feed_alerts, spark, *feed_folders, folder, recorded=True)
    return alerts.read_firings(spark, folder).select(ALERT_COLUMNS)


def live_alerts_free_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert job on a two-second processing-time trigger while feeds arrive independently.

    Each tick batch is written as one file and processed as one batch. Rules and portfolios take
    effect from whichever trigger discovers them, so the alerts vary slightly between runs.
    """
    folder = create_scratch_folder(spark, "live")
    lines = read_table(spark, data_dir, "feed_lines")
    feed_folders = [f"{folder}/watched/{feed}" for feed in FEEDS]
    query = alerts.start_feed_alerts(spark, *feed_folders, folder)
    try:
        trickle_feeds(lines, f"{folder}/staged", f"{folder}/watched", pause_s=0.05)
        query.processAllAvailable()
    finally:
        query.stop()
    # Drain remaining input: a poll that started just before the last file arrived would miss it.
    run_available_now(alerts.start_feed_alerts, spark, *feed_folders, folder)
    return alerts.read_firings(spark, folder).select(*ALERT_COLUMNS, "fired_at")


def published_tick_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stored ticks in files of 1,000 and process the backlog, one batch per file."""
    folder = create_scratch_folder(spark, "live")
    ticks, rule_entries, portfolio_entries = (
        read_table(spark, data_dir, name) for name in SESSION_TABLES
    )
    playback = Playback(spark, folder, cuts=[])
    registration_streams = (
        playback.table(name, df.withColumn("batch_no", lit(0).cast("bigint")))
        for name, df in (
            ("rules", build_registry(rule_entries)),
            ("portfolios", portfolio_entries),
        )
    )
    publishing.publish_tick_files(ticks, f"{folder}/ticks")
    lines = watch_lines(spark, f"{folder}/ticks").withColumn("feed", lit("ticks"))
    events = parse_lines(lines).unionByName(
        union_as_events(None, *registration_streams)
    )
    playback.run(alerts.start_alerts, events, folder)
    firings = alerts.read_firings(spark, folder).select(ALERT_COLUMNS)
    return firings.withColumnRenamed("batch_no", "file_no")


def live_alerts_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the alert job mid-session and resume it without losing or duplicating alerts."""
    folder = create_scratch_folder(spark, "live")
    tables = {name: read_table(spark, data_dir, name) for name in SESSION_TABLES}
    playback = Playback(spark, folder, cuts=[get_max_batch_no(tables["ticks"]) // 2])
    events = union_as_events(*(playback.table(name, df) for name, df in tables.items()))
    playback.run(alerts.start_alerts, events, folder)
    # Restarting with no new input must be a no-op.
    run_available_now(alerts.start_alerts, events, folder)
    return alerts.read_firings(spark, folder).select(*ALERT_COLUMNS, "run_no")


def stream_holdoff_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming alert job with each rule's cooldown applied."""
    folder, playback, streams = _prepare_table_playback(
        spark, data_dir, *SESSION_TABLES
    )
    playback.run(alerts.start_alerts, union_as_events(*streams), folder, hold_off=True)
    return alerts.read_firings(spark, folder).select(COOLDOWN_ALERT_COLUMNS)


def live_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain the alert job and the mailer to turn the three text feeds into outbox emails."""
    folder, playback, feed_folders = _prepare_text_feed_playback(spark, data_dir)
    firings = alerts.watch_firings(spark, folder)
    for _ in playback.waves():
        run_available_now(
            alerts.start_feed_alerts, spark, *feed_folders, folder, recorded=True
        )
        run_available_now(mailer.start_mailer, firings, f"{folder}/mailer")
    return mailer.read_outbox(spark, f"{folder}/mailer").drop("observed")


def opening_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a session from submissions and the latest bars, and return the opening emails."""
    folder = create_scratch_folder(spark, "opening")
    tick_folder, rule_folder, portfolio_folder = (
        f"{folder}/watched/{feed}" for feed in FEEDS
    )
    submissions = read_table(spark, data_dir, "submissions")
    bar_lines = read_table(spark, data_dir, "bar_lines")
    publish_actions = [
        lambda: publishing.take_in_rules(
            submissions, rule_folder, f"{folder}/rule-ids"
        ),
        lambda: publishing.snapshot_opening_ticks(
            bar_lines, tick_folder, f"{folder}/bad-bars"
        ),
        lambda: publishing.take_in_portfolios(submissions, portfolio_folder),
    ]
    run_concurrently(spark, publish_actions)

    run_available_now(
        alerts.start_feed_alerts,
        spark,
        tick_folder,
        rule_folder,
        portfolio_folder,
        folder,
    )
    run_available_now(
        mailer.start_mailer, alerts.watch_firings(spark, folder), f"{folder}/mailer"
    )
    outbox = mailer.read_outbox(spark, f"{folder}/mailer")
    return outbox.select("rule_id", "recipient", "subject", "body", "observed")


def notification_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream fired-alert lines and write exactly one email per line to an outbox."""
    arrival_expr = "coalesce(try_cast(regexp_substr(folder, '[0-9]+') AS BIGINT), 0)"
    folder, playback, (lines,) = _prepare_table_playback(
        spark, data_dir, "firing_lines", arrival=arrival_expr
    )
    playback.run(mailer.start_line_mailer, lines, folder)
    return mailer.read_line_outbox(spark, folder)


def fired_file_mails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mailer on a previous session's fired-alert files, then restart it on a new export."""
    folder = create_scratch_folder(spark, "mail")
    input_folder = f"{folder}/fired"
    previous_lines = read_table(spark, data_dir, "firing_lines").filter(
        "line IS NOT NULL"
    )
    write_lines(previous_lines, col("line"), f"{input_folder}/earlier", ["folder"])
    run_available_now(mailer.start_file_mailer, spark, input_folder, folder)
    write_fired_lines(
        read_session(spark, data_dir), f"{input_folder}/exported", SESSION_START_MS
    )
    run_available_now(mailer.start_file_mailer, spark, input_folder, folder)
    return mailer.read_file_outbox(spark, folder).drop("file")


def stream_portfolio_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a synthetic tick for each portfolio whenever its value changes."""
    folder, playback, (ticks, entries) = _prepare_table_playback(
        spark, data_dir, "ticks", "portfolios"
    )
    playback.run(
        portfolios.start_portfolio_ticks,
        union_as_events(ticks, portfolios=entries),
        folder,
    )
    return portfolios.read_portfolio_ticks(spark, folder)


def stream_priced_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously mark each holding to its security's last known price."""
    folder, playback, (ticks, entries) = _prepare_table_playback(
        spark, data_dir, "ticks", "portfolios"
    )
    playback.run(
        portfolios.start_priced_holdings,
        union_as_events(ticks, portfolios=entries),
        folder,
    )
    return portfolios.read_priced_holdings(spark, folder)


def stream_quote_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the current tick for each symbol."""
    folder, playback, (ticks,) = _prepare_table_playback(spark, data_dir, "ticks")
    playback.run(market.start_quote_board, ticks, folder)
    return market.read_quote_board(spark, folder)


def stream_tick_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the tick stream and drop incomplete or excessively late ticks."""
    folder, playback, (ticks,) = _prepare_table_playback(spark, data_dir, "ticks")
    playback.run(market.start_tick_cleaning, ticks, folder)
    return market.read_clean_ticks(spark, folder)


def stream_intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the tick stream into ten-second bars, updating them when late ticks arrive."""
    folder, playback, (ticks,) = _prepare_table_playback(spark, data_dir, "ticks")
    playback.run(market.start_intraday_bars, ticks, folder)
    return market.read_intraday_bars(spark, folder)


def stream_seed_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the opening-tick snapshot as quote responses arrive."""
    folder, playback, (responses,) = _prepare_table_playback(
        spark, data_dir, "quote_responses", arrival="unix_millis(fetched_at)"
    )
    daily_bars = read_table(spark, data_dir, "daily_bars")
    playback.run(market.start_snapshot_refresh, responses, daily_bars, folder)
    return market.read_snapshot(spark, folder)


def stream_tick_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the first ten ticks of every batch as the batches arrive."""
    folder, playback, (ticks,) = _prepare_table_playback(spark, data_dir, "ticks")
    playback.run(monitors.start_tick_preview, ticks, folder)
    return monitors.read_tick_preview(spark, folder)


def stream_silent_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a stale-price warning when a symbol has no ticks for ten seconds."""
    folder, playback, (ticks,) = _prepare_table_playback(spark, data_dir, "ticks")
    playback.run(monitors.start_silence_warnings, ticks, folder)
    return monitors.read_silence_warnings(spark, folder)


def stream_volume_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once when a symbol's cumulative volume exceeds 10% of its baseline daily volume."""
    folder, playback, (ticks,) = _prepare_table_playback(spark, data_dir, "ticks")
    baselines = materialize(
        baseline_volumes(read_table(spark, data_dir, "daily_bars")), "usual-volumes"
    )
    playback.run(monitors.start_volume_surges, ticks, baselines, folder)
    return monitors.read_volume_surges(spark, folder)


def stream_hot_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the most frequent symbols (heavy hitters) in the tick feed with a fixed-size sketch."""
    folder, playback, (ticks,) = _prepare_table_playback(spark, data_dir, "ticks")
    playback.run(monitors.start_hot_symbols, ticks, folder)
    return monitors.read_hot_symbols(spark, folder)


def _prepare_table_playback(
    spark: SparkSession, data_dir: str, *names: str, arrival: str = "batch_no"
) -> tuple[str, Playback, list[DataFrame]]:
    """Return a new job folder, a playback spanning the first table, and one stream per table."""
    folder = create_scratch_folder(spark, "live")
    tables = [read_table(spark, data_dir, name) for name in names]
    playback = Playback.spanning(tables[0], folder, arrival)
    return (
        folder,
        playback,
        [playback.table(name, df) for name, df in zip(names, tables)],
    )


def _prepare_text_feed_playback(
    spark: SparkSession, data_dir: str
) -> tuple[str, Playback, list[str]]:
    """Return a new job folder, a playback of the raw feeds, and the three folders it writes to."""
    folder = create_scratch_folder(spark, "live")
    lines = read_table(spark, data_dir, "feed_lines")
    playback = Playback.spanning(lines, folder)
    return folder, playback, playback.text_feeds(lines)
