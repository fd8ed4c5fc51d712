"""Queries that publish, parse and validate the tick, rule and portfolio feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickbell.operators import feed_quality, feeds, portfolios, ticks
from tickbell.plans import feeds as publishing
from tickbell.sources.scratch import create_scratch_folder
from tickbell.sources.tables import read_table, store

UPSAMPLED_TICKS_PER_BAR_LINE = 20


def seed_tick_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each symbol's opening tick from its latest daily bar."""
    folder = create_scratch_folder(spark, "snapshot")
    bar_lines = read_table(spark, data_dir, "bar_lines")
    return publishing.snapshot_opening_ticks(
        bar_lines, f"{folder}/ticks", f"{folder}/set-aside"
    )


def intraday_tick_upsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsample the latest daily bars into one ordered stream of intraday ticks."""
    bar_lines = read_table(spark, data_dir, "bar_lines")
    n_ticks = UPSAMPLED_TICKS_PER_BAR_LINE * bar_lines.count()
    return publishing.write_upsampled_ticks(
        bar_lines, n_ticks, f"{create_scratch_folder(spark, 'upsample')}/ticks"
    )


def tick_feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split stored ticks into ordered files of 1,000 and publish them to a watched folder."""
    return publishing.publish_tick_files(
        read_table(spark, data_dir, "ticks"), create_scratch_folder(spark, "feed")
    )


def rule_submission_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the next available ids to submitted rules and publish them to the rule feed."""
    folder = create_scratch_folder(spark, "intake")
    return publishing.take_in_rules(
        read_table(spark, data_dir, "submissions"),
        f"{folder}/rules",
        f"{folder}/rule-ids",
        registered=read_table(spark, data_dir, "alert_rules"),
    )


def portfolio_submission_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode submitted portfolios and publish them to the portfolio feed."""
    submissions = read_table(spark, data_dir, "submissions")
    return publishing.take_in_portfolios(
        submissions, create_scratch_folder(spark, "intake")
    )


def tick_feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw tick feed into typed ticks."""
    accepted = feeds.accepted_ticks(_read_feed_events(spark, data_dir, "ticks"))
    return accepted.withColumnRenamed("tick_id", "line_id")


def rule_feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw rule feed into typed rules."""
    accepted = feeds.accepted_rules(_read_feed_events(spark, data_dir, "rules"))
    return accepted.withColumnRenamed("entry_id", "line_id")


def portfolio_feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw portfolio feed into one row per position."""
    accepted = feeds.accepted_portfolios(
        _read_feed_events(spark, data_dir, "portfolios")
    )
    return portfolios.explode_positions(accepted).withColumnRenamed(
        "entry_id", "line_id"
    )


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every rejected feed line with its rejection reason."""
    rejected = feeds.rejected_lines(
        feeds.parse_lines(read_table(spark, data_dir, "feed_lines"))
    )
    return store(rejected, f"{create_scratch_folder(spark, 'feeds')}/quarantine")


def tick_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten ticks of each batch."""
    return ticks.preview(read_table(spark, data_dir, "ticks"))


def batch_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the earliest tick per symbol and batch for rule evaluation and portfolio valuation."""
    return ticks.select_tick_per_batch(read_table(spark, data_dir, "ticks"))


def tick_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's tick in every batch, forward-filling batches where it has none."""
    last_batch = ticks.get_max_batch_no(read_table(spark, data_dir, "ticks"))
    return ticks.forward_fill_ticks(batch_ticks(spark, data_dir), last_batch)


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten securities whose last known price changed most in each batch."""
    return feed_quality.top_movers(batch_ticks(spark, data_dir))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness and lateness of the tick feed for each batch."""
    return feed_quality.compute_feed_health(read_table(spark, data_dir, "ticks"))


def _read_feed_events(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return feeds.parse_lines(
        read_table(spark, data_dir, "feed_lines").filter(f"feed = '{feed}'")
    )
