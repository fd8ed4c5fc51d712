"""Evaluate rules against every tick to measure what sampling one tick per batch misses.

The data is skewed: the busiest symbol has both the most ticks and the most rules, so a direct join
is too expensive. Rules are first joined to per-batch summaries, which resolves most cases. For the
rest, ticks and thresholds are sorted together by *level* (the value normalized so that a breach is
always above the threshold), and a single running aggregate evaluates all the rules at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    expr,
    min_by,
    struct,
    when,
)

from tickbell.functions.clock import BATCH_MS
from tickbell.functions.thresholds import (
    breaches_threshold,
    is_valid_rule,
    normalized_level,
    observed_value,
    normalize_direction,
)
from tickbell.operators.ordering import aggregate_earlier
from tickbell.operators.rules import RULE_KEY
from tickbell.operators.skew import fan_out_join, lookup_join
from tickbell.operators.ticks import is_complete
from tickbell.sources.scratch import materialize

_BATCH_KEY = ["symbol", "batch_no"]
# Each sweep covers one condition type (field and operator) for one symbol and batch.
_SWEEP_KEY = [*_BATCH_KEY, "field", "op"]
_THRESHOLD_KEY = [*_SWEEP_KEY, "level", "rule_id"]
# Maps each minimum-threshold column to its condition type.
_THRESHOLD_TYPES = {
    "price_above": ("P", ">"),
    "price_below": ("P", "<"),
    "volume_above": ("V", ">"),
    "volume_below": ("V", "<"),
}


def count_missed_crossings(ticks: DataFrame, rules: DataFrame) -> DataFrame:
    """Count each rule's firings under per-batch and per-tick evaluation, and the difference."""
    complete_ticks = ticks.filter(is_complete())
    outcomes = _rule_batch_summaries(complete_ticks, rules).select(
        *_SWEEP_KEY,
        "rule_id",
        normalize_direction("threshold").alias("level"),
        (breaches_threshold("first") & ~breaches_threshold("previous_first")).alias(
            "by_batch"
        ),
        (breaches_threshold("first") & ~breaches_threshold("previous_last")).alias(
            "on_entry"
        ),
        # Within a batch, a rule can only become true if some ticks satisfy it and some do not.
        (breaches_threshold("best") & ~breaches_threshold("worst")).alias("undecided"),
    )
    outcomes = materialize(
        outcomes.filter("by_batch OR on_entry OR undecided"), "batch-outcomes"
    )
    intra_batch_crossings = _count_intra_batch_crossings(
        complete_ticks, outcomes.filter("undecided")
    )
    return (
        rules.selectExpr(*RULE_KEY, "0L AS by_batch", "0L AS by_tick")
        .union(outcomes.selectExpr(*RULE_KEY, "bigint(by_batch)", "bigint(on_entry)"))
        .union(intra_batch_crossings.selectExpr(*RULE_KEY, "0L", "n_firings"))
        .groupBy(*RULE_KEY)
        .agg(
            expr("sum(by_batch) AS n_batch_firings"),
            expr("sum(by_tick) AS n_tick_firings"),
            expr("sum(by_tick - by_batch) AS n_missed"),
        )
    )


def detection_lag(ticks: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the first tick that breached each rule and the lag until the rule's first alert."""
    complete_ticks = ticks.filter(is_complete())
    first_breaches = materialize(
        _rule_batch_summaries(complete_ticks, rules)
        .filter(breaches_threshold("best"))
        .groupBy(
            *RULE_KEY, "field", "op", normalize_direction("threshold").alias("level")
        )
        .agg(
            F.min("batch_no").alias("touch_batch"),
            min_by("first_id", "batch_no").alias("first_id"),
            F.min(when(breaches_threshold("first"), col("batch_no"))).alias(
                "fired_batch"
            ),
        ),
        "touches",
    )
    # If a rule fired in the batch of its first breach, the breaching tick is that batch's first.
    missed_breaches = first_breaches.filter("touch_batch IS DISTINCT FROM fired_batch")
    intra_batch_breaches = _first_intra_batch_breaches(
        complete_ticks, missed_breaches.withColumnRenamed("touch_batch", "batch_no")
    )
    return first_breaches.join(intra_batch_breaches, RULE_KEY, "left").selectExpr(
        *RULE_KEY,
        "coalesce(tick_id, first_id) AS tick_id",
        "touch_batch",
        "fired_batch",
        f"(fired_batch - touch_batch) * {BATCH_MS} AS lag_ms",
    )


def _rule_batch_summaries(complete_ticks: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each valid rule to per-batch summaries of its field, from its registration batch onward.

    ``first`` is from the batch's first tick, and ``best`` and ``worst`` are the values most and
    least likely to satisfy the rule. The ``previous_`` values are from its previous batch, if any.
    """
    tick_struct_sql = "struct(tick_time, tick_id, price, volume)"
    batch_summaries = (
        complete_ticks.groupBy(*_BATCH_KEY)
        .agg(
            expr(f"min({tick_struct_sql}) AS head"),
            expr(f"max({tick_struct_sql}) AS tail"),
            expr("min(price) AS low"),
            expr("max(nanvl(price, NULL)) AS high"),
            expr("bool_or(isnan(price)) AS has_nan"),
            expr("min(volume) AS thin"),
            expr("max(volume) AS heavy"),
        )
        .selectExpr(
            "*",
            "lag(struct(batch_no, head, tail)) OVER (PARTITION BY symbol ORDER BY batch_no) AS old",
        )
    )
    valid_rules = rules.filter(is_valid_rule()).selectExpr(
        *RULE_KEY, "batch_no AS since", "op", "field", "threshold"
    )
    has_previous_batch = expr("old.batch_no >= since")
    summary_columns = {
        "first_id": col("head.tick_id"),
        "first": observed_value("head.price", "head.volume"),
        "best": observed_value("IF(op = '>', high, low)", "IF(op = '>', heavy, thin)"),
        "worst": observed_value(
            "IF(has_nan, NULL, IF(op = '>', low, high))", "IF(op = '>', thin, heavy)"
        ),
        "previous_first": when(
            has_previous_batch, observed_value("old.head.price", "old.head.volume")
        ),
        "previous_last": when(
            has_previous_batch, observed_value("old.tail.price", "old.tail.volume")
        ),
    }
    rule_batches = fan_out_join(valid_rules, batch_summaries, "symbol", "batch_no")
    return rule_batches.filter("batch_no >= since").withColumns(summary_columns)


def _count_intra_batch_crossings(
    complete_ticks: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Count how often each threshold is crossed between consecutive ticks within its batch.

    An increase fires the rules whose threshold is at or above the old level and below the new one.
    A sweep line adds +1 at the old level and -1 at the new, so the running sum at a threshold is
    the number of increases that span it.
    """
    order_columns = ["tick_time", "tick_id"]
    ticks = _ticks_with_condition_minimums(complete_ticks, thresholds)
    # The max struct over the preceding rows is the previous tick, equivalent to lag().
    level_deltas = (
        aggregate_earlier(
            ticks,
            _BATCH_KEY,
            order_columns,
            "max",
            struct(*order_columns, "price", "volume"),
            "was",
        )
        .filter("was IS NOT NULL")
        .transform(_explode_by_condition)
        .withColumns(
            {
                "old": normalized_level("was.price", "was.volume"),
                "new": normalized_level(),
            }
        )
        .filter("old < new AND new > lowest")
        .selectExpr(*_SWEEP_KEY, "stack(2, old, 1, new, -1) AS (level, change)")
        .groupBy(*_SWEEP_KEY, "level")
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )
    running_counts = aggregate_earlier(
        level_deltas.unionByName(
            thresholds.select(_THRESHOLD_KEY), allowMissingColumns=True
        ),
        within=_SWEEP_KEY,
        order=["level", asc_nulls_first("rule_id")],
        how="sum",
        value="change",
        name="n_firings",
    )
    return running_counts.filter("rule_id IS NOT NULL")


def _first_intra_batch_breaches(
    complete_ticks: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Return the first tick that breaches each threshold within its batch.

    With rows sorted by descending level, this is the earliest tick among those preceding the
    threshold row.
    """
    first_tick_per_level = (
        _ticks_with_condition_minimums(complete_ticks, thresholds)
        .transform(_explode_by_condition)
        .withColumn("level", normalized_level())
        .filter("level > lowest")
        .groupBy(*_SWEEP_KEY, "level")
        .agg(expr("min(struct(tick_time, tick_id)) AS tick"))
    )
    running_earliest = aggregate_earlier(
        first_tick_per_level.unionByName(
            thresholds.select(_THRESHOLD_KEY), allowMissingColumns=True
        ),
        within=_SWEEP_KEY,
        order=[desc("level"), asc_nulls_last("rule_id")],
        how="min",
        value="tick",
        name="earliest",
    )
    return running_earliest.filter("rule_id IS NOT NULL").select(
        *RULE_KEY, "earliest.tick_id"
    )


def _ticks_with_condition_minimums(
    complete_ticks: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Join ticks to the minimum threshold level per condition type for their symbol and batch.

    Ticks with no matching thresholds are dropped.
    """
    min_level_exprs = (
        expr(f"min(IF(field = '{field}' AND op = '{op}', level, NULL)) AS {name}")
        for name, (field, op) in _THRESHOLD_TYPES.items()
    )
    min_thresholds = thresholds.groupBy(*_BATCH_KEY).agg(*min_level_exprs)
    return lookup_join(complete_ticks, min_thresholds, *_BATCH_KEY).filter(
        coalesce(*_THRESHOLD_TYPES).isNotNull()
    )


def _explode_by_condition(ticks: DataFrame) -> DataFrame:
    """Unpivot each tick's non-null minimum thresholds into ``field``, ``op`` and ``lowest``."""
    stack_args = ", ".join(
        f"'{field}', '{op}', {name}" for name, (field, op) in _THRESHOLD_TYPES.items()
    )
    stack_sql = f"stack({len(_THRESHOLD_TYPES)}, {stack_args}) AS (field, op, lowest)"
    return ticks.selectExpr("*", stack_sql).filter("lowest IS NOT NULL")
