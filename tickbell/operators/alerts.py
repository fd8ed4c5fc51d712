"""Evaluate alert rules against securities and portfolios, and detect false-to-true transitions.

An *observation* is the instrument state a rule is evaluated against. It has a ``price`` and a
``volume``, is valid from ``batch_no`` through ``until``, and includes the previous observation's
values. A security is observed only in batches where it has a tick. A portfolio is observed in every
batch, with one row per interval in which nothing changes.

Because the previous values are precomputed, detecting firings is just a filter on the join of rules
and observations. That join is by far the largest step, and its output is never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tickbell.functions.clock import BATCH_MS
from tickbell.functions.thresholds import breaches_threshold, observed_value
from tickbell.operators import portfolios as valuation
from tickbell.operators.rules import RULE_KEY, RULE_TERMS, build_registry
from tickbell.operators.skew import JoinSizeEstimates, fan_out_join, row_bytes_sql
from tickbell.operators.ticks import (
    TickSelection,
    select_tick_per_batch,
    valid_until_batch,
)

FIRING_COLUMNS = [*RULE_KEY, "batch_no", *RULE_TERMS, "observed"]
FIRING_SCHEMA = (
    "symbol STRING, rule_id BIGINT, batch_no BIGINT, email STRING, delay_ms BIGINT, op STRING, "
    "field STRING, threshold DOUBLE, observed DOUBLE"
)


@dataclass(frozen=True)
class TradingSession:
    """The inputs needed to evaluate alerts for a trading session.

    ``picked`` has one tick per symbol and batch, ``rules`` the registered rules and ``lots`` the
    lots added to portfolios. ``sizes`` bounds the size of the rules and of the lots, if known.
    """

    picked: DataFrame
    rules: DataFrame
    lots: DataFrame
    last_batch: int
    sizes: JoinSizeEstimates = JoinSizeEstimates()

    @classmethod
    def of(
        cls,
        ticks: DataFrame,
        rule_entries: DataFrame,
        portfolios: DataFrame,
        tick_selection: TickSelection = "earliest",
        unpriced_policy: valuation.UnpricedPolicy = "wait",
        late_holder_policy: valuation.LateHolderPolicy = "include",
    ) -> TradingSession:
        """Build a session from the tick, rule and portfolio tables.

        See ``select_tick_per_batch`` and ``filter_eligible_lots`` for the options.
        """
        selected_ticks = select_tick_per_batch(ticks, tick_selection)
        lots = valuation.filter_eligible_lots(
            valuation.lots(portfolios),
            selected_ticks,
            unpriced_policy,
            late_holder_policy,
        )
        positions = valuation.explode_positions(portfolios)
        last_batch, n_bytes = (
            ticks.selectExpr("batch_no", "0L AS n_bytes")
            .union(portfolios.selectExpr("batch_no", "0L"))
            .union(positions.selectExpr("batch_no", row_bytes_sql(positions)))
            .union(rule_entries.selectExpr("batch_no", row_bytes_sql(rule_entries)))
            .selectExpr("coalesce(max(batch_no), 0)", "coalesce(sum(n_bytes), 0)")
            .first()
        )
        return cls(
            selected_ticks,
            build_registry(rule_entries),
            lots,
            last_batch,
            JoinSizeEstimates(members=n_bytes),
        )

    def lot_moves(self) -> DataFrame:
        """Return the changes in each lot's value over the session."""
        price_intervals = valuation.price_intervals(self.picked, self.last_batch)
        return valuation.lot_moves(self.lots, price_intervals, self.sizes)

    def value_steps(self) -> DataFrame:
        """Return each portfolio's value whenever its holdings or their prices change."""
        return valuation.value_intervals(
            self.lots, self.picked, self.last_batch, self.sizes
        )

    def observations(self) -> DataFrame:
        """Return the session's observations; see :func:`instrument_observations`."""
        value_changes = valuation.value_changes(self.lot_moves())
        return instrument_observations(self.picked, value_changes, self.last_batch)

    def tests(self) -> DataFrame:
        """Evaluate every rule against the session's observations; see :func:`evaluate_rules`."""
        return evaluate_rules(self.rules, self.observations(), self.sizes)


def instrument_observations(
    selected_ticks: DataFrame, value_changes: DataFrame, last_batch: int
) -> DataFrame:
    """Union security and portfolio observations into one symbol namespace.

    Once a portfolio has a value, it shadows any security with the same name.
    """
    running_window = "(PARTITION BY symbol ORDER BY batch_no, is_portfolio DESC ROWS UNBOUNDED PRECEDING)"
    portfolios = value_changes.selectExpr(
        "portfolio AS symbol", "batch_no", "true AS is_portfolio", "move", "wild_worth"
    )
    securities = selected_ticks.selectExpr(
        "symbol", "batch_no", "false AS is_portfolio", "0 AS move", "price", "volume"
    )
    return _with_previous_values(
        portfolios.unionByName(securities, allowMissingColumns=True)
        .withColumns(
            {
                "value": valuation.running_value(running_window),
                "valued": expr(f"max(is_portfolio) OVER {running_window}"),
            }
        )
        .filter("is_portfolio OR NOT valued")
        .withColumn("lasts", valid_until_batch("symbol", last_batch))
        .selectExpr(
            "symbol",
            "batch_no",
            "IF(is_portfolio, lasts, batch_no) AS until",
            "is_portfolio",
            "IF(is_portfolio, value, price) AS price",
            "IF(is_portfolio, 1L, volume) AS volume",
        )
    )


def security_observations(selected_ticks: DataFrame) -> DataFrame:
    """Return one security observation per selected tick, keeping all tick columns."""
    return _with_previous_values(selected_ticks.selectExpr("*", "batch_no AS until"))


def evaluate_rules(
    rules: DataFrame,
    observations: DataFrame,
    sizes: JoinSizeEstimates = JoinSizeEstimates(),
) -> DataFrame:
    """Evaluate each rule against its symbol's observations, from its registration batch onward.

    ``observed`` is the value compared, ``holds`` the result and ``held`` the rule's previous result
    (false if it had none). ``batch_no`` is the first batch in which the observation applies to the
    rule, and ``changed_in`` the batch in which the observation began.
    """
    rule_definitions = rules.selectExpr(*RULE_KEY, "batch_no AS since", *RULE_TERMS)
    return (
        fan_out_join(rule_definitions, observations, "symbol", "batch_no", sizes)
        .filter("until >= since")
        .withColumns(
            {
                "batch_no": expr("greatest(batch_no, since)"),
                "changed_in": col("batch_no"),
                "observed": observed_value(),
                "previous": observed_value("previous_price", "previous_volume"),
            }
        )
        .withColumns(
            {
                "holds": breaches_threshold("observed"),
                "held": breaches_threshold(
                    "IF(previous_until >= since, previous, NULL)"
                ),
            }
        )
    )


def evaluate_security_rules(ticks: DataFrame, rules: DataFrame) -> DataFrame:
    """Run :func:`evaluate_rules` on the earliest tick per symbol and batch, ignoring portfolios."""
    return evaluate_rules(rules, security_observations(select_tick_per_batch(ticks)))


def detect_firings(evaluations: DataFrame) -> DataFrame:
    """Return the evaluations where a rule changes from false to true, ignoring ``delay_ms``."""
    return evaluations.filter("holds AND NOT held").selectExpr(*FIRING_COLUMNS)


def debounce_firings(
    evaluations: DataFrame, previous_firings: DataFrame | None = None
) -> DataFrame:
    """Debounce firings so that a rule ignores all observations for ``delay_ms`` after it fires.

    A debounced rule can only fire where it would without a delay, and does so if the preceding
    false observation came more than ``delay_ms`` after its last firing. So only the raw firings, at
    most one per two batches, are aggregated per rule. ``previous_firings`` has each rule's last
    firing before these evaluations; those rows are included in the result.
    """
    rising_edges = evaluations.filter("holds AND NOT held").selectExpr(
        *FIRING_COLUMNS, "previous_until"
    )
    if previous_firings is not None:
        rising_edges = rising_edges.unionByName(
            previous_firings.select(FIRING_COLUMNS), allowMissingColumns=True
        )
    debounce_sql = f"""aggregate(
        slice(edges, 2, size(edges)),
        slice(edges, 1, 1),
        (fired, edge) -> IF(
            edge.previous_until - element_at(fired, -1).batch_no > delay_ms div {BATCH_MS},
            concat(fired, array(edge)),
            fired))"""
    return (
        rising_edges.groupBy(*RULE_KEY, *RULE_TERMS)
        .agg(
            expr(
                "sort_array(collect_list(struct(batch_no, previous_until, observed))) AS edges"
            )
        )
        .selectExpr("*", f"inline({debounce_sql})")
        .selectExpr(*FIRING_COLUMNS)
    )


def compare_firings(full_firings: DataFrame, legacy_firings: DataFrame) -> DataFrame:
    """Reconcile the firings of the full and legacy replays.

    ``outcome`` is ``kept`` (in both), ``lost`` (full only) or ``invented`` (legacy only).
    """
    join_keys = [*RULE_KEY, "batch_no"]
    return (
        full_firings.select(*join_keys, "observed")
        .join(
            legacy_firings.selectExpr(*join_keys, "observed AS legacy_observed"),
            join_keys,
            "full",
        )
        .selectExpr(
            "*",
            """CASE WHEN legacy_observed IS NULL THEN 'lost' WHEN observed IS NULL THEN 'invented'
                ELSE 'kept' END AS outcome""",
        )
    )


def summarize_rules(rules: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Summarize each rule's observations, firings and final state, including unevaluated rules."""
    rule_stats = evaluations.groupBy(*RULE_KEY).agg(
        expr("sum(until - batch_no + 1) AS n_observations"),
        expr("sum(IF(holds, until - batch_no + 1, 0)) AS n_true"),
        expr("count_if(holds AND NOT held) AS n_firings"),
        expr("min(IF(holds AND NOT held, batch_no, NULL)) AS first_fired_batch"),
        expr("max(IF(holds AND NOT held, batch_no, NULL)) AS last_fired_batch"),
        expr("max_by(holds, batch_no) AS active"),
    )
    defaults = {"n_observations": 0, "n_true": 0, "n_firings": 0, "active": False}
    return rules.select(RULE_KEY).join(rule_stats, RULE_KEY, "left").fillna(defaults)


def get_final_states(session: TradingSession) -> DataFrame:
    """Return each rule's state at the end of the session."""
    return summarize_rules(session.rules, session.tests()).selectExpr(
        *RULE_KEY,
        "n_observations",
        "n_firings",
        "active",
        "last_fired_batch",
        f"last_fired_batch <=> {session.last_batch}L AS just_fired",
    )


def find_breach_episodes(evaluations: DataFrame) -> DataFrame:
    """Return the start, end (if any), length and extreme value of each run of consecutive breaches."""
    running_window = Window.partitionBy(*RULE_KEY).orderBy("batch_no")
    start_batch = F.max(expr("IF(holds AND NOT held, batch_no, NULL)")).over(
        running_window
    )
    return (
        evaluations.filter("holds OR held")
        .withColumn("start_batch", start_batch)
        .groupBy(*RULE_KEY, "start_batch", "op")
        .agg(
            expr("max(IF(holds, NULL, batch_no)) AS end_batch"),
            expr("sum(IF(holds, until - batch_no + 1, 0)) AS n_observations"),
            expr(
                "IF(op = '>', max(IF(holds, observed, NULL)), min(IF(holds, observed, NULL)))"
                " AS extreme"
            ),
        )
        .drop("op")
    )


def _with_previous_values(observations: DataFrame) -> DataFrame:
    lag_exprs = (
        f"lag({name}) OVER (PARTITION BY symbol ORDER BY batch_no) AS previous_{name}"
        for name in ("until", "price", "volume")
    )
    return observations.selectExpr("*", *lag_exprs)
