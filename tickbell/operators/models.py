"""Models for tuning alerts: symbol clustering, next-day volume and rule firing probability."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    exp,
    expr,
    lag,
    least,
    lit,
    log,
    row_number,
    stddev_samp,
)

from tickbell.functions.numbers import is_finite, is_valid_price
from tickbell.functions.thresholds import is_valid_rule
from tickbell.operators import alerts
from tickbell.operators.bars import BAR_KEY, symbol_date_window, deduplicate_bars
from tickbell.operators.rules import RULE_KEY
from tickbell.operators.signals import log_returns
from tickbell.operators.ticks import select_tick_per_batch
from tickbell.session import cached, run_concurrently
from tickbell.sources.scratch import materialize

# Distributed floating-point sums vary slightly between runs; rounding keeps results reproducible.
_ROUNDING_DIGITS = 7
_EXAMPLES_PER_TASK = 250_000
_CLUSTER_FEATURES = ["log_price", "log_volume", "volatility"]


def cluster_symbols(
    daily_bars: DataFrame, n_clusters: int = 4, n_starts: int = 8, min_bars: int = 20
) -> DataFrame:
    """Cluster symbols by price, liquidity and volatility, using the best of several k-means runs."""
    log_close = log("adj_close")
    profiles = materialize(
        deduplicate_bars(daily_bars)
        .filter(is_valid_price("adj_close") & (col("volume") > 0))
        .withColumn("change", log_close - lag(log_close).over(symbol_date_window()))
        .groupBy("symbol")
        .agg(
            count("*").alias("n_bars"),
            avg(log_close).alias("log_price"),
            avg(log("volume")).alias("log_volume"),
            stddev_samp("change").alias("volatility"),
        )
        .filter(col("n_bars") >= min_bars)
        .drop("n_bars"),
        "profiles",
    )
    if profiles.isEmpty():
        return profiles.withColumn("cluster_no", lit(0).cast("bigint"))

    features_df = profiles.withColumn("raw", _feature_vector(_CLUSTER_FEATURES))
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(
        features_df
    )
    features_df = scaler.transform(features_df)
    with cached(_repartition_deterministically(features_df, ["symbol"])) as train_df:
        # The block solver fails when there are fewer distinct points than clusters.
        make_estimator = partial(KMeans, k=n_clusters, tol=0.02, solver="row")
        fit_tasks = [
            partial(make_estimator(seed=seed).fit, train_df) for seed in range(n_starts)
        ]
        models = run_concurrently(train_df.sparkSession, fit_tasks)
        best_model = min(
            models, key=lambda model: _round_significant(model.summary.trainingCost)
        )
    return best_model.transform(features_df).selectExpr(
        *profiles.columns, "bigint(prediction) AS cluster_no"
    )


def forecast_volume(daily_bars: DataFrame, n_test_days: int = 20) -> DataFrame:
    """Predict log volume for the last ``n_test_days`` by regressing on each symbol's lagged volumes.

    If the training set is empty, fall back to the mean over the previous 20 bars.
    """
    lag_features = {
        "baseline": lag("log_volume").over(symbol_date_window()),
        "two_back": lag("log_volume", 2).over(symbol_date_window()),
        "week": avg("log_volume").over(symbol_date_window().rowsBetween(-5, -1)),
        "month": avg("log_volume").over(symbol_date_window().rowsBetween(-20, -1)),
        "ever": avg("log_volume").over(
            symbol_date_window().rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    bars = materialize(
        deduplicate_bars(daily_bars)
        .filter("volume > 0")
        .select(*BAR_KEY, log("volume").alias("log_volume"))
        .withColumns(
            {**lag_features, "is_example": row_number().over(symbol_date_window()) > 5}
        ),
        "volume-history",
    )
    days = bars.select("trade_date").distinct()
    test_days = days.orderBy(desc("trade_date")).limit(n_test_days)
    is_test = col("trade_date") >= lit(test_days.agg(F.min("trade_date")).first()[0])
    examples = bars.filter("is_example")

    train_df = examples.filter(~is_test).withColumn(
        "features", _feature_vector(list(lag_features))
    )
    if train_df.isEmpty():
        prediction = col("month")
    else:
        estimator = LinearRegression(
            labelCol="log_volume", solver="normal", regParam=1e-4
        )
        prediction = _linear_score(estimator.fit(train_df), list(lag_features))
    return examples.filter(is_test).select(
        *BAR_KEY, "log_volume", "baseline", prediction.alias("predicted")
    )


def predict_firing_probabilities(
    ticks: DataFrame, rules: DataFrame, daily_bars: DataFrame
) -> DataFrame:
    """Predict the probability that each initially false rule fires before the session ends.

    Rules whose ID is a multiple of five are held out of training for model evaluation.
    """
    examples = materialize(
        _build_rule_examples(ticks, rules, daily_bars), "rule-examples"
    )
    feature_columns = examples.drop(*RULE_KEY, "fired", "held_out").columns
    labelled_df = examples.filter("NOT held_out").withColumns(
        {
            "features": _feature_vector(feature_columns),
            "label": col("fired").cast("double"),
        }
    )
    with cached(_repartition_deterministically(labelled_df, RULE_KEY)) as train_df:
        n_rules, n_fired = train_df.agg(count("*"), count_if("fired")).first()
        if 0 < n_fired < n_rules:
            model = LogisticRegression(regParam=1e-3, maxIter=25).fit(train_df)
            probability = 1 / (1 + exp(-_linear_score(model, feature_columns)))
        else:
            probability = lit((n_fired + 1) / (n_rules + 2))
    return examples.select(
        *RULE_KEY, "fired", "held_out", probability.alias("probability")
    )


def _build_rule_examples(
    ticks: DataFrame, rules: DataFrame, daily_bars: DataFrame
) -> DataFrame:
    """Build labelled examples, with features as of the batch of each rule's first observation."""
    volatilities = (
        log_returns(daily_bars)
        .groupBy("symbol")
        .agg(avg(least(F.abs("log_return"), lit(0.2))).alias("daily_move"))
    )
    running_window = Window.partitionBy("symbol").orderBy("batch_no")
    enriched_ticks = (
        select_tick_per_batch(ticks)
        .withColumn(
            "pace", F.sum("n_ticks").over(running_window) / (F.abs("batch_no") + 1)
        )
        .join(volatilities, "symbol", "left")
    )
    valid_rules = rules.filter(is_valid_rule() & is_finite("threshold"))
    first_evaluation_sql = (
        "min(struct(batch_no, holds, observed, tick_time, pace, daily_move))"
    )
    initial_states = (
        alerts.evaluate_rules(valid_rules, alerts.security_observations(enriched_ticks))
        .groupBy(*RULE_KEY, "op", "field", "threshold")
        .agg(expr(f"{first_evaluation_sql} AS first"), expr("bool_or(holds) AS fired"))
        .filter("NOT first.holds")
        .selectExpr("*", "first.*")
        # Distance to the threshold as a capped log ratio; non-positive values get the cap.
        .withColumn("gap", expr("least(abs(ln(threshold) - ln(observed)), 10)"))
    )
    price_indicator = "double(field = 'P')"
    volume_indicator = "double(field = 'V')"
    return initial_states.selectExpr(
        *RULE_KEY,
        "fired",
        "rule_id % 5 = 0 AS held_out",
        f"{price_indicator} AS on_price",
        f"{price_indicator} * ln(gap + 0.001) AS log_price_gap",
        f"{price_indicator} * least(gap, 0.1) AS near_price_gap",
        f"{price_indicator} * ln(coalesce(daily_move, 0.015) + 0.001) AS log_daily_move",
        f"{volume_indicator} * IF(tick_time < 0, 0, gap) AS volume_gap",
        f"{volume_indicator} * double(op = '>') AS wants_more_volume",
        f"{volume_indicator} * IF(op = '>', 1, -1) * ln(greatest(threshold, 1)) AS volume_demand",
        "ln(pace) AS log_pace",
        "double(batch_no) AS start",
        "pow(batch_no, 3) AS late_start",
    )


def _round_significant(value: float) -> float:
    return float(f"{value:.{_ROUNDING_DIGITS}g}")


def _feature_vector(feature_columns: Sequence[str]) -> Column:
    return array_to_vector(
        array(*(F.round(name, _ROUNDING_DIGITS) for name in feature_columns))
    )


def _linear_score(model, feature_columns: Sequence[str]) -> Column:
    """Convert a fitted linear model to a native column expression."""
    score = lit(_round_significant(model.intercept))
    for name, weight in zip(feature_columns, model.coefficients.toArray()):
        score += col(name) * _round_significant(weight)
    return score


def _repartition_deterministically(
    df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Repartition and sort based only on the data, so that seeded training is reproducible."""
    n_partitions = df.count() // _EXAMPLES_PER_TASK + 1
    return df.repartition(n_partitions, *key_columns).sortWithinPartitions(*key_columns)
