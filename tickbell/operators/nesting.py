"""Value portfolios that hold other portfolios.

Each portfolio is a linear equation: a constant plus one weighted *term* per child portfolio. Each
iteration substitutes the equation of every child that has at most one unresolved dependency.
Equations therefore never grow, and each iteration halves the length of a dependency chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickbell.functions.numbers import is_finite
from tickbell.operators.skew import lookup_join
from tickbell.operators.ticks import get_closing_ticks
from tickbell.sources.scratch import materialize


def resolve_nested_values(holdings: DataFrame, batch_ticks: DataFrame) -> DataFrame:
    """Compute each portfolio's ``total_value`` and nesting ``depth``.

    Portfolios that are in or depend on a cycle are flagged ``circular`` and get null for both.
    """
    terms = materialize(_initial_terms(holdings, batch_ticks), "terms")
    equations = _summarize_equations(terms)
    flat = equations.filter("n_open = 0")
    # Exclude portfolios with no parent or child from the iterations.
    linked_portfolios = terms.filter("child IS NOT NULL").selectExpr(
        "explode(array(portfolio, child)) AS portfolio"
    )
    terms = terms.join(linked_portfolios.distinct(), "portfolio", "left_semi")

    n_unsolved = _count_unsolved(terms)
    while n_unsolved:
        terms = materialize(_substitute(terms), "terms")
        prev_n_unsolved = n_unsolved
        n_unsolved = _count_unsolved(terms)
        # An acyclic graph solves at least one portfolio per iteration, so a stall means a cycle.
        if n_unsolved == prev_n_unsolved:
            break

    nested = _summarize_equations(terms).filter("n_open > 0 OR constant.depth > 0")
    return flat.union(nested).selectExpr(
        "portfolio",
        "IF(n_open = 0, constant.weight, NULL) AS total_value",
        "IF(n_open = 0, constant.depth, NULL) AS depth",
        "n_open > 0 AS circular",
    )


def _initial_terms(holdings: DataFrame, batch_ticks: DataFrame) -> DataFrame:
    """Build ``(portfolio, child, weight, depth)`` rows. The constant term has a null child."""
    prices = (
        get_closing_ticks(batch_ticks)
        .filter(is_finite("price"))
        .select("symbol", "price")
    )
    portfolio_symbols = holdings.selectExpr(
        "portfolio AS symbol", "true AS is_portfolio"
    )
    instruments = (
        prices.unionByName(portfolio_symbols, allowMissingColumns=True)
        .groupBy("symbol")
        .agg(
            expr("max(price) AS price"), expr("count(is_portfolio) > 0 AS is_portfolio")
        )
    )
    return _aggregate_terms(
        lookup_join(holdings, instruments, "symbol").selectExpr(
            "portfolio",
            "IF(is_portfolio, symbol, NULL) AS child",
            "double(shares) * IF(is_portfolio, 1, coalesce(price, 0)) AS weight",
            "IF(is_portfolio, 1L, 0L) AS depth",
        )
    )


def _aggregate_terms(terms: DataFrame) -> DataFrame:
    return terms.groupBy("portfolio", "child").agg(
        expr("sum(weight) AS weight"), expr("max(depth) AS depth")
    )


def _summarize_equations(terms: DataFrame) -> DataFrame:
    """Return each portfolio's ``constant``, unresolved term count and one such term as ``link``."""
    term_sql = "struct(child, weight, depth)"
    return terms.groupBy("portfolio").agg(
        expr("count(child) AS n_open"),
        expr(f"max(IF(child IS NULL, {term_sql}, NULL)) AS constant"),
        expr(f"max(IF(child IS NULL, NULL, {term_sql})) AS link"),
    )


def _substitute(terms: DataFrame) -> DataFrame:
    substitutions = (
        _summarize_equations(terms)
        .filter("n_open <= 1")
        .selectExpr(
            "portfolio AS child", "array_compact(array(constant, link)) AS parts"
        )
    )
    identity = "array(struct(child, 1D AS weight, 0L AS depth))"
    return _aggregate_terms(
        lookup_join(terms, substitutions, "child")
        .selectExpr(
            "portfolio",
            "weight",
            "depth",
            f"explode(coalesce(parts, {identity})) AS part",
        )
        .selectExpr(
            "portfolio",
            "part.child",
            # Weights can overflow along a long chain, but a zero factor must still give zero.
            "IF(weight = 0 OR part.weight = 0, 0, weight * part.weight) AS weight",
            "depth + part.depth AS depth",
        )
    )


def _count_unsolved(terms: DataFrame) -> int:
    return terms.filter("child IS NOT NULL").select("portfolio").distinct().count()
