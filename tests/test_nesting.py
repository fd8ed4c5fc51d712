"""Tests for nested portfolio valuation against a recursive reference implementation."""

import math
import random
from collections import defaultdict

import pytest

from tests.odd_tables import write_tables
from tests.support import NAN, assert_same_rows, run_sql
from tickbell.operators import nesting
from tickbell.queries.feeds_sql import CLOSING_TICKS
from tickbell.queries.portfolios import nested_portfolio_values
from tickbell.queries.portfolios_sql import HOLDINGS

TICKS = [(0, 0, 0, "AAA", 2.5, 1), (1, 0, 0, "BBB", NAN, 1), (2, 0, 0, "_3", 7.0, 1)]


def reference_portfolio_values(data_dir):
    prices = dict(
        run_sql(f"SELECT symbol, price FROM ({CLOSING_TICKS})", data_dir).fetchall()
    )
    holdings = defaultdict(list)
    for portfolio, symbol, shares in run_sql(HOLDINGS, data_dir).fetchall():
        holdings[portfolio].append((symbol, shares))

    def evaluate(name, ancestors):
        if name in ancestors:
            return None, None, True
        total, depth = 0.0, 0
        for symbol, shares in holdings[name]:
            if symbol in holdings:
                value, child_depth, has_cycle = evaluate(symbol, {*ancestors, name})
                if has_cycle:
                    return None, None, True
                total = total + shares * value
                depth = max(depth, child_depth + 1)
            elif math.isfinite(prices.get(symbol, NAN)):
                total += shares * prices[symbol]
        return total, depth, False

    return [(name, *evaluate(name, set())) for name in holdings]


def assert_matches_reference(spark, folder, holdings):
    entries = [
        (n, 0, name, positions) for n, (name, positions) in enumerate(holdings.items())
    ]
    data_dir = write_tables(folder, {"ticks": TICKS, "portfolios": entries})
    assert_same_rows(
        nested_portfolio_values(spark, data_dir).collect(),
        reference_portfolio_values(data_dir),
    )


@pytest.mark.parametrize("tables", ["odd_dir", "larger_dir"])
def test_matches_reference_on_full_tables(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        nested_portfolio_values(spark, data_dir).collect(),
        reference_portfolio_values(data_dir),
    )


def test_matches_reference_on_graph_with_cycles(spark, tmp_path):
    rng = random.Random(3)
    holdings = {"_0": [("AAA", 4), ("BBB", 1), ("NONE", 1)]}
    for n in range(1, 25):
        holdings[f"_{n}"] = [
            (rng.choice(["AAA", *holdings]), rng.randint(-2, 3)) for _ in range(3)
        ]
    holdings |= {
        "_SELF": [("_SELF", 0)],
        "_X": [("_Y", 1), ("_1", 1)],
        "_Y": [("_X", 1), ("_SELF", 1)],
    }
    assert_matches_reference(
        spark, tmp_path, holdings | {"_ABOVE": [("_X", 1), ("_X", -1), ("AAA", 1)]}
    )


def test_long_chain_resolves_in_logarithmic_passes(spark, tmp_path, monkeypatch):
    passes = []
    substitute = nesting._substitute
    monkeypatch.setattr(
        nesting, "_substitute", lambda terms: passes.append(1) or substitute(terms)
    )
    chain = {f"_{n}": [(f"_{n + 1}", 1), ("AAA", n)] for n in range(200)}
    assert_matches_reference(spark, tmp_path, chain)
    assert len(passes) <= 9
