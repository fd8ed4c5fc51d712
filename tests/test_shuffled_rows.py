"""Tests for the data volume of the batch operators' largest shuffles."""

from datetime import date, timedelta

import pytest
from tests.support import assert_same_rows, table
from tickbell.operators import portfolios, risk


@pytest.fixture
def calls_of(monkeypatch):
    """Record the positional arguments of each call to a module's function."""

    def record_calls(module, name):
        calls, original = [], getattr(module, name)

        def spy(*args, **kwargs):
            calls.append(args)
            return original(*args, **kwargs)

        monkeypatch.setattr(module, name, spy)
        return calls

    return record_calls


def test_holdings_are_joined_to_returns_grouped_by_quarter(spark, calls_of):
    join_calls = calls_of(risk, "fan_out_join")
    days = [date(2015, 3, 12) + timedelta(n) for n in range(41)]
    closes = [
        ("AAA", day, {5: 50.0, 30: 75.0}.get(n, 100.0)) for n, day in enumerate(days)
    ]
    bars = [
        (n, symbol, day, 1.0, 1.0, 1.0, 1.0, 1, close, day, day)
        for n, (symbol, day, close) in enumerate([*closes, ("NEW", days[0], 7.0)])
    ]
    entries = [(0, 0, "_P", [("AAA", 2), ("NEW", 1)]), (1, 0, "_NEW", [("NEW", 1)])]
    holdings = portfolios.net_holdings(table(spark, "portfolios", entries))
    result = risk.value_at_risk(holdings, table(spark, "daily_bars", bars))
    assert_same_rows(
        result.collect(), [("_NEW", 7.0, None, None), ("_P", 207.0, 50.0, 75.0)]
    )
    assert join_calls[0][1].count() == 4
