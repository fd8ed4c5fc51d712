"""Numeric checks. Spark sorts NaN above every number, so a bare ``x > 0`` would accept it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def is_finite(col_name: str) -> Column:
    """Check that a value is neither NaN nor infinite. Return null for null input."""
    return expr(f"abs({col_name}) < double('Infinity')")


def is_valid_price(col_name: str) -> Column:
    """Check that a value is finite and positive. Return null for null input."""
    return expr(f"{col_name} > 0 AND {col_name} < double('Infinity')")


def floor_div(col_name: str, divisor: int) -> Column:
    """Divide integers rounding down, unlike ``div``, which truncates towards zero."""
    return expr(f"({col_name} - pmod({col_name}, {divisor})) div {divisor}")
