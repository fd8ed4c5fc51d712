"""Expressions that evaluate an alert rule from its ``op``, ``field`` and ``threshold`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, nanvl


def is_valid_rule() -> Column:
    """Check that a rule has a supported operator, a supported field and a non-NaN threshold."""
    return expr("op IN ('<', '>') AND field IN ('P', 'V') AND NOT isnan(threshold)")


def observed_value(price_col: str = "price", volume_col: str = "volume") -> Column:
    """Return the price for field ``P``, the volume for field ``V``, and null otherwise."""
    return expr(
        f"CASE field WHEN 'P' THEN {price_col} WHEN 'V' THEN double({volume_col}) END"
    )


def breaches_threshold(value_col: str) -> Column:
    """Check whether ``value_col`` strictly breaches the threshold. False for null and NaN."""
    return expr(f"""coalesce(CASE op
                WHEN '>' THEN {value_col} > threshold AND NOT isnan({value_col})
                WHEN '<' THEN {value_col} < threshold AND NOT isnan(threshold)
            END, false)""")


def normalize_direction(value_col: str) -> Column:
    """Negate ``value_col`` for ``<`` rules, so every rule becomes a greater-than comparison."""
    return expr(f"IF(op = '<', 0 - {value_col}, {value_col})")


def normalized_level(price_col: str = "price", volume_col: str = "volume") -> Column:
    """Return the observed value, signed as in :func:`normalize_direction`.

    NaN maps to negative infinity, so it never breaches a threshold.
    """
    sign = expr("IF(op = '<', -1, 1)")
    return nanvl(sign * observed_value(price_col, volume_col), lit(float("-inf")))
