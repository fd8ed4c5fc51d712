"""The registry of alert rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tickbell.functions.fields import RULE_LAYOUT

RULE_KEY = ["symbol", "rule_id"]
RULE_TERMS = ["email", "delay_ms", "op", "field", "threshold"]


def is_complete() -> Column:
    """Return whether all fields of a rule entry are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in RULE_LAYOUT))


def build_registry(entries: DataFrame) -> DataFrame:
    """Deduplicate rule entries by symbol and rule ID, keeping the earliest complete entry."""
    first_entry = expr(
        f"min(struct(batch_no, entry_id, {', '.join(RULE_TERMS)})) AS first"
    )
    first_entry_cols = (
        f"first.{name}" for name in ("entry_id", "batch_no", *RULE_TERMS)
    )
    return (
        entries.filter(is_complete())
        .groupBy(*RULE_KEY)
        .agg(first_entry, expr("count(*) AS n_entries"))
        .selectExpr(*RULE_KEY, *first_entry_cols, "n_entries")
    )
