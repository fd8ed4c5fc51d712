"""Build emails from fired alerts. The outbox consumer is responsible for sending them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    convert_timezone,
    date_format,
    expr,
    format_string,
    lit,
)

from tickbell.functions.numbers import floor_div
from tickbell.functions.text import normalize_email, shortest_decimal
from tickbell.operators.rules import RULE_KEY

SUBJECT = "Alert triggered!"


def build_emails(firings: DataFrame) -> DataFrame:
    """Add ``recipient``, ``subject`` and a ``body`` such as ``AAA>100.0`` to each fired alert."""
    return firings.withColumns(
        {
            "recipient": col("email"),
            "subject": lit(SUBJECT),
            "body": concat("symbol", "op", shortest_decimal("threshold")),
        }
    )


def format_alert_line(fired_at: Column) -> Column:
    """Format a fired alert as the parenthesized line parsed by :func:`build_emails_from_lines`."""
    fired_at_utc = convert_timezone(None, lit("UTC"), fired_at)
    timestamp = date_format(fired_at_utc, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    return format_string(
        "(%d,%s,%s,true,%d,%s,%s,%s,%s)",
        "rule_id",
        "email",
        "symbol",
        "delay_ms",
        timestamp,
        "op",
        "field",
        shortest_decimal("threshold"),
    )


def build_emails_from_lines(firing_lines: DataFrame) -> DataFrame:
    """Add email columns and a ``usable`` flag to each alert line, copying its fields verbatim."""
    fields_sql = "split(trim(TRAILING ')' FROM trim(LEADING '(' FROM line)), ',')"
    return firing_lines.withColumn("fields", expr(fields_sql)).selectExpr(
        *firing_lines.columns,
        "(size(fields) >= 9 AND get(fields, 1) != '') IS TRUE AS usable",
        "get(fields, 1) AS recipient",
        f"'{SUBJECT}' AS subject",
        "concat(get(fields, 2), get(fields, 6), get(fields, 8)) AS body",
    )


def build_digests(firings: DataFrame, batches_per_digest: int = 15) -> DataFrame:
    """Aggregate fired alerts into one digest per recipient and period.

    Aggregation runs in stages, by rule and then by symbol, so a high-volume recipient's alerts are
    never collected in a single task.
    """
    digest_key = ["recipient", "period_no"]
    return (
        firings.select(
            normalize_email("email").alias("recipient"),
            floor_div("batch_no", batches_per_digest).alias("period_no"),
            *RULE_KEY,
        )
        .groupBy(*digest_key, "symbol")
        .agg(expr("count(*) AS fired"), expr("count(DISTINCT rule_id) AS rules"))
        .groupBy(*digest_key)
        .agg(
            expr("sum(fired) AS n_firings"),
            expr("sum(rules) AS n_rules"),
            expr("count(*) AS n_symbols"),
            expr("min(struct(-fired, symbol)).symbol AS top_symbol"),
        )
    )
