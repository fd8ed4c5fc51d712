"""Validate quote service responses and flatten them into daily bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    length,
    posexplode,
    size,
    when,
)

from tickbell.functions.fields import BAR_LAYOUT, parse_fields
from tickbell.functions.quote_xml import quote_fields
from tickbell.sources.quote_service import FAILURE_MARKER

WINDOW_COLUMNS = ["start_date", "end_date"]
# The service's short error messages are well-formed XML, so they can only be detected by length.
MAX_ERROR_MESSAGE_LENGTH = 100
REJECTED_STATUSES = ("failed", "short", "malformed")
STATUSES = (*REJECTED_STATUSES, "no_quotes", "good")


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``status``, one of :data:`STATUSES`, and its raw ``quotes`` fields."""
    is_failed = isnull("body") | col("body").startswith(FAILURE_MARKER)
    is_short = length("body") <= MAX_ERROR_MESSAGE_LENGTH
    status = (
        when(is_failed, "failed")
        .when(is_short, "short")
        .when(isnull("quotes"), "malformed")
        .when(size("quotes") == 0, "no_quotes")
        .otherwise("good")
    )
    body_to_parse = when(~is_failed & ~is_short, col("body"))
    return responses.withColumn("quotes", quote_fields(body_to_parse)).withColumn(
        "status", status
    )


def is_rejected() -> Column:
    """Return whether a validated response is rejected. ``no_quotes`` is not a rejection."""
    return expr(f"status IN {REJECTED_STATUSES}")


def clear_parsed_bodies(validated: DataFrame) -> DataFrame:
    """Set ``body`` to null for successfully parsed responses to reduce storage."""
    return validated.withColumn("body", when(is_rejected(), col("body")))


def rejected_responses(validated: DataFrame) -> DataFrame:
    """Return rejected responses with their original columns and status."""
    return validated.filter(is_rejected()).drop("quotes")


def extract_bars(validated: DataFrame) -> DataFrame:
    """Return one bar per quote, with response metadata and ``quote_no``, its index in the body."""
    metadata_cols = validated.drop("symbols", "body", "quotes", "status").columns
    quotes = when(~is_rejected(), col("quotes"))
    return validated.select(
        *metadata_cols, posexplode(quotes).alias("quote_no", "fields")
    ).select(*metadata_cols, "quote_no", *parse_fields("fields", BAR_LAYOUT))


def failure_report(validated: DataFrame) -> DataFrame:
    """Count responses per date window, in total and by status."""
    return validated.groupBy(*WINDOW_COLUMNS).agg(
        count("*").alias("n_responses"),
        *(expr(f"count_if(status = '{status}') AS n_{status}") for status in STATUSES),
    )
