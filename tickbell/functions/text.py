"""String formatting for emails and quote service requests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    printf,
    regexp_replace,
    replace,
    sequence,
    transform,
    trim,
    url_encode,
    when,
)

# Differences between the form encoding of ``url_encode`` and the quote service's encoding.
_SERVICE_ESCAPES = {
    "+": "%20",
    "%28": "(",
    "%29": ")",
    ".": "%2E",
    "*": "%2A",
    "_": "%5F",
}


def replace_each(value: Column, replacements: Mapping[str, str]) -> Column:
    """Apply literal replacements in order."""
    for old, new in replacements.items():
        value = replace(value, lit(old), lit(new))
    return value


def percent_encode(value: Column) -> Column:
    """Percent-encode every UTF-8 byte except ASCII letters, digits, hyphens and parentheses."""
    return replace_each(url_encode(value), _SERVICE_ESCAPES)


def normalize_email(email: str) -> Column:
    """Trim and lowercase an email address for use as a recipient key."""
    return lower(trim(email))


def shortest_decimal(col_name: str) -> Column:
    """Format a double with the fewest digits that round-trip, such as ``100.0`` or ``1.25E7``.

    Before Java 19 a cast can produce extra digits in scientific notation (``2e23`` becomes
    ``1.9999999999999998E23``), so values in that notation use the lowest precision that round-trips.
    """
    value = col(col_name)
    as_string = value.cast("string")
    candidates = transform(
        sequence(lit(1), lit(16)),
        lambda precision: printf(concat(lit("%."), precision, lit("E")), value),
    )
    shortest = get(
        F.filter(candidates, lambda candidate: candidate.cast("double") == value), 0
    )
    normalized = regexp_replace(shortest, r"E\+?(-?)0*", "E$1")
    return when(as_string.contains("E"), coalesce(normalized, as_string)).otherwise(
        as_string
    )
