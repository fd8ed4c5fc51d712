"""Parse and serialize the fields of delimited text lines.

Quoting is not supported. Every parser returns null for a missing, empty or malformed field, and
is stricter than Spark's cast, which accepts ``' 12'`` as an integer, ``'inf'`` or ``'1d'`` as a
number and ``'2015-2'`` as a date.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, get, when

Layout = Mapping[str, Callable[[Column], Column]]

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
NUMBER_PATTERN = r"\A *[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity) *\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def text(field: Column) -> Column:
    """Parse a non-empty string, preserving case and whitespace."""
    return when(field != "", field)


def integer(field: Column) -> Column:
    """Parse a 64-bit integer written as ASCII digits with an optional sign."""
    return when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))


def number(field: Column) -> Column:
    """Parse a decimal (optional sign and exponent), ``NaN`` or ``Infinity``; allow space padding."""
    return when(field.rlike(NUMBER_PATTERN), field.try_cast("double"))


def date(field: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return when(field.rlike(DATE_PATTERN), field.try_cast("date"))


# Field names and parsers for each record type, in field order.
TICK_LAYOUT: Layout = {
    "tick_time": integer,
    "symbol": text,
    "price": number,
    "volume": integer,
}
RULE_LAYOUT: Layout = {
    "rule_id": integer,
    "email": text,
    "symbol": text,
    "delay_ms": integer,
    "op": text,
    "field": text,
    "threshold": number,
}
BAR_LAYOUT: Layout = {
    "symbol": text,
    "trade_date": date,
    "open_price": number,
    "high_price": number,
    "low_price": number,
    "close_price": number,
    "volume": integer,
    "adj_close": number,
}


def parse_fields(fields: Column | str, layout: Layout) -> list[Column]:
    """Return one typed column per entry in ``layout``, ignoring extra fields."""
    return [
        parse(get(fields, i)).alias(name)
        for i, (name, parse) in enumerate(layout.items())
    ]


def join_fields(names: Iterable[str], separator: str = ",") -> Column:
    """Concatenate the named columns into a delimited line, writing nulls as empty fields."""
    return concat_ws(
        separator, *(expr(f"coalesce(string({name}), '')") for name in names)
    )
