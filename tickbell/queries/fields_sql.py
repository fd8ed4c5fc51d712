"""DuckDB SQL helpers for parsing and formatting text fields, shared by the ``*_sql`` modules."""


def text(field: str) -> str:
    """Return SQL that converts an empty string to NULL."""
    return f"nullif({field}, '')"


def integer(field: str) -> str:
    """Return SQL that parses an optionally signed 64-bit integer."""
    return _cast_if_matches(field, "[+-]?[0-9]+", "BIGINT")


def number(field: str) -> str:
    """Return SQL that parses a decimal, ``NaN`` or ``Infinity``, ignoring surrounding spaces."""
    pattern = "[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)"
    return _cast_if_matches(f"trim({field}, ' ')", pattern, "DOUBLE")


def date(field: str) -> str:
    """Return SQL that parses a valid date in ``yyyy-MM-dd`` format."""
    return _cast_if_matches(field, "[0-9]{4}-[0-9]{2}-[0-9]{2}", "DATE")


def shortest_decimal(value: str) -> str:
    """Return SQL that formats a double as its shortest round-trip representation."""
    return rf"""CASE
        WHEN contains({value}::VARCHAR, 'inf') THEN replace({value}::VARCHAR, 'inf', 'Infinity')
        WHEN {value} = 0 OR abs({value}) >= 0.001 AND abs({value}) < 1e7 THEN {value}::VARCHAR
        ELSE regexp_replace(
            [s FOR s IN [printf('%.' || n || 'E', {value}) FOR n IN range(1, 17)]
                IF s::DOUBLE = {value}][1],
            'E[+]?(-?)0*', 'E\1')
    END"""


def _cast_if_matches(field: str, pattern: str, dtype: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, '{pattern}') THEN try_cast({field} AS {dtype}) END"
