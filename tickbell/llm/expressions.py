"""Column expressions shared by the operators that run without Python workers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    transform,
)

# A word is a sequence of characters other than ASCII whitespace, as matched by \S on the JVM.
WORD_PATTERN = r"\S+"


def extract_words(text: Column | str) -> Column:
    """Return the words in ``text``, in order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an array in a logarithmic number of passes."""

    def add_shifted(acc: Column, level: Column) -> Column:
        offset = F.pow(lit(2), level).cast("int")
        return transform(acc, lambda x, i: x + coalesce(get(acc, i - offset), lit(0)))

    def scan(values: Column) -> Column:
        levels = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(levels, values, add_shifted)

    return bind_once(numbers, scan)
