"""Convert user submissions into lines for the rule and portfolio feeds.

Nothing is validated here: the alert job is solely responsible for rejecting invalid lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickbell.functions.fields import RULE_LAYOUT
from tickbell.operators.ordering import add_row_numbers

_FIELDS_PER_RULE = len(RULE_LAYOUT) - 1


def format_rule_lines(submissions: DataFrame, first_id: int = 0) -> DataFrame:
    """Return one feed ``line`` per submitted rule, with consecutive ids in submission order."""
    rules = (
        submissions.filter("kind = 'rule' AND line IS NOT NULL")
        .selectExpr("submitted_at", "submission_id", "split(line, ',') AS fields")
        .selectExpr(
            "submitted_at",
            "submission_id",
            f"posexplode({_field_groups_sql(skip=0, width=_FIELDS_PER_RULE, glue=',')}) AS (place, terms)",
        )
    )
    return add_row_numbers(
        rules, ["submitted_at", "submission_id", "place"], "n"
    ).selectExpr(
        f"n + {first_id}L AS rule_id",
        "submission_id",
        f"concat(n + {first_id}L, ',', terms) AS line",
    )


def format_portfolio_lines(submissions: DataFrame) -> DataFrame:
    """Convert ``name,symbol,shares,...`` to the feed format ``name,symbol:shares,...``."""
    return (
        submissions.filter("kind = 'portfolio' AND line != ''")
        .selectExpr("submission_id", "split(line, ',') AS fields")
        .selectExpr(
            "submission_id",
            "fields[0] AS portfolio",
            f"{_field_groups_sql(skip=1, width=2, glue=':')} AS pairs",
        )
        .selectExpr(
            "submission_id",
            "portfolio",
            "bigint(size(pairs)) AS n_positions",
            "concat_ws(',', portfolio, pairs) AS line",
        )
    )


def _field_groups_sql(skip: int, width: int, glue: str) -> str:
    """Return SQL that splits the fields after the first ``skip`` into groups of ``width``.

    Each group is joined with the delimiter ``glue``. An incomplete trailing group is dropped.
    """
    n_groups_sql = f"int((size(fields) - {skip}) div {width})"
    group_sql = (
        f"array_join(slice(fields, {skip + 1} + i * {width}, {width}), '{glue}')"
    )
    return f"transform(array_repeat(0, {n_groups_sql}), (unused, i) -> {group_sql})"
