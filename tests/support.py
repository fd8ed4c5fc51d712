"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickbell.operators.skew import BROADCAST_LIMIT_SETTING
from tickbell.sources.tables import SCHEMAS

NAN = float("nan")
INF = float("inf")

# Disable size-based broadcasts and partition coalescing to plan small inputs like large ones.
LARGE_DATA_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of the stored table ``name``."""
    return spark.createDataFrame(arrow_table(name, rows))


def arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Create an in-memory Arrow table with the schema of the stored table ``name``."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def read_output_lines(output_dir: Path) -> list[str]:
    """Read the lines of all part files under ``output_dir``, in path order."""
    files = sorted(output_dir.rglob("part-*"))
    return [line for file in files for line in file.read_text().splitlines()]


def run_sql(statement: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    """Run DuckDB SQL over the tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection.execute(statement)


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the SQL result. Return the row count."""
    expected = run_sql(statement, data_dir)
    expected_dtypes = [
        (name, str(dtype).lower().replace("varchar", "string"))
        for name, dtype, *_ in expected.description
    ]
    assert result_df.dtypes == expected_dtypes
    rows = result_df.collect()
    assert_same_rows(rows, expected.fetchall())
    return len(rows)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, treating NaNs as equal and allowing rounding error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _values_match(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        both_nan = math.isnan(actual) and math.isnan(wanted)
        return both_nan or math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return actual == wanted


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so rounding rarely affects row order."""
    exact = [
        (1, value) if value is not None and not isinstance(value, float) else (0,)
        for value in row
    ]
    doubles = [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]
    return exact, doubles
