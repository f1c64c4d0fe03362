"""Assertion helpers that compare Spark results with expected rows or DuckDB query results."""

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from tallyworks.sources.schemas import TABLE_SCHEMAS
from tallyworks.sources.tables import table_path

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DECIMAL(18,2)": "decimal(18,2)",
    "DECIMAL(28,2)": "decimal(28,2)",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return connection


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_rows(result_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing doubles with a tolerance of 1e-9."""
    double_mask = [dtype == "double" for _, dtype in result_df.dtypes]
    expected_rows = [
        tuple(
            float(value) if is_double and value is not None else value
            for value, is_double in zip(row, double_mask, strict=True)
        )
        for row in expected
    ]
    actual_rows = sorted(map(tuple, result_df.collect()), key=_sort_key)
    expected_rows.sort(key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the columns, types and rows match the result of running the query in DuckDB."""
    with connect(data_dir) as connection:
        schema = connection.execute(f"DESCRIBE {query}").fetchall()
        expected = connection.execute(query).fetchall()
    expected_dtypes = [
        (name, SPARK_TYPES.get(dtype, dtype)) for name, dtype, *_ in schema
    ]
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} is not {expected_dtypes}"
    assert_rows(result_df, expected)
