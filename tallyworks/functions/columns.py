"""Helpers for referencing and selecting columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnOrName) -> Column:
    """Convert a literal column name to a Column; return a Column unchanged."""
    return F.expr(quoted(value)) if isinstance(value, str) else value


def sql(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for ``agg`` and ``select``."""
    return [F.expr(expression) for expression in expressions]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the integer, floating-point and decimal columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def normalized_sql_exprs(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return SQL for each column, normalizing -0.0 to 0.0 so equal doubles format identically."""
    dtypes = dict(df.dtypes)
    return [
        quoted(name) + (" + 0" if dtypes[name] == "double" else "") for name in columns
    ]


def count_nulls_per_row(columns: Iterable[str]) -> Column:
    """Count the nulls across the given columns in each row."""
    return F.expr(" + ".join(f"int({quoted(name)} IS NULL)" for name in columns) or "0")


def literal_array(values: Iterable[object], element_type: str) -> Column:
    """Build a numeric or temporal array literal as one expression, avoiding per-item JVM calls."""
    items = ", ".join(f"'{value}'" for value in values)
    return F.expr(f"CAST(array({items}) AS array<{element_type}>)")
