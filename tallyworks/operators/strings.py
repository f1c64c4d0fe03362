"""Whitespace trimming for all string columns. See ``functions.text`` for column-level functions."""

from pyspark.sql import DataFrame

from tallyworks.functions.columns import sql, text_columns
from tallyworks.functions.text import strip
from tallyworks.operators.profiling import value_counts


def strip_strings(df: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from every string column."""
    return df.withColumns({name: strip(name) for name in text_columns(df)})


def audit_whitespace(df: DataFrame) -> DataFrame:
    """Count rows changed by stripping, and distinct values before and after, per string column."""
    return (
        value_counts(df, text_columns(df))
        .withColumn("stripped", strip("value"))
        .groupBy("column_name")
        .agg(
            *sql(
                "sum(if(value != stripped, occurrences, 0)) AS rows_stripped",
                "count(value) AS distinct_before",
                "count(DISTINCT stripped) AS distinct_after",
            )
        )
    )
