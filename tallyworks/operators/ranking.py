"""Ranking, percent of total and top-k selection.

``share_of_total``, ``average_rank`` and ``is_top_row`` use windows over the whole table, so they
suit summaries with one row per segment or period. ``with_row_rank`` and ``top_k`` scale to tables
of any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, as_column, quoted
from tallyworks.functions.numeric import percent
from tallyworks.operators.ordering import with_row_number


def share_of_total(value: ColumnOrName, partition_by: Sequence[str] = ()) -> Column:
    """Return each value as a percentage of the grand total, or of its ``partition_by`` group."""
    return percent(value, F.sum(value).over(Window.partitionBy(*partition_by)))


def average_rank(value: ColumnOrName, descending: bool = False) -> Column:
    """Return the 1-based rank, averaging the positions of ties. Null values get a null rank."""
    window = Window.orderBy(
        F.desc_nulls_last(value) if descending else F.asc_nulls_last(value)
    )
    min_rank = F.rank().over(window)
    max_rank = F.count("*").over(window)
    return F.when(F.isnotnull(value), (min_rank + max_rank) / 2)


def is_top_row(value: ColumnOrName, tie_breaker: ColumnOrName) -> Column:
    """Flag the single row with the highest value, breaking ties by the lowest ``tie_breaker``."""
    row_number = F.row_number().over(
        Window.orderBy(F.desc_nulls_last(value), tie_breaker)
    )
    return F.isnotnull(value) & (row_number == 1)


def top_key_per_metric(
    df: DataFrame, key: str, metrics: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the key with the highest ``value`` per group and ``metric`` (lowest key on ties)."""
    values = df.select(
        *by, key, *(as_column(name).cast("double").alias(name) for name in metrics)
    )
    return (
        values.unpivot([*by, key], list(map(quoted, metrics)), "metric", "value")
        .filter("value IS NOT NULL")
        .groupBy(*by, "metric")
        .agg(
            F.min_by(key, F.struct(F.negative("value"), key)).alias(key),
            F.max("value").alias("value"),
        )
    )


def top_k(
    df: DataFrame,
    column: str,
    k: int,
    tie_breakers: Sequence[str],
    rank_column: str = "position",
    share_ranks: bool = False,
) -> DataFrame:
    """Return the top ``k`` rows by ``column``, ranked from 1. Each task keeps only its local top k.

    With ``share_ranks``, tied rows get the same rank, leaving gaps in the sequence.
    """
    sort_keys = [F.desc_nulls_last(column), *map(F.asc_nulls_last, tie_breakers)]
    window = Window.orderBy(sort_keys[0] if share_ranks else sort_keys)
    return (
        df.orderBy(*sort_keys).limit(k).withColumn(rank_column, F.rank().over(window))
    )


def with_row_rank(df: DataFrame, column: str, id_column: str) -> DataFrame:
    """Add ``<column>_rank``, ordered by value descending, then ID. Null values get a null rank."""
    rank_column = f"{column}_rank"
    ranked = with_row_number(
        df, [F.desc_nulls_last(quoted(column)), quoted(id_column)], rank_column
    )
    return ranked.withColumn(
        rank_column, F.when(F.isnotnull(as_column(column)), as_column(rank_column))
    )
