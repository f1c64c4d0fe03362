"""Find and remove duplicate rows and duplicate keys. All comparisons are null-safe.

Deduplication uses aggregations rather than window functions, so a skewed key is partially
aggregated in each task before the shuffle.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import (
    as_column,
    count_nulls_per_row,
    normalized_sql_exprs,
    quoted,
    sql,
)
from tallyworks.operators.skew import join_aggregate

KeyDedupStrategy = Literal["most_complete", "first", "last"]
ExactDedupStrategy = Literal["first", "last", "none"]

# SQL for the id of the row that each strategy keeps from a duplicate group, or null if none.
_KEPT_ROW_ID_EXPRS = {
    "first": "_first",
    "last": "_last",
    "none": "if(copies = 1, _first, NULL)",
}

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def _serialize_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    """Serialize ``keys`` to JSON that matches for two rows if and only if all their keys match."""
    fields = ", ".join(
        f"'{index}', {expr}"
        for index, expr in enumerate(normalized_sql_exprs(df, keys))
    )
    return F.to_json(F.expr(f"named_struct({fields})"), _LOSSLESS_JSON_OPTIONS)


def row_hash_columns(columns: Sequence[str]) -> list[Column]:
    """Return ``digest_0`` and ``digest_1``, which form a 128-bit hash for comparing wide rows."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join(
        f"{quoted(name)}, {quoted(name)} IS NULL" for name in columns
    )
    return sql(
        *(f"xxhash64({salt}, {hash_inputs}) AS digest_{salt}" for salt in range(2))
    )


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence counts in ``copies``."""
    return df.groupBy(*map(quoted, df.columns)).agg(F.count("*").alias("copies"))


def find_exact_duplicates(df: DataFrame) -> DataFrame:
    """Return each duplicated row once, with its occurrence count in ``copies``."""
    return count_row_occurrences(df).filter("copies > 1")


def find_key_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, including the first, and the count as ``key_rows``."""
    keyed_df = df.withColumn("_key", _serialize_keys(df, keys))
    duplicate_keys_df = (
        keyed_df.groupBy("_key")
        .agg(F.count("*").alias("key_rows"))
        .filter("key_rows > 1")
    )
    return join_aggregate(keyed_df, duplicate_keys_df, "_key").drop("_key")


def deduplicate_by_strategies(
    df: DataFrame, row_id: str, strategies: Sequence[ExactDedupStrategy]
) -> DataFrame:
    """Deduplicate on all columns except ``row_id``, applying several strategies in one pass.

    Returns the rows each strategy retains, with the strategy name in ``keep`` and the size of the
    duplicate group in ``copies``.
    """
    if unknown := set(strategies) - _KEPT_ROW_ID_EXPRS.keys():
        raise ValueError(
            f"keep must be one of {list(_KEPT_ROW_ID_EXPRS)}, not {sorted(unknown)}"
        )
    quoted_id = quoted(row_id)
    stack_args = ", ".join(
        f"'{name}', {_KEPT_ROW_ID_EXPRS[name]}" for name in strategies
    )
    return (
        df.groupBy(*(quoted(name) for name in df.columns if name != row_id))
        .agg(
            *sql(
                "count(*) AS copies",
                f"min({quoted_id}) AS _first",
                f"max({quoted_id}) AS _last",
            )
        )
        .selectExpr(
            "*", f"stack({len(strategies)}, {stack_args}) AS (keep, {quoted_id})"
        )
        .filter(f"{quoted_id} IS NOT NULL")
        .select("keep", *map(quoted, df.columns), "copies")
    )


def drop_exact_duplicates(
    df: DataFrame, keep: ExactDedupStrategy = "first", row_id: str | None = None
) -> DataFrame:
    """Deduplicate on all columns except ``row_id``, keeping the first, last or no duplicate."""
    renamed_df = df.toDF(
        *(name if name == row_id else f"_{i}" for i, name in enumerate(df.columns))
    )
    with_id_df = renamed_df if row_id else renamed_df.withColumn("_row", F.lit(0))
    return (
        deduplicate_by_strategies(with_id_df, row_id or "_row", [keep])
        .select(renamed_df.columns)
        .toDF(*df.columns)
    )


def drop_key_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    keep: KeyDedupStrategy = "most_complete",
) -> DataFrame:
    """Deduplicate by key, keeping the first row, the last, or the first with the fewest nulls.

    ``row_id`` must be unique and defines the row order. Only keys and ids go through the
    aggregation.
    """
    id_column = as_column(row_id)
    retained_id = {
        "most_complete": F.min_by(
            id_column, F.struct(count_nulls_per_row(df.columns), id_column)
        ),
        "first": F.min(id_column),
        "last": F.max(id_column),
    }[keep]
    retained_ids_df = (
        df.groupBy(*map(quoted, keys))
        .agg(retained_id.alias(row_id))
        .select(quoted(row_id))
    )
    return df.join(retained_ids_df, row_id, "left_semi").select(
        *map(quoted, df.columns)
    )


def mark_most_complete(df: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Add metrics to the rows that ``drop_key_duplicates`` keeps, leaving them null on other rows.

    The metrics are the row's ``null_fields``, the key's ``rows_removed``, and how many removed rows
    were ``exact_copies`` of an earlier row. Rows are compared by hash, so full rows are shuffled
    only once.
    """
    id_column = as_column(row_id)
    key_columns = [quoted(name) for name in keys]
    hash_columns = row_hash_columns([name for name in df.columns if name != row_id])
    metrics_df = (
        df.groupBy(
            *key_columns,
            *hash_columns,
            count_nulls_per_row(df.columns).alias("null_fields"),
        )
        .agg(F.min(id_column).alias(row_id), F.count("*").alias("_copies"))
        .groupBy(*key_columns)
        .agg(
            F.min(F.struct("null_fields", quoted(row_id))).alias("_kept"),
            *sql(
                "sum(_copies) - 1 AS rows_removed", "sum(_copies - 1) AS exact_copies"
            ),
        )
        .select("_kept.*", "rows_removed", "exact_copies")
    )
    metric_columns = metrics_df.drop(row_id).columns
    return df.join(metrics_df, row_id, "left").select(
        *map(quoted, df.columns), *metric_columns
    )


def find_removed_rows(
    original_df: DataFrame, retained_df: DataFrame, row_id: str | None = None
) -> DataFrame:
    """Return the rows removed by a step, matching on the unique ``row_id`` if one is given."""
    if row_id is None:
        return original_df.exceptAll(retained_df)
    removed_df = original_df.join(
        retained_df.select(quoted(row_id)), row_id, "left_anti"
    )
    return removed_df.select(*map(quoted, original_df.columns))


def before_after_summary(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return one row with the row, column and null counts before and after a cleaning step."""

    def select_null_counts(df: DataFrame, is_before: bool) -> DataFrame:
        return df.select(F.lit(is_before), count_nulls_per_row(df.columns)).toDF(
            "is_before", "nulls"
        )

    return (
        select_null_counts(before_df, True)
        .union(select_null_counts(after_df, False))
        .selectExpr(
            "count_if(is_before) AS rows_before",
            "count_if(NOT is_before) AS rows_after",
            "rows_before - rows_after AS rows_removed",
            "coalesce(try_divide(100 * rows_removed, rows_before), 0) AS removed_pct",
            f"{len(before_df.columns)} AS columns_before",
            f"{len(after_df.columns)} AS columns_after",
            "coalesce(sum(nulls) FILTER (WHERE is_before), 0) AS null_cells_before",
            "coalesce(sum(nulls) FILTER (WHERE NOT is_before), 0) AS null_cells_after",
        )
    )
