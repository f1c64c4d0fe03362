"""Dropping and imputing missing values, with an audit report."""

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple, get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import as_column
from tallyworks.operators.ordering import forward_fill
from tallyworks.operators.profiling import aggregate_per_column
from tallyworks.operators.quantiles import exact_medians

ImputationStrategy = Literal["drop_rows", "median", "mean", "mode", "forward_fill"]


class ImputationResult(NamedTuple):
    """The imputed rows, the strategy for each column, and the constants used to fill nulls."""

    rows: DataFrame
    strategies: Mapping[str, ImputationStrategy]
    fill_values: Mapping[str, object]


def _str_or_none(value: object) -> str | None:
    return None if value is None else str(value)


def drop_null_rows(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the required columns."""
    for name in required_cols:
        df = df.filter(F.isnotnull(as_column(name)))
    return df


def compute_mode(df: DataFrame, column: str) -> object:
    """Return the most frequent non-null value (smallest on ties), or ``None`` if there is none."""
    counts = (
        df.groupBy(as_column(column).alias("value")).count().filter("value IS NOT NULL")
    )
    mode_row = counts.orderBy(F.desc("count"), "value").first()
    return mode_row and mode_row["value"]


def impute(
    df: DataFrame,
    strategies: Mapping[str, ImputationStrategy],
    order_by: str | None = None,
) -> ImputationResult:
    """Apply each column's imputation strategy. Fill values are computed after dropping rows.

    Median and mean imputation cast integer columns to double. ``forward_fill`` needs ``order_by``.
    """
    if unknown := set(strategies.values()) - set(get_args(ImputationStrategy)):
        raise ValueError(
            f"unknown strategies {sorted(unknown)}; use {get_args(ImputationStrategy)}"
        )

    def get_columns_for(strategy: ImputationStrategy) -> list[str]:
        return [name for name in strategies if strategies[name] == strategy]

    ffill_cols = get_columns_for("forward_fill")
    if ffill_cols and order_by is None:
        raise ValueError(
            "forward_fill needs order_by, because rows have no order of their own"
        )

    result_df = drop_null_rows(df, get_columns_for("drop_rows"))
    numeric_fills = exact_medians(result_df, get_columns_for("median"))
    if mean_cols := get_columns_for("mean"):
        numeric_fills |= dict(
            zip(
                mean_cols,
                result_df.agg(*(F.avg(as_column(name)) for name in mean_cols)).first(),
            )
        )
    mode_fills = {
        name: compute_mode(result_df, name) for name in get_columns_for("mode")
    }
    dtypes = dict(result_df.dtypes) | dict.fromkeys(numeric_fills, "double")
    fill_values = numeric_fills | mode_fills
    fill_exprs = {
        name: F.coalesce(as_column(name), F.lit(_str_or_none(value)).cast(dtypes[name]))
        for name, value in fill_values.items()
    }
    if ffill_cols:
        result_df = forward_fill(result_df, ffill_cols, order_by)
    return ImputationResult(result_df.withColumns(fill_exprs), strategies, fill_values)


def impute_mean_median(
    df: DataFrame,
    columns: Sequence[str],
    strategy: Literal["median", "mean"] = "median",
) -> DataFrame:
    """Fill nulls in each numeric column with its exact median or its mean."""
    return impute(df, dict.fromkeys(columns, strategy)).rows


def impute_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls in each column with its most frequent value."""
    return impute(df, dict.fromkeys(columns, "mode")).rows


def imputation_audit(original_df: DataFrame, imputation: ImputationResult) -> DataFrame:
    """Report each column's strategy, fill value, null counts before and after, and rows dropped."""
    columns = list(imputation.strategies)
    fill_values = imputation.fill_values
    stats_before = aggregate_per_column(
        original_df,
        columns,
        strategy=lambda name: F.lit(imputation.strategies[name]),
        fill_value=lambda name: F.lit(_str_or_none(fill_values.get(name))).cast(
            "string"
        ),
        nulls_before="count(*) - count({0})",
        rows_before="count(*)",
    )
    stats_after = aggregate_per_column(
        imputation.rows,
        columns,
        nulls_after="count(*) - count({0})",
        rows_after="count(*)",
    )
    return stats_before.join(stats_after, "column_name").selectExpr(
        "* EXCEPT (rows_before, rows_after)", "rows_before - rows_after AS rows_dropped"
    )
