"""Outlier detection, capping and removal. Nulls are never treated as outliers."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import as_column
from tallyworks.functions.numeric import clip, exceeds_threshold
from tallyworks.operators.profiling import aggregate_per_column
from tallyworks.operators.quantiles import to_decimal_fraction, exact_quantiles
from tallyworks.operators.scaling import zscore_scale

IQR_FACTOR = 1.5


class OutlierBounds(NamedTuple):
    """Inclusive bounds of non-outlier values; both are ``None`` for an empty or all-null column."""

    lower: float | None
    upper: float | None

    def excludes(self, column: str) -> Column:
        """Return a predicate for values strictly outside the bounds."""
        return F.coalesce(
            ~as_column(column).between(self.lower, self.upper), F.lit(False)
        )


def compute_iqr_bounds(
    df: DataFrame, columns: Sequence[str], factor: float = IQR_FACTOR
) -> dict[str, OutlierBounds]:
    """Compute ``[Q1 - factor * IQR, Q3 + factor * IQR]`` per column, using exact quartiles."""

    def compute_bounds(q1: float | None, q3: float | None) -> OutlierBounds:
        if q1 is None:
            return OutlierBounds(None, None)
        low = to_decimal_fraction(q1)
        high = to_decimal_fraction(q3)
        margin = to_decimal_fraction(factor) * (high - low)
        return OutlierBounds(float(low - margin), float(high + margin))

    quartiles = exact_quantiles(df, columns, [0.25, 0.75])
    return {name: compute_bounds(*quartiles[name]) for name in columns}


def flag_zscore_outliers(df: DataFrame, column: str, threshold: float = 3) -> DataFrame:
    """Add the absolute z-score as ``<column>_zscore`` and the ``is_outlier_zscore`` flag."""
    zscore_col = f"{column}_zscore"
    abs_zscore = F.abs(as_column(zscore_col))
    return zscore_scale(df, column).withColumns(
        {
            zscore_col: abs_zscore,
            "is_outlier_zscore": exceeds_threshold(abs_zscore, threshold),
        }
    )


def iqr_outliers(df: DataFrame, column: str, bounds: OutlierBounds) -> DataFrame:
    """Add ``is_outlier_iqr``, which is true for values outside the bounds."""
    return df.withColumn("is_outlier_iqr", bounds.excludes(column))


def flag_outliers(df: DataFrame) -> DataFrame:
    """Add ``is_outlier``: 1 if flagged by ``iqr_outliers`` or ``flag_zscore_outliers``, else 0."""
    return df.withColumn(
        "is_outlier", F.expr("int(is_outlier_iqr OR is_outlier_zscore)")
    )


def cap_outliers(df: DataFrame, column: str, bounds: OutlierBounds) -> DataFrame:
    """Add ``<column>_capped``, the value clipped to the bounds."""
    return df.withColumn(
        f"{column}_capped", clip(as_column(column).cast("double"), *bounds)
    )


def remove_outliers(df: DataFrame, column: str, bounds: OutlierBounds) -> DataFrame:
    """Drop the rows outside the bounds."""
    return df.filter(~bounds.excludes(column))


def build_outlier_log(
    df: DataFrame, bounds: Mapping[str, OutlierBounds], actions: Mapping[str, str]
) -> DataFrame:
    """Report the method, action, bounds and outlier count for each column in ``actions``."""
    return aggregate_per_column(
        df,
        list(actions),
        method="'IQR'",
        action=lambda name: F.lit(actions[name]),
        lower_bound=lambda name: F.lit(bounds[name].lower).cast("double"),
        upper_bound=lambda name: F.lit(bounds[name].upper).cast("double"),
        affected_rows=lambda name: F.count_if(bounds[name].excludes(name)),
    )
