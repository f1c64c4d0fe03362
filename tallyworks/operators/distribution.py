"""Distribution statistics for a numeric column, and linear regression between two columns."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions import money
from tallyworks.functions.columns import as_column, sql
from tallyworks.functions.numeric import exceeds_threshold
from tallyworks.operators.outliers import IQR_FACTOR
from tallyworks.operators.quantiles import (
    exact_medians,
    exact_quantiles,
    grouped_quantiles,
)
from tallyworks.operators.scaling import compute_scaling_stats
from tallyworks.operators.skew import join_aggregate
from tallyworks.sources.tables import create_literal_table

PERCENTILES = {
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p90": 0.9,
    "p95": 0.95,
    "p99": 0.99,
}

_MOMENT_EXPRS = (
    "count(*) AS n",
    "avg(value) AS mean",
    "stddev_samp(value) * int(min(value) < max(value)) AS std",
    "min(value) AS min_value",
    "max(value) AS max_value",
)

# Beyond this many bandwidths, the Gaussian kernel underflows to 0 in double precision.
_KERNEL_CUTOFF = 39.0


def _select_non_null_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(as_column(column).cast("double").alias("value")).dropna()


def _compute_percentiles(values_df: DataFrame) -> dict[str, float | None]:
    quantiles = exact_quantiles(values_df, ["value"], list(PERCENTILES.values()))
    return dict(zip(PERCENTILES, quantiles["value"]))


def _literal_columns(stats: Mapping[str, float | None]) -> list[Column]:
    return [F.lit(value).cast("double").alias(name) for name, value in stats.items()]


def _shape_columns() -> list[Column]:
    skewness, kurtosis = sql(
        "if(min(value) < max(value), skewness(value), NULL)",
        "if(min(value) < max(value), kurtosis(value), NULL)",
    )
    return [
        skewness.alias("skewness"),
        kurtosis.alias("kurtosis"),
        F.when(F.isnotnull(skewness), exceeds_threshold(F.abs(skewness), 1)).alias(
            "skewed"
        ),
        F.when(F.isnotnull(kurtosis), exceeds_threshold(kurtosis, 3)).alias(
            "heavy_tailed"
        ),
    ]


def _tail_stat_columns(
    values_df: DataFrame, p25: float | None, p75: float | None
) -> list[Column]:
    value = F.col("value")
    tails = {"high": F.when(value > p75, value), "low": F.when(value < p25, value)}
    medians = exact_medians(values_df.withColumns(tails), list(tails))
    stat_columns = []
    for name, tail in tails.items():
        stat_columns.append(F.avg(tail).alias(f"{name}_mean"))
        stat_columns += _literal_columns({f"{name}_median": medians[name]})
    return stat_columns


def describe_percentiles(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the count, mean, sample stddev, min, max and exact ``PERCENTILES``."""
    values_df = _select_non_null_values(df, column)
    return values_df.agg(
        *sql(*_MOMENT_EXPRS), *_literal_columns(_compute_percentiles(values_df))
    )


def describe_shape(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the skewness and excess kurtosis.

    ``skewed`` flags absolute skewness above 1, and ``heavy_tailed`` flags excess kurtosis above 3.
    """
    return _select_non_null_values(df, column).agg(*_shape_columns())


def compare_tails(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the mean and median of the upper (> Q3) and lower (< Q1) tails."""
    values_df = _select_non_null_values(df, column)
    return values_df.agg(
        *_tail_stat_columns(
            values_df, *exact_quantiles(values_df, ["value"], [0.25, 0.75])["value"]
        )
    )


def describe_distribution(df: DataFrame, column: str) -> DataFrame:
    """Return percentile, shape and tail statistics in one row, sharing passes over the data."""
    values_df = _select_non_null_values(df, column)
    percentiles = _compute_percentiles(values_df)
    tail_columns = _tail_stat_columns(values_df, percentiles["p25"], percentiles["p75"])
    return values_df.agg(
        *sql(*_MOMENT_EXPRS),
        *_literal_columns(percentiles),
        *_shape_columns(),
        *tail_columns,
    )


def compute_histogram(
    df: DataFrame, column: str, num_bins: int = 50, decimals: int | None = None
) -> DataFrame:
    """Return ``bin_no, lower_edge, upper_edge, count`` for equal-width bins, including empty ones.

    The last bin includes the maximum, and a constant column has one bin. Set ``decimals`` to the
    values' number of decimal places (e.g. 2 for money) to bin values on an edge exactly.
    """
    scale = 10 ** (decimals or 0)
    values_df = _select_non_null_values(df, column)
    if decimals is not None:
        values_df = values_df.selectExpr(f"rint(value * {scale}) AS value")
    stats = compute_scaling_stats(values_df, "value")
    min_value = stats.low or 0.0
    max_value = stats.high or 0.0
    num_bins = num_bins if min_value < max_value else min(stats.values, 1)
    index_expr = f"floor(try_divide({num_bins} * (value - {min_value!r}D), {max_value - min_value!r}D))"
    binned_df = values_df.selectExpr(
        f"least({index_expr}, {num_bins - 1}) AS index", "1 AS rows"
    )
    all_bins_df = df.sparkSession.range(num_bins, numPartitions=1).selectExpr(
        "id AS index", "0 AS rows"
    )
    bin_width = (max_value - min_value) / max(num_bins, 1)
    return (
        binned_df.union(all_bins_df)
        .groupBy("index")
        .agg(F.sum("rows").alias("count"))
        .selectExpr(
            "int(index + 1) AS bin_no",
            f"({min_value!r}D + index * {bin_width!r}D) / {scale} AS lower_edge",
            f"({min_value!r}D + bin_no * {bin_width!r}D) / {scale} AS upper_edge",
            "count",
        )
    )


def estimate_kernel_density(
    df: DataFrame, column: str, num_points: int = 1000, tolerance: float = 2e-4
) -> DataFrame:
    """Return ``point_no, x, bandwidth, density`` for a Gaussian KDE on a grid, using Scott's rule.

    The grid extends half the data range beyond each end. Values are first aggregated into bins much
    narrower than the bandwidth, and each bin contributes only to nearby grid points. The error of
    each approximation is at most ``tolerance`` times the peak density. The result is empty if the
    column has no variance.
    """
    spark = df.sparkSession
    values_df = _select_non_null_values(df, column)
    stats = compute_scaling_stats(values_df, "value")
    if not stats.sample_std:
        return create_literal_table(
            spark, [], "point_no int, x double, bandwidth double, density double"
        )

    bandwidth = stats.sample_std * stats.values**-0.2
    grid_start = stats.low - (stats.high - stats.low) / 2
    grid_step = 2 * (stats.high - stats.low) / (num_points - 1)
    # Distances below are in units of bandwidth. Every value is within half a step of a grid point,
    # which gives a lower bound on the peak density and hence a safe cutoff radius for the kernel.
    scaled_step = grid_step / bandwidth
    radius = min(
        math.sqrt((scaled_step / 2) ** 2 + 2 * math.log(num_points / tolerance)),
        _KERNEL_CUTOFF,
    )
    bin_width = math.sqrt(8 * tolerance) / radius
    contributions_df = (
        values_df.selectExpr(f"(value - {grid_start!r}D) / {bandwidth!r}D AS at")
        .groupBy(F.expr(f"floor(at / {bin_width!r}D)"))
        .agg(*sql("avg(at) AS centre", "count(*) AS rows"))
        .selectExpr(
            "centre",
            "rows",
            f"""explode(sequence(greatest(floor((centre - {radius!r}D) / {scaled_step!r}D), 0),
                                 least(ceil((centre + {radius!r}D) / {scaled_step!r}D), {num_points - 1})))
                AS index""",
        )
        .selectExpr("index", f"index * {scaled_step!r}D - centre AS distance", "rows")
        .selectExpr("index", "rows * exp(-distance * distance / 2) AS mass")
    )
    grid_df = spark.range(num_points, numPartitions=1).selectExpr(
        "id AS index", "0D AS mass"
    )
    return (
        contributions_df.union(grid_df)
        .groupBy("index")
        .agg(F.sum("mass").alias("mass"))
        .selectExpr(
            "int(index + 1) AS point_no",
            f"{grid_start!r}D + index * {grid_step!r}D AS x",
            f"{bandwidth!r}D AS bandwidth",
            f"mass / {stats.values * bandwidth * math.sqrt(math.tau)!r}D AS density",
        )
    )


def fit_linear_trend(df: DataFrame, amount: str, response: str, by: str) -> DataFrame:
    """Fit a least-squares regression of ``response`` on a monetary ``amount`` for each group.

    Rows with an amount outside the group's IQR bounds are counted as outliers and not fitted.
    """
    points_df = df.select(as_column(by), money.cents(amount), as_column(response)).toDF(
        by, "x", "y"
    )
    points_df = points_df.dropna()
    quartiles_df = grouped_quantiles(points_df, "x", {"q1": 0.25, "q3": 0.75}, [by])
    margin = f"{IQR_FACTOR}D * (q3 - q1)"
    return (
        join_aggregate(points_df, quartiles_df, by)
        .selectExpr(
            by,
            "y",
            f"if(x BETWEEN q1 - {margin} AND q3 + {margin}, x / 100, NULL) AS x",
        )
        .groupBy(by)
        .agg(
            *sql(
                "count(x) AS points",
                "count(*) - count(x) AS outliers",
                "if(min(x) < max(x), regr_slope(y, x), NULL) AS slope",
                "if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept",
            )
        )
    )
