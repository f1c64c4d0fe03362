"""Min-max and z-score scaling of numeric columns."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import as_column
from tallyworks.functions.numeric import has_multiple_values


class ScalingStats(NamedTuple):
    """Summary statistics of a column. Standard deviations are ``None`` unless the values vary."""

    values: int
    low: float | None
    high: float | None
    mean: float | None
    population_std: float | None
    sample_std: float | None


def compute_scaling_stats(df: DataFrame, column: str) -> ScalingStats:
    """Compute a column's statistics in one pass. Reuse them to scale new data consistently."""
    value = as_column(column).cast("double")
    stddevs = (
        F.when(has_multiple_values(value), std(value))
        for std in (F.stddev_pop, F.stddev_samp)
    )
    stats_df = df.agg(
        F.count(value), F.min(value), F.max(value), F.avg(value), *stddevs
    )
    return ScalingStats(*stats_df.first())


def minmax_scale(
    df: DataFrame, column: str, spread: ScalingStats | None = None
) -> DataFrame:
    """Add ``<column>_normalized``, mapping min to 0 and max to 1; null if all values are equal."""
    spread = spread or compute_scaling_stats(df, column)
    low, high = (F.lit(bound).cast("double") for bound in (spread.low, spread.high))
    return df.withColumn(
        f"{column}_normalized", F.try_divide(as_column(column) - low, high - low)
    )


def zscore_scale(
    df: DataFrame, column: str, spread: ScalingStats | None = None
) -> DataFrame:
    """Add ``<column>_zscore`` in population standard deviations; null if all values are equal."""
    spread = spread or compute_scaling_stats(df, column)
    mean, std = (
        F.lit(stat).cast("double") for stat in (spread.mean, spread.population_std)
    )
    return df.withColumn(
        f"{column}_zscore", F.try_divide(as_column(column) - mean, std)
    )
