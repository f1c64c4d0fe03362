"""Z-score anomaly detection for time series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, as_column, sql
from tallyworks.functions.numeric import exceeds_threshold
from tallyworks.operators.series import SeriesSpec, get_latest_rows

# Exclusive lower z-score bound for each severity. All other scores are LOW.
SEVERITIES = {"CRITICAL": 3.0, "HIGH": 2.0, "MEDIUM": 1.5}


def anomaly_severity(z_score: ColumnOrName) -> Column:
    """Map the absolute value of a z-score to a severity level."""
    levels = (
        F.when(exceeds_threshold(F.abs(z_score), threshold), name)
        for name, threshold in SEVERITIES.items()
    )
    return F.coalesce(*levels, F.lit("LOW"))


def series_anomalies(
    df: DataFrame, column: str, series: SeriesSpec, threshold: float = 2.0
) -> DataFrame:
    """Compute each row's z-score against its entire series, including the row itself.

    Adds ``baseline_mean``, ``baseline_std`` (sample standard deviation), the absolute ``z_score``,
    ``severity`` and ``is_anomaly``. The z-score is 0 for a constant series.
    """
    value = as_column(column)
    window = Window.partitionBy(*series.by)
    has_variance = F.min(value).over(window) < F.max(value).over(window)
    z_score = F.abs(value - F.col("baseline_mean")) / F.col("baseline_std")
    return (
        df.withColumns(
            {
                "baseline_mean": F.avg(value).over(window),
                "baseline_std": F.when(
                    has_variance, F.stddev_samp(value).over(window)
                ).otherwise(0.0),
            }
        )
        .withColumn(
            "z_score",
            F.when(F.expr("baseline_std > 0"), z_score).when(F.isnotnull(value), 0.0),
        )
        .withColumns(
            {
                "severity": anomaly_severity("z_score"),
                "is_anomaly": exceeds_threshold("z_score", threshold),
            }
        )
    )


def anomaly_log(
    df: DataFrame,
    column: str,
    series: SeriesSpec,
    lookback_rows: int = 30,
    threshold: float = 2.0,
) -> DataFrame:
    """Return an ``OPEN`` log entry for each anomaly in the last ``lookback_rows`` of each series.

    The baseline is computed from those rows only.
    """
    scored_df = series_anomalies(
        get_latest_rows(df, series, lookback_rows), column, series, threshold
    )
    return scored_df.filter("is_anomaly").select(
        *series.by,
        as_column(series.time).alias("anomaly_date"),
        F.lit(column).alias("metric"),
        as_column(column).cast("double").alias("value"),
        *sql(
            f"baseline_mean - {threshold} * baseline_std AS expected_low",
            f"baseline_mean + {threshold} * baseline_std AS expected_high",
            "z_score",
            "severity",
            "'OPEN' AS status",
        ),
    )
