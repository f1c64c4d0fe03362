"""Check metrics against thresholds, bands and targets."""

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import as_column
from tallyworks.sources.tables import create_literal_table


class Threshold(NamedTuple):
    """Alert when a metric is strictly above, or strictly below, a value."""

    metric: str
    direction: Literal["above", "below"]
    threshold: float
    severity: str


class Band(NamedTuple):
    """An inclusive range of acceptable values."""

    low: float
    high: float


# Dashboard alert thresholds. Churn and null rates are in percent; order value is in dollars.
DASHBOARD_THRESHOLDS = (
    Threshold("churn_rate", "above", 7.0, "critical"),
    Threshold("avg_order_value", "below", 30.0, "warning"),
    Threshold("null_percentage", "above", 5.0, "warning"),
)

# Expected ranges for an outlet's daily metrics.
DAILY_BANDS = {
    "daily_revenue": Band(5_000, 50_000),
    "transaction_count": Band(100, 10_000),
    "signup_rate": Band(10, 500),
}


def with_alerts(
    metrics: DataFrame, thresholds: Sequence[Threshold] = DASHBOARD_THRESHOLDS
) -> DataFrame:
    """Left join ``metric, value`` rows to the direction, threshold and severity of each breach."""
    if invalid_directions := {rule.direction for rule in thresholds} - {
        "above",
        "below",
    }:
        raise ValueError(
            f"a direction is 'above' or 'below', not {sorted(invalid_directions)}"
        )
    rules_df = create_literal_table(
        metrics.sparkSession,
        thresholds,
        "watched string, direction string, threshold double, severity string",
    )
    join_condition = "metric = watched AND if(direction = 'above', value > threshold, value < threshold)"
    return metrics.join(rules_df, F.expr(join_condition), "left").drop("watched")


def most_severe_alerts(
    metrics: DataFrame, thresholds: Sequence[Threshold] = DASHBOARD_THRESHOLDS
) -> DataFrame:
    """Return one ``metric, value, alert`` row per metric, with its highest breach severity.

    Critical breaches take priority, followed by the breached threshold closest to the value.
    """
    priority = "struct(severity = 'critical', -abs(value - threshold), severity)"
    grouped_alerts = with_alerts(metrics, thresholds).groupBy("metric", "value")
    return grouped_alerts.agg(F.expr(f"max_by(severity, {priority}) AS alert"))


def threshold_alerts(
    metrics: DataFrame, thresholds: Sequence[Threshold] = DASHBOARD_THRESHOLDS
) -> DataFrame:
    """Return threshold breaches, each with a ``message``. Missing metrics trigger no alerts."""
    message = F.format_string(
        "%s is %.2f, %s %s", "metric", "value", "direction", "threshold"
    )
    breaches_df = with_alerts(metrics, thresholds).filter("severity IS NOT NULL")
    return breaches_df.withColumn("message", message)


def band_alerts(
    df: DataFrame, keys: Sequence[str], bands: Mapping[str, Band] = DAILY_BANDS
) -> DataFrame:
    """Return one alert per value strictly outside its band: HIGH if below, MEDIUM if above."""
    metric_structs = (
        F.struct(
            F.lit(name).alias("metric"),
            as_column(name).cast("double").alias("value"),
            F.lit(float(band.low)).alias("low"),
            F.lit(float(band.high)).alias("high"),
        )
        for name, band in bands.items()
    )
    return (
        df.select(*keys, F.inline(F.array(*metric_structs)))
        .filter("value < low OR value > high")
        .selectExpr(
            *keys,
            "metric",
            "value",
            "if(value < low, low, high) AS threshold",
            "if(value < low, 'BELOW_MIN', 'ABOVE_MAX') AS direction",
            "if(value < low, 'HIGH', 'MEDIUM') AS severity",
        )
    )


def kpi_targets(metrics: DataFrame, targets: Mapping[str, Band]) -> DataFrame:
    """Return ``PASS`` or ``ALERT`` for each KPI target. Missing metrics default to 0."""
    targets_df = create_literal_table(
        metrics.sparkSession,
        ((name, *band) for name, band in targets.items()),
        "metric string, target_min double, target_max double",
    )
    return targets_df.join(metrics, "metric", "left").selectExpr(
        "metric AS kpi_name",
        "coalesce(value, 0) AS actual_value",
        "target_min",
        "target_max",
        "if(actual_value >= target_min AND actual_value <= target_max, 'PASS', 'ALERT') AS status",
    )
