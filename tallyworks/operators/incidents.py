"""Detect the hour of a payment incident and the affected segments. All rates are success rates."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import as_column, sql
from tallyworks.functions.dates import moment
from tallyworks.functions.numeric import exceeds_threshold
from tallyworks.sources.schemas import FAILED, SUCCEEDED

# Dimensions used to segment payments, in tie-breaking order.
DIMENSIONS = ("payment_method", "customer_type", "region", "device_type")

AFFECTED_RATE_THRESHOLD = 0.5


class Incident(NamedTuple):
    """The day and hour of an incident. Both are ``None`` if no payment has a timestamp."""

    day: date | None = None
    hour: int | None = None

    def on_that_day(self) -> Column:
        """Return a predicate matching payments on the incident day."""
        return _in_time_range(moment(self.day), moment(self.day, 1))

    def in_that_hour(self) -> Column:
        """Return a predicate matching payments in the incident hour."""
        if self.day is None:
            return F.lit(False)
        start = datetime.combine(self.day, time(self.hour))
        return _in_time_range(moment(start), moment(start + timedelta(hours=1)))


def _in_time_range(start: Column, end: Column) -> Column:
    timestamp = F.col("transaction_date")
    return (timestamp >= start) & (timestamp < end)


def _aggregate_hourly(payments_df: DataFrame) -> DataFrame:
    return (
        payments_df.filter("transaction_date IS NOT NULL")
        .groupBy(
            *sql("date(transaction_date) AS day", "hour(transaction_date) AS hour")
        )
        .agg(*sql("count(*) AS attempts", f"count_if({SUCCEEDED}) AS successes"))
    )


def detect_incident(payments_df: DataFrame) -> Incident:
    """Return the hour with the lowest success rate on the first anomalous day.

    A day is anomalous if its rate is more than one standard deviation below the mean daily rate.
    If there is none, the day with the lowest rate is used. Ties go to the earliest day and hour.
    """
    daily_df = (
        _aggregate_hourly(payments_df)
        .groupBy("day")
        .agg(
            *sql(
                "sum(successes) / sum(attempts) AS rate",
                "min_by(hour, struct(successes / attempts, hour)) AS hour",
            )
        )
    )
    rate_shortfall = F.expr("avg(rate) OVER () - stddev_samp(rate) OVER () - rate")
    incident_row = (
        daily_df.withColumn(
            "mildness",
            F.when(exceeds_threshold(rate_shortfall, 0), -1).otherwise(F.col("rate")),
        )
        .orderBy("mildness", "day")
        .first()
    )
    return (
        Incident(incident_row["day"], incident_row["hour"])
        if incident_row
        else Incident()
    )


def incident_overview(payments_df: DataFrame, incident: Incident) -> DataFrame:
    """Return one row with the incident hour's attempts and rate, and the adjacent hours' rates."""
    rate_at_offset = (
        "max(successes / attempts) FILTER (WHERE hour = problem_hour + {})".format
    )
    return (
        _aggregate_hourly(payments_df.filter(incident.on_that_day()))
        .withColumn("problem_hour", F.lit(incident.hour).cast("int"))
        .groupBy(F.col("day").alias("problem_day"), "problem_hour")
        .agg(
            *sql(
                "max(attempts) FILTER (WHERE hour = problem_hour) AS attempts",
                f"{rate_at_offset(0)} AS success_rate",
                f"{rate_at_offset(-1)} AS rate_before",
                f"{rate_at_offset(1)} AS rate_after",
            )
        )
    )


def incident_crosstab(
    payments_df: DataFrame, incident: Incident, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Return each segment's attempts in and outside the incident hour, and its rate in that hour.

    Each dimension also has a subtotal row, with a null ``value``, that covers all of its values.
    """
    count_columns = ["inside", "succeeded", "attempts"]
    counts_df = (
        payments_df.filter("transaction_date IS NOT NULL")
        .groupBy(*dimensions)
        .agg(
            F.count_if(incident.in_that_hour()),
            F.count_if(incident.in_that_hour() & F.expr(SUCCEEDED)),
            F.count("*"),
        )
        .toDF(*dimensions, *count_columns)
    )
    return (
        counts_df.unpivot(count_columns, list(dimensions), "dimension", "value")
        .filter("value IS NOT NULL")
        .groupingSets([["dimension", "value"], ["dimension"]], "dimension", "value")
        .agg(*sql(*(f"sum({name}) AS {name}" for name in count_columns)))
        .selectExpr(
            "dimension",
            "value",
            "inside AS incident_attempts",
            "attempts - inside AS other_attempts",
            "attempts AS total_attempts",
            "try_divide(succeeded, inside) AS incident_rate",
            f"(incident_rate < {AFFECTED_RATE_THRESHOLD}) IS TRUE AS affected",
        )
    )


def incident_segments(
    payments_df: DataFrame, incident: Incident, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Return the dimension values seen in the incident hour, sorted by ascending success rate."""
    dimension_order = F.array_position(
        F.array(*map(F.lit, dimensions)), F.col("dimension")
    )
    return (
        incident_crosstab(
            payments_df.filter(incident.in_that_hour()), incident, dimensions
        )
        .filter("value IS NOT NULL")
        .drop("other_attempts", "total_attempts")
        .orderBy("incident_rate", dimension_order, "value")
    )


def incident_errors(payments_df: DataFrame, incident: Incident) -> DataFrame:
    """Return the incident hour's error messages and their share of failures, most frequent first."""
    failures_df = payments_df.filter(incident.in_that_hour()).filter(FAILED)
    total_failures = failures_df.selectExpr("count(*)").scalar()
    return (
        failures_df.filter("error_message IS NOT NULL")
        .groupBy("error_message")
        .agg(F.count("*").alias("failures"))
        .withColumn("share", F.try_divide("failures", total_failures))
        .orderBy(F.desc("failures"), "error_message")
    )


def incident_findings(payments_df: DataFrame, incident: Incident) -> DataFrame:
    """Return the incident overview with the most affected segment and the most frequent error."""
    worst_segment_df = (
        incident_segments(payments_df, incident).filter("affected").limit(1)
    )
    top_error_df = incident_errors(payments_df, incident).limit(1)
    return (
        incident_overview(payments_df, incident)
        .withColumns(
            {
                "worst": worst_segment_df.selectExpr(
                    "struct(dimension, value)"
                ).scalar(),
                "error": top_error_df.selectExpr(
                    "struct(error_message, share)"
                ).scalar(),
            }
        )
        .selectExpr(
            "* EXCEPT (worst, error)",
            "worst.dimension AS affected_dimension",
            "worst.value AS affected_value",
            "error.error_message AS top_error",
            "error.share AS top_error_share",
        )
    )


def incident_timeline(
    payments_df: DataFrame, incident: Incident, dimension: str = "payment_method"
) -> DataFrame:
    """Return the incident day's hourly rates: overall, for the worst segment and for all others."""
    worst_segment = incident_segments(payments_df, incident, [dimension]).first()
    affected_value = F.lit(worst_segment and worst_segment["value"]).cast("string")
    return (
        payments_df.filter(incident.on_that_day())
        .withColumns(
            {
                "hit": as_column(dimension) == affected_value,
                "pct": F.expr(f"if({SUCCEEDED}, 100, 0)"),
            }
        )
        .groupBy(
            *sql(
                "date(transaction_date) AS problem_day",
                "hour(transaction_date) AS hour",
            )
        )
        .agg(
            affected_value.alias("affected_value"),
            *sql(
                "count(*) AS attempts",
                "avg(pct) AS overall_pct",
                "avg(pct) FILTER (WHERE hit) AS affected_pct",
                "avg(pct) FILTER (WHERE hit IS NOT TRUE) AS other_pct",
            ),
        )
    )
