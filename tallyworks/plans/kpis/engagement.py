"""Engagement metrics: active users, retention and activity over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import activity, kpis
from tallyworks.operators.filters import filter_recent_months
from tallyworks.sources.tables import load_table

# Customer types that are counted separately, keyed by output column name.
TRACKED_SEGMENTS = {"enterprise_users": "Enterprise", "smb_users": "SMB"}


def _load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "payments")


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers in each of the last 13 months, overall and per tracked segment."""
    recent_payments = filter_recent_months(
        _load_payments(spark, data_dir), "transaction_date"
    )
    return activity.monthly_active_users(recent_payments, TRACKED_SEGMENTS)


def retained_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers who paid in both the last 30 days and the preceding 30 days."""
    return kpis.find_retained_customers(_load_payments(spark, data_dir))


def daily_activity(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Compute daily revenue and paying customers for the last 30 days, including inactive days."""
    return activity.daily_activity(_load_payments(spark, data_dir), today)


def activity_by_day_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by weekday and hour, ranking the top three by count and by revenue."""
    hourly_activity = activity.activity_by_day_hour(_load_payments(spark, data_dir))
    return activity.rank_peak_windows(hourly_activity).drop("weekday")


def weekday_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot revenue into one row per hour of the day and one column per weekday."""
    return activity.weekday_heatmap(
        activity.activity_by_day_hour(_load_payments(spark, data_dir))
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users for every day of the login history."""
    logins = load_table(spark, data_dir, "logins")
    estimates = activity.approximate_active_users(logins, "user_id", "login_date")
    return estimates.withColumnRenamed("events", "logins")
