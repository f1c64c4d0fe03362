"""Revenue by segment, product, customer and period."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyworks.functions.dates import month_start
from tallyworks.operators import revenue
from tallyworks.operators.distribution import PERCENTILES
from tallyworks.operators.quantiles import approximate_quantiles
from tallyworks.operators.series import SeriesSpec, resample
from tallyworks.plans.orders.reports import REPORTING_START
from tallyworks.sources.schemas import SUCCEEDED
from tallyworks.sources.tables import load_table


def _load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "payments")


def revenue_mix(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Aggregate the last 30 days of successful revenue and orders by customer type and product."""
    return revenue.revenue_mix(
        _load_payments(spark, data_dir), ["customer_type", "product"], as_of
    )


def revenue_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down total revenue by customer type, then product, with shares of the parent level."""
    return revenue.revenue_decomposition(_load_payments(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue share of each customer decile."""
    return revenue.revenue_concentration(_load_payments(spark, data_dir))


def latest_segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reattribute revenue to each customer's latest segment to show the shift between segments."""
    return revenue.latest_segment_revenue(_load_payments(spark, data_dir))


def segment_transaction_metrics(
    spark: SparkSession, data_dir: str, since: date | None = REPORTING_START
) -> DataFrame:
    """Compute distinct transactions, mean amount and revenue by CRM customer type since a date."""
    customers = load_table(spark, data_dir, "crm_customers")
    return revenue.segment_transaction_metrics(
        _load_payments(spark, data_dir), customers, since
    )


def weekly_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly sum, count and mean of payment amounts, with week-over-week change."""
    return resample(
        _load_payments(spark, data_dir),
        "amount",
        SeriesSpec("transaction_date"),
        "week",
    )


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of successful payment amounts by month and customer type."""
    successful_payments = _load_payments(spark, data_dir).filter(
        f"{SUCCEEDED} AND transaction_date IS NOT NULL"
    )
    with_month = successful_payments.withColumn(
        "month", month_start("transaction_date")
    )
    return approximate_quantiles(
        with_month, "amount", PERCENTILES, by=["month", "customer_type"]
    )
