"""Totals and rankings of customers, segments and products."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators import activity
from tallyworks.operators import orders as order_book
from tallyworks.operators.ranking import top_k
from tallyworks.plans.publishing import publish_and_validate
from tallyworks.sources.tables import load_table
from tallyworks.sources.workspace import resolve_output_folder

REPORTING_START = date(2024, 1, 1)


def _load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "crm_customers")


def _load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "customer_orders")


def customer_order_totals(
    spark: SparkSession, data_dir: str, since: date = REPORTING_START
) -> DataFrame:
    """Compute order count and spend per customer, overall and for completed sales since a date."""
    customers = _load_customers(spark, data_dir)
    orders = _load_orders(spark, data_dir)
    return order_book.customer_order_totals(customers, orders, since)


def customer_revenue(
    spark: SparkSession, data_dir: str, since: date = REPORTING_START
) -> DataFrame:
    """Aggregate completed sales and revenue by customer ID, omitting customers with no sales."""
    return order_book.customer_revenue(
        _load_orders(spark, data_dir).filter(order_book.is_sale_since(since))
    )


def high_value_customers(
    spark: SparkSession, data_dir: str, since: date = REPORTING_START
) -> DataFrame:
    """Find customers with at least five completed orders totaling over 10,000, net of refunds."""
    completed_orders = _load_orders(spark, data_dir).filter(
        order_book.is_completed_since(since)
    )
    return order_book.find_high_value_customers(completed_orders)


def active_customers(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Compute orders, revenue and recency over the last 30 days for each non-deleted customer."""
    return order_book.active_customers(
        _load_customers(spark, data_dir), _load_orders(spark, data_dir), today
    )


def top_active_customers(
    spark: SparkSession, data_dir: str, top: int = 20
) -> DataFrame:
    """Return the top customers by revenue in the last 30 days, with their segment totals."""
    customers = active_customers(spark, data_dir).select(
        "customer_id", "customer_name", "segment", "revenue_30d"
    )
    segment_totals = order_book.roll_up_to_segments(customers).withColumnRenamed(
        "segment", "of_segment"
    )
    return (
        top_k(customers, "revenue_30d", top, ["customer_id"])
        .select("position", *customers.columns)
        .join(segment_totals, F.expr("segment <=> of_segment"))
        .drop("of_segment")
    )


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute orders, units, revenue, mean price and last sale for each product sold."""
    products = load_table(spark, data_dir, "products")
    items = load_table(spark, data_dir, "order_items")
    return order_book.product_performance(
        products, items, _load_orders(spark, data_dir)
    )


def product_line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and quarterly revenue per product line, with share, rank and growth."""
    products = load_table(spark, data_dir, "products")
    items = load_table(spark, data_dir, "order_items")
    return order_book.product_line_revenue(
        products, items, _load_orders(spark, data_dir)
    )


def segment_revenue_share(
    spark: SparkSession, data_dir: str, since: date = REPORTING_START
) -> DataFrame:
    """Compute customers, orders, revenue and revenue share for each high-revenue customer type."""
    sales = _load_orders(spark, data_dir).filter(order_book.is_sale_since(since))
    return order_book.find_high_revenue_segments(
        sales, _load_customers(spark, data_dir)
    )


def segment_month_metrics(
    spark: SparkSession, data_dir: str, since: date = REPORTING_START
) -> DataFrame:
    """Aggregate completed orders by customer type and month.

    Returns customer count, order count, revenue and average order value.
    """
    completed_orders = _load_orders(spark, data_dir).filter(
        order_book.is_completed_since(since)
    )
    return order_book.segment_month_metrics(
        completed_orders, _load_customers(spark, data_dir)
    )


def revenue_ranking_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = REPORTING_START,
    strict: bool = False,
) -> DataFrame:
    """Rank the top twenty combinations of customer type and industry by completed sales.

    Publishes ``ranking``, ``customer_revenue``, ``segment_months`` and ``checks.json``.
    With ``strict``, a failed check fails the run.
    """
    sales = _load_orders(spark, data_dir).filter(order_book.is_sale_since(since))
    segment_columns = ["customer_type", "industry"]
    results = {
        "ranking": order_book.rank_segments(
            sales, _load_customers(spark, data_dir), segment_columns
        ),
        "customer_revenue": customer_revenue(spark, data_dir, since),
        "segment_months": segment_month_metrics(spark, data_dir, since),
    }
    folder = resolve_output_folder(spark, "revenue_ranking_report", output_dir)
    return publish_and_validate(spark, results, folder, strict=strict)["ranking"]


def sales_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily completed orders and revenue, with rolling 30-day sales velocity."""
    return order_book.sales_velocity(_load_orders(spark, data_dir))


def monthly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained and churned customers from each calendar month to the next."""
    return activity.monthly_retention(_load_orders(spark, data_dir))


def calendar_churn(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Find churned customers: those with spend last month and no orders this month."""
    return activity.find_churned_customers(_load_orders(spark, data_dir), today)
