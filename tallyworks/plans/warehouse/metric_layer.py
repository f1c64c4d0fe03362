"""Shared metric layer: a daily aggregate table and catalog views for dashboards."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions import money
from tallyworks.functions.columns import quoted, sql
from tallyworks.functions.dates import moment
from tallyworks.operators import orders as order_book
from tallyworks.operators.filters import latest
from tallyworks.operators.ranking import top_k
from tallyworks.operators.validation import assert_same_totals
from tallyworks.plans.orders.reports import active_customers, product_performance
from tallyworks.session import run_concurrently
from tallyworks.sources import storage
from tallyworks.sources.files import write_parquet
from tallyworks.sources.tables import load_table, read_table, table_path, write_table
from tallyworks.sources.workspace import (
    materialize,
    resolve_output_folder,
    get_warehouse_folder,
)

DAILY_METRICS = "agg_daily_metrics"
ACTIVE_CUSTOMERS = "vw_active_customers"
PRODUCT_PERFORMANCE = "vw_product_performance"

REVENUE_METRIC = "total_revenue"

# Spark SQL view definitions. The as-of date is the latest order date at query time.
VIEWS = {
    ACTIVE_CUSTOMERS: """
        WITH recent AS (
            SELECT customer_id, count(*) AS orders, max(order_date) AS last_order_date,
                   sum(CAST(order_amount AS decimal(18,2))) AS revenue
            FROM {customer_orders}
            WHERE order_date >= (SELECT date_sub(max(order_date), 30) FROM {customer_orders})
            GROUP BY customer_id
        )
        SELECT customer_id, customer_name, customer_type AS segment,
               nvl(orders, 0) AS order_count_30d, double(nvl(recent.revenue, 0)) AS revenue_30d,
               last_order_date,
               date_diff((SELECT max(order_date) FROM {customer_orders}), last_order_date)
                   AS days_since_order
        FROM {crm_customers} LEFT JOIN recent USING (customer_id)
        WHERE deleted_at IS NULL
    """,
    PRODUCT_PERFORMANCE: """
        WITH lines AS (
            SELECT product_id, order_id, quantity, bigint(rint(unit_price * 100)) AS cents
            FROM {order_items} WHERE quantity > 0
        ), sales AS (
            SELECT product_id, count(DISTINCT order_id) AS total_orders,
                   sum(quantity) AS units_sold,
                   nvl(sum(quantity * cents) / 100, 0) AS total_revenue,
                   nvl(try_divide(sum(cents), count(cents)) / 100, 0) AS avg_unit_price,
                   max(order_date) AS last_sold_date
            FROM lines JOIN {customer_orders} USING (order_id)
            GROUP BY product_id
        )
        SELECT product_id, product_name, category, total_orders, units_sold, total_revenue,
               avg_unit_price, last_sold_date
        FROM {products} JOIN sales USING (product_id)
    """,
}
_VIEW_SOURCES = ("crm_customers", "customer_orders", "order_items", "products")


def register_views(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    table_overrides: Mapping[str, str] | None = None,
) -> None:
    """Create or replace the persistent customer and product views in the catalog.

    The views read the Parquet files in ``data_dir`` at query time. ``table_overrides`` maps
    source names to catalog tables to read instead.
    """
    sources = {
        name: f"parquet.{quoted(storage.qualify_path(spark, table_path(data_dir, name)))}"
        for name in _VIEW_SOURCES
    }
    target_database = quoted(database or spark.catalog.currentDatabase())
    for name, query in VIEWS.items():
        definition = query.format_map(sources | dict(table_overrides or {}))
        spark.sql(f"CREATE OR REPLACE VIEW {target_database}.{name} AS {definition}")


def _aggregate_daily_metrics(orders: DataFrame) -> DataFrame:
    return order_book.daily_revenue(orders).selectExpr(
        "aggregation_date",
        f"'{REVENUE_METRIC}' AS metric_name",
        "total_revenue AS metric_value",
        "row_count",
        "current_timestamp() AS updated_at",
    )


def refresh_daily_metrics(
    orders: DataFrame, folder: str, table_name: str = DAILY_METRICS
) -> DataFrame:
    """Overwrite the daily metrics table, setting ``updated_at``, and return the stored rows."""
    write_table(
        _aggregate_daily_metrics(orders), table_name, path=f"{folder}/{DAILY_METRICS}"
    )
    return read_table(orders.sparkSession, table_name)


def roll_up_metrics(daily_metrics: DataFrame) -> DataFrame:
    """Aggregate the daily metrics into ``total_rows`` and ``total_value`` per metric."""
    totals = sql("sum(row_count) AS total_rows", "sum(metric_value) AS total_value")
    return daily_metrics.groupBy("metric_name").agg(*totals)


def _select_revenue_metrics(daily_metrics: DataFrame) -> DataFrame:
    return daily_metrics.filter(f"metric_name = '{REVENUE_METRIC}'").selectExpr(
        "aggregation_date", "metric_value AS total_revenue", "row_count"
    )


def union_stored_and_live_revenue(
    daily_metrics: DataFrame, orders: DataFrame, as_of_date: date | None
) -> DataFrame:
    """Union stored daily revenue before ``as_of_date`` with that day's revenue from ``orders``."""
    historical_df = _select_revenue_metrics(daily_metrics).filter(
        F.col("aggregation_date") < moment(as_of_date)
    )
    live_df = order_book.daily_revenue(
        orders.filter(F.col("order_date") == moment(as_of_date))
    )
    combined_df = historical_df.selectExpr("*", "'stored' AS source").union(
        live_df.selectExpr("*", "'live'")
    )
    return combined_df.select(
        "aggregation_date", "source", "total_revenue", "row_count"
    )


def _assert_totals_match_orders(daily_revenue: DataFrame, orders: DataFrame) -> None:
    revenue = money.cents_to_decimal_dollars(F.sum(money.cents("order_amount")))
    assert_same_totals(
        "daily revenue",
        daily_revenue.selectExpr(
            "sum(total_revenue) AS revenue", "sum(row_count) AS orders"
        ),
        orders.agg(revenue.alias("revenue"), F.count("*").alias("orders")),
    )


def metric_layer_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the daily metrics table and the views, then reconcile the table with the orders."""
    folder = output_dir or get_warehouse_folder(spark)
    orders = load_table(spark, data_dir, "customer_orders")
    daily_metrics, _ = run_concurrently(
        spark,
        lambda: refresh_daily_metrics(orders, folder),
        lambda: register_views(spark, data_dir),
    )
    _assert_totals_match_orders(_select_revenue_metrics(daily_metrics), orders)
    return daily_metrics.drop("updated_at")


def _query_dashboard_totals(
    spark: SparkSession, database: str, stage: str
) -> DataFrame:
    """Query the views and the daily metrics table by name and materialize their current totals."""
    customers, products, daily_metrics = (
        read_table(spark, f"{quoted(database)}.{name}")
        for name in (*VIEWS, DAILY_METRICS)
    )
    metrics_by_object = {
        ACTIVE_CUSTOMERS: customers.select("order_count_30d", "revenue_30d"),
        PRODUCT_PERFORMANCE: products.select("units_sold", "total_revenue"),
        DAILY_METRICS: roll_up_metrics(daily_metrics).select(
            "total_rows", "total_value"
        ),
    }
    totals = (
        df.toDF("count", "value").selectExpr(
            f"'{stage}' AS stage",
            f"'{name}' AS object_name",
            "nvl(sum(count), 0) AS total_count",
            "CAST(nvl(sum(CAST(value AS decimal(28,2))), 0) AS decimal(28,2)) AS total_value",
        )
        for name, df in metrics_by_object.items()
    )
    return materialize(reduce(DataFrame.union, totals))


def serve_metric_layer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "dashboards",
    built_before: date = date(2025, 1, 1),
) -> DataFrame:
    """Build the layer from older orders, append the rest, refresh it and return totals per stage.

    The views reflect appended orders immediately; the daily metrics table only after a refresh.
    """
    folder = output_dir or f"{get_warehouse_folder(spark)}/{database}.db"
    orders_table, metrics_table = (
        f"{quoted(database)}.{name}" for name in ("customer_orders", DAILY_METRICS)
    )
    orders = load_table(spark, data_dir, "customer_orders")
    is_before_cutoff = F.col("order_date") < moment(built_before)

    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    write_table(
        orders.filter(is_before_cutoff), orders_table, path=f"{folder}/customer_orders"
    )
    register_views(spark, data_dir, database, {"customer_orders": orders_table})
    refresh_daily_metrics(read_table(spark, orders_table), folder, metrics_table)
    initial_totals = _query_dashboard_totals(spark, database, "built")

    write_table(
        orders.filter(~is_before_cutoff | F.isnull("order_date")),
        orders_table,
        "append",
    )
    appended_totals = _query_dashboard_totals(spark, database, "appended")

    refresh_daily_metrics(read_table(spark, orders_table), folder, metrics_table)
    return initial_totals.union(appended_totals).union(
        _query_dashboard_totals(spark, database, "refreshed")
    )


def hybrid_daily_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily metrics, union stored history with the live latest day, and reconcile totals."""
    folder = resolve_output_folder(spark, "hybrid_daily_metrics", output_dir)
    orders = load_table(spark, data_dir, "customer_orders")
    daily_metrics, as_of_date = run_concurrently(
        spark,
        lambda: write_parquet(
            _aggregate_daily_metrics(orders), f"{folder}/daily_summary"
        ),
        lambda: latest(orders, "order_date"),
    )
    daily_revenue = union_stored_and_live_revenue(daily_metrics, orders, as_of_date)
    _assert_totals_match_orders(daily_revenue, orders.filter("order_date IS NOT NULL"))
    return daily_revenue


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the active-customer view into customer count and 30-day revenue per segment."""
    return order_book.roll_up_to_segments(active_customers(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Return the top products by revenue from the product performance view."""
    return top_k(
        product_performance(spark, data_dir), "total_revenue", top, ["product_id"]
    )
