"""Row-level listings that join customers, orders, order items and products."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.errors import CheckFailed
from tallyworks.functions.dates import moment
from tallyworks.operators import joins
from tallyworks.operators import orders as order_book
from tallyworks.plans.orders.reports import REPORTING_START
from tallyworks.session import run_concurrently
from tallyworks.sources.files import (
    collect_report_rows,
    write_json_report,
    write_parquet,
)
from tallyworks.sources.tables import load_table
from tallyworks.sources.workspace import resolve_output_folder

_ORDER_COLUMNS = ("order_id", "order_date", "order_amount")


def _load_star_schema(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    table_names = ("crm_customers", "customer_orders", "order_items", "products")
    return [load_table(spark, data_dir, name) for name in table_names]


def merge_customer_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Left join customers to their orders, keeping customers with no orders.

    Writes ``merged``, ``customers_without_orders``, ``orphan_orders`` and ``merge_report.json``.
    """
    folder = resolve_output_folder(spark, "merge_customer_orders", output_dir)
    customers = load_table(spark, data_dir, "crm_customers").select(
        "customer_id", "customer_name", "signup_date"
    )
    orders = load_table(spark, data_dir, "customer_orders").select(
        "customer_id", *_ORDER_COLUMNS
    )

    def write_merged() -> DataFrame:
        joined = joins.left_join(customers, orders, "customer_id")
        merged = write_parquet(
            joined.select(*customers.columns, *_ORDER_COLUMNS), f"{folder}/merged"
        )
        unmatched_customers = merged.filter("order_id IS NULL").select(
            customers.columns
        )
        write_parquet(unmatched_customers, f"{folder}/customers_without_orders")
        return merged

    def write_orphan_orders() -> None:
        _, orphan_orders = joins.find_unmatched_rows(customers, orders, "customer_id")
        write_parquet(orphan_orders, f"{folder}/orphan_orders")

    def write_report() -> None:
        (join_stats,) = collect_report_rows(
            joins.audit_join_cardinality(customers, orders, "customer_id")
        )
        report = {
            "left_table": "crm_customers",
            "right_table": "customer_orders",
            **join_stats,
        }
        write_json_report(spark, report, f"{folder}/merge_report.json")

    return run_concurrently(spark, write_merged, write_orphan_orders, write_report)[0]


def orders_with_customers(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Return the orders for ``year``, enriched with customer name, country and type."""
    customers = load_table(spark, data_dir, "crm_customers").select(
        "customer_id", "customer_name", "country", "customer_type"
    )
    # A range predicate is pushed down to the scan, whereas ``year(order_date)`` would not be.
    in_year = F.col("order_date").between(
        moment(date(year, 1, 1)), moment(date(year, 12, 31))
    )
    orders = load_table(spark, data_dir, "customer_orders").filter(in_year)
    joined = joins.inner_join(customers, orders, "customer_id")
    return joined.select(*_ORDER_COLUMNS, *customers.columns)


def customer_order_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join customers and orders, labeling each row with its match status."""
    customers = load_table(spark, data_dir, "crm_customers").selectExpr(
        "customer_id", "true AS known"
    )
    orders = load_table(spark, data_dir, "customer_orders")
    return joins.full_join(customers, orders, "customer_id").selectExpr(
        "customer_id",
        "order_id",
        "order_amount",
        """CASE WHEN known IS NULL THEN 'orphan_order'
                WHEN order_id IS NULL THEN 'customer_without_orders'
                ELSE 'matched' END AS kind""",
    )


def order_line_detail(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    customer_type: str = "Enterprise",
) -> DataFrame:
    """List the order lines for one customer type, reconciling totals to detect join fan-out.

    Writes ``lines`` and ``join_summary.json``.
    """
    folder = resolve_output_folder(spark, "order_line_detail", output_dir)
    customers, orders, items, products = _load_star_schema(spark, data_dir)
    filtered_customers = customers.filter(F.col("customer_type") == customer_type)
    detail = order_book.order_line_detail(filtered_customers, orders, items, products)
    lines = write_parquet(detail, f"{folder}/lines")

    counts_df = lines.selectExpr(
        "count(*) AS rows",
        "count(item_id) AS order_lines",
        "count_if(order_id IS NULL) AS customers_without_orders",
        "count_if(order_id IS NOT NULL AND item_id IS NULL) AS orders_without_lines",
    )
    _, orphan_lines = joins.find_unmatched_rows(
        products, lines.filter("item_id IS NOT NULL"), "product_id"
    )
    expected_lines = items.join(
        orders.join(filtered_customers, "customer_id", "semi"), "order_id", "semi"
    )
    reconciliation = joins.reconcile_join_total(
        lines, expected_lines, order_book.line_cents()
    )
    (counts,), orphan_line_count, (totals,) = run_concurrently(
        spark,
        lambda: collect_report_rows(counts_df),
        orphan_lines.count,
        lambda: collect_report_rows(reconciliation),
    )
    summary = {**counts, "lines_without_product": orphan_line_count, **totals}
    write_json_report(spark, summary, f"{folder}/join_summary.json")
    if not totals["totals_agree"]:
        raise CheckFailed(f"joining changed the total of the order lines: {totals}")
    return lines


def filtered_star_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    country: str = "USA",
    since: date = REPORTING_START,
    amount_above: float = 100,
) -> DataFrame:
    """List order lines filtered by country, date and amount, with customer and product names.

    Writes ``lines`` and ``reduction_report.json``, which records the row reduction from
    filtering before the join.
    """
    folder = resolve_output_folder(spark, "filtered_star_join", output_dir)
    customers, orders, items, products = _load_star_schema(spark, data_dir)
    filtered_items = order_book.filter_lines_above(items, amount_above)
    recent_orders = orders.filter(F.col("order_date") >= moment(since))
    filtered_customers = customers.filter(F.col("country") == country)

    def write_lines() -> tuple[DataFrame, int]:
        joined = order_book.star_join(
            filtered_items, recent_orders, filtered_customers, products
        ).select(
            "item_id",
            "order_id",
            "order_date",
            "amount",
            "customer_name",
            "product_name",
        )
        written_df = write_parquet(joined, f"{folder}/lines")
        return written_df, written_df.count()

    (lines, result_count), total_count, filtered_count = run_concurrently(
        spark,
        write_lines,
        items.count,
        lambda: joins.inner_join(
            recent_orders.select("order_id"), filtered_items, "order_id"
        ).count(),
    )
    report = {
        "all_lines": total_count,
        "after_date_and_amount": filtered_count,
        "result_lines": result_count,
        "reduction_factor": total_count / filtered_count if filtered_count else None,
    }
    write_json_report(spark, report, f"{folder}/reduction_report.json")
    return lines
