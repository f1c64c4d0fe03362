"""Join cardinality and referential integrity audits."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.numeric import percent
from tallyworks.operators import joins
from tallyworks.session import run_concurrently
from tallyworks.sources.tables import load_table
from tallyworks.sources.workspace import materialize

# Each entry is (left table, right table, join key).
AUDITED_JOINS = (
    ("crm_customers", "customer_orders", "customer_id"),
    ("customer_orders", "order_items", "order_id"),
    ("payments", "customer_orders", "customer_id"),
)


def join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inner, left and full join row counts for related tables without running the joins."""

    def audit_join(left_table: str, right_table: str, join_key: str) -> DataFrame:
        join_stats = joins.audit_join_cardinality(
            load_table(spark, data_dir, left_table),
            load_table(spark, data_dir, right_table),
            join_key,
        )
        return join_stats.select(
            F.lit(left_table).alias("left_table"),
            F.lit(right_table).alias("right_table"),
            "*",
        )

    return reduce(
        DataFrame.unionByName, (audit_join(*join_spec) for join_spec in AUDITED_JOINS)
    )


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct customers in the CRM table, the orders table and their left join."""
    customers = load_table(spark, data_dir, "crm_customers")
    orders = load_table(spark, data_dir, "customer_orders")
    return joins.audit_row_counts(customers, orders, "customer_id")


def _with_unmatched_pct(unmatched_df: DataFrame, source_df: DataFrame) -> DataFrame:
    materialized_df = materialize(unmatched_df)
    row_counts = (
        df.selectExpr("count(*)").scalar() for df in (materialized_df, source_df)
    )
    return materialized_df.withColumn("unmatched_pct", percent(*row_counts))


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers with no orders and orders with no matching customer."""
    customers = load_table(spark, data_dir, "crm_customers").selectExpr(
        "'customer_without_orders' AS kind", "customer_id", "signup_date AS record_date"
    )
    orders = load_table(spark, data_dir, "customer_orders").selectExpr(
        "'orphan_order' AS kind",
        "customer_id",
        "order_id",
        "order_date AS record_date",
        "order_amount",
    )
    unmatched_customers, orphan_orders = joins.find_unmatched_rows(
        customers, orders, "customer_id"
    )
    unmatched_customers, orphan_orders = run_concurrently(
        spark,
        lambda: _with_unmatched_pct(unmatched_customers, customers),
        lambda: _with_unmatched_pct(orphan_orders, orders),
    )
    unmatched_df = orphan_orders.unionByName(
        unmatched_customers, allowMissingColumns=True
    )
    return unmatched_df.select(*orders.columns, "unmatched_pct")
