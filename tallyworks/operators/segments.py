"""Customer segment comparisons based on CRM metrics. Customers with no segment are excluded."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyworks.functions import money
from tallyworks.functions.columns import ColumnOrName, as_column, sql
from tallyworks.operators.ranking import average_rank, is_top_row, share_of_total


def _group_by_segment(customers: DataFrame, segment: str) -> GroupedData:
    segment_column = as_column(segment)
    return customers.filter(F.isnotnull(segment_column)).groupBy(
        segment_column.alias("segment")
    )


def recommend_segment_action(
    churn_rate: ColumnOrName,
    high_priority_threshold: float = 0.10,
    healthy_threshold: float = 0.02,
) -> Column:
    """Classify a churn rate as ``high_priority``, ``healthy`` or ``monitor``."""
    rate = as_column(churn_rate)
    action = F.when(rate > high_priority_threshold, "high_priority")
    return action.when(rate < healthy_threshold, "healthy").otherwise("monitor")


def segment_churn_metrics(
    customers: DataFrame, segment: str = "customer_type"
) -> DataFrame:
    """Compute churn rate and rank, support load, revenue and the recommended action per segment."""
    totals = _group_by_segment(customers, segment).agg(
        *sql(
            "count(*) AS customer_count",
            "avg(churn) AS churn_rate",
            "avg(support_tickets) AS avg_support_tickets",
        ),
        money.sum_cents("revenue").alias("cents"),
    )
    return totals.withColumns(
        {
            "total_revenue": money.cents_to_dollars("cents"),
            "revenue_contribution": share_of_total("cents"),
            "churn_rank": average_rank("churn_rate"),
            "action": recommend_segment_action("churn_rate"),
        }
    ).drop("cents")


def segment_behavior(customers: DataFrame, segment: str = "customer_type") -> DataFrame:
    """Average LTV, churn, tickets and retention per segment, with ranks and top-segment flags."""
    means = _group_by_segment(customers, segment).agg(
        F.count("*").alias("customers"),
        money.mean("lifetime_value").alias("avg_ltv"),
        *sql(
            "avg(churn) AS churn_rate",
            "avg(support_tickets) AS avg_tickets",
            "avg(retention_days) AS avg_retention",
        ),
    )
    return means.select(
        "segment",
        "customers",
        share_of_total("customers").alias("base_pct"),
        "avg_ltv",
        "churn_rate",
        "avg_tickets",
        "avg_retention",
        average_rank("avg_ltv", descending=True).cast("int").alias("ltv_rank"),
        average_rank("churn_rate").cast("int").alias("churn_rank"),
        is_top_row("avg_ltv", "segment").alias("highest_value"),
        is_top_row("churn_rate", "segment").alias("highest_churn"),
        is_top_row("avg_retention", "segment").alias("best_retention"),
    )


def _segment_product_aggs() -> list[Column]:
    return [
        money.total("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("customers"),
    ]


def segment_product_metrics(customers: DataFrame) -> DataFrame:
    """Compute revenue and customer counts for each observed customer type and product pair."""
    group_keys = ["customer_type", "product"]
    return (
        customers.dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(*_segment_product_aggs())
    )


def pivot_revenue(customers: DataFrame, prefixes: Mapping[str, str]) -> DataFrame:
    """Pivot revenue and customer counts by product, with one row per customer type.

    ``prefixes`` maps each product to the prefix of its two columns. Unmapped products share the
    prefix ``other``, so the schema doesn't depend on the data. Cells with no customers are null.
    """
    prefix_exprs = (
        F.when(F.col("product") == name, prefix) for name, prefix in prefixes.items()
    )
    return (
        customers.dropna(subset=["customer_type", "product"])
        .withColumn("prefix", F.coalesce(*prefix_exprs, F.lit("other")))
        .groupBy("customer_type")
        .pivot("prefix", [*prefixes.values(), "other"])
        .agg(*_segment_product_aggs())
    )


def churn_rate_by_bucket(
    customers: DataFrame, buckets: Mapping[str, Column], churn_column: str = "churn"
) -> DataFrame:
    """Compute the churn rate for each bucket condition and its risk ratio to the first bucket."""
    flags = {
        label: F.when(condition, as_column(churn_column))
        for label, condition in buckets.items()
    }
    counts = (
        F.struct(F.lit(label), F.count(f), F.count_if(f == 1))
        for label, f in flags.items()
    )
    schema = "array<struct<label: string, customers: bigint, churned: bigint>>"
    return (
        customers.agg(F.array(*counts).cast(schema).alias("buckets"))
        .selectExpr("buckets[0] AS base", "posexplode(buckets) AS (index, this)")
        .selectExpr(
            "index + 1 AS bucket_no",
            "this.label AS bucket",
            "this.customers",
            "this.churned",
            "try_divide(100 * this.churned, this.customers) AS churn_pct",
            "try_divide(churn_pct, try_divide(100 * base.churned, base.customers)) AS risk_ratio",
        )
    )
