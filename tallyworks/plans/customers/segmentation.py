"""Segment analysis by customer type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions import money
from tallyworks.functions.columns import sql
from tallyworks.operators import segments
from tallyworks.session import run_concurrently
from tallyworks.sources.files import collect_report_rows, write_csv, write_json_report
from tallyworks.sources.tables import load_table
from tallyworks.sources.workspace import materialize, resolve_output_folder

# Maps each current plan to its pivot column prefix.
PLAN_PREFIXES = {
    "Starter": "starter",
    "Pro": "pro",
    "Enterprise": "enterprise",
    "Add-on": "add_on",
}


def _load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "crm_customers")


def segment_insights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare customer types by churn, revenue and support load, and recommend an action for each.

    Writes the CSV ``insights`` and ``segment_summary.json``.
    """
    folder = resolve_output_folder(spark, "segment_insights", output_dir)
    customers = _load_customers(spark, data_dir)
    overall_metrics = customers.agg(
        F.count("*").alias("customers"),
        money.total("revenue").alias("revenue"),
        *sql("avg(churn) AS churn_rate", "count(DISTINCT customer_type) AS segments"),
    )
    insights, (summary,) = run_concurrently(
        spark,
        lambda: materialize(segments.segment_churn_metrics(customers)),
        lambda: collect_report_rows(overall_metrics),
    )
    write_csv(insights, f"{folder}/insights")
    write_json_report(spark, summary, f"{folder}/segment_summary.json")
    return insights


def segment_behavior(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each customer type, flag the top segments and write the CSV ``behavior``."""
    folder = resolve_output_folder(spark, "segment_behavior", output_dir)
    behavior = materialize(segments.segment_behavior(_load_customers(spark, data_dir)))
    write_csv(behavior, f"{folder}/behavior")
    return behavior


def segment_product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and customer counts by customer type and plan, including retired plans."""
    return segments.segment_product_metrics(_load_customers(spark, data_dir))


def segment_product_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot revenue and customer counts by customer type and plan."""
    return segments.pivot_revenue(_load_customers(spark, data_dir), PLAN_PREFIXES)
