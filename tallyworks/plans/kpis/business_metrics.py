"""Business metrics shared by all teams: revenue, active users and signup conversion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.columns import count_nulls_per_row
from tallyworks.operators.activity import monthly_active_users
from tallyworks.operators.filters import filter_recent_months
from tallyworks.operators.funnels import signup_conversion
from tallyworks.operators.revenue import segment_month_revenue
from tallyworks.operators.validation import check_range, holds
from tallyworks.plans.kpis.engagement import TRACKED_SEGMENTS
from tallyworks.plans.publishing import publish_and_validate
from tallyworks.session import run_concurrently
from tallyworks.sources.tables import load_table
from tallyworks.sources.workspace import resolve_output_folder


def business_metrics_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return monthly revenue per customer type for the last 13 months, with a ``valid`` flag.

    Publishes ``revenue``, ``active_users``, ``conversion`` and their ``checks``. With
    ``strict``, a failed check fails the run.
    """
    recent_payments, conversion = run_concurrently(
        spark,
        lambda: filter_recent_months(
            load_table(spark, data_dir, "payments"), "transaction_date"
        ),
        lambda: signup_conversion(load_table(spark, data_dir, "signups")),
    )
    revenue = segment_month_revenue(
        recent_payments, load_table(spark, data_dir, "crm_customers")
    )
    has_positive_revenue = F.expr("monthly_revenue > 0")
    results = {
        "revenue": revenue.withColumn(
            "valid",
            holds(has_positive_revenue & (count_nulls_per_row(revenue.columns) == 0)),
        ),
        "active_users": monthly_active_users(recent_payments, TRACKED_SEGMENTS),
        "conversion": conversion,
    }
    rules = {
        "revenue": {
            "positive_revenue": has_positive_revenue,
            "positive_orders": F.expr("order_count > 0"),
        },
        "conversion": {"conversion_in_range": check_range("conversion_pct", 0, 100)},
    }
    folder = resolve_output_folder(spark, "business_metrics_report", output_dir)
    return publish_and_validate(spark, results, folder, rules, strict)["revenue"]
