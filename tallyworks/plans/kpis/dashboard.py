"""Dashboard tables, all built from the same filtered payments. Null amounts are treated as 0."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import alerts, kpis
from tallyworks.operators.activity import daily_totals
from tallyworks.operators.distribution import compute_histogram
from tallyworks.operators.filters import Facets, filter_facets
from tallyworks.operators.revenue import segment_revenue
from tallyworks.session import run_concurrently
from tallyworks.sources.files import write_csv
from tallyworks.sources.tables import load_table
from tallyworks.sources.workspace import resolve_output_folder

# Filters applied when the dashboard first loads.
DEFAULT_FACETS = Facets(
    first_day=date(2024, 10, 1),
    last_day=date(2025, 2, 28),
    min_amount=0,
    max_amount=5_000,
    one_of={"customer_type": ("SMB", "Startup"), "payment_status": None},
)


def _load_filtered_payments(
    spark: SparkSession, data_dir: str, facets: Facets
) -> DataFrame:
    return filter_facets(load_table(spark, data_dir, "payments"), facets)


def dashboard_overview(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    facets: Facets = DEFAULT_FACETS,
    thresholds: Sequence[alerts.Threshold] = alerts.DASHBOARD_THRESHOLDS,
) -> DataFrame:
    """Compute KPIs and alerts for the filtered payments, and write the CSV ``selection``."""
    folder = resolve_output_folder(spark, "dashboard_overview", output_dir)
    payments = _load_filtered_payments(spark, data_dir, facets)
    metrics, _ = run_concurrently(
        spark,
        lambda: kpis.overview_kpis(payments),
        lambda: write_csv(payments, f"{folder}/selection"),
    )
    return alerts.most_severe_alerts(kpis.unpivot_metrics(metrics), thresholds)


def dashboard_trends(
    spark: SparkSession, data_dir: str, facets: Facets = DEFAULT_FACETS
) -> DataFrame:
    """Compute daily revenue and distinct customer counts for the filtered payments."""
    return daily_totals(_load_filtered_payments(spark, data_dir, facets))


def dashboard_segments(
    spark: SparkSession, data_dir: str, facets: Facets = DEFAULT_FACETS
) -> DataFrame:
    """Aggregate filtered payments by customer type: revenue, count and average order value."""
    payments = _load_filtered_payments(spark, data_dir, facets).fillna(0, "amount")
    return segment_revenue(payments, segment="customer_type", order="transaction_id")


def dashboard_order_values(
    spark: SparkSession, data_dir: str, facets: Facets = DEFAULT_FACETS, bins: int = 30
) -> DataFrame:
    """Compute an equal-width histogram of the filtered payment amounts."""
    payments = _load_filtered_payments(spark, data_dir, facets).fillna(0, "amount")
    return compute_histogram(payments, "amount", bins, decimals=2)
