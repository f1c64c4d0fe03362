"""Management KPI reports with targets, trends and alerts."""

import json
from datetime import datetime
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import week_end
from tallyworks.functions.text import format_count, format_dollars, format_share
from tallyworks.operators import alerts, kpis
from tallyworks.sources import storage
from tallyworks.sources.files import collect_report_rows, write_csv, write_json_report
from tallyworks.sources.tables import load_table
from tallyworks.sources.workspace import materialize, resolve_output_folder

# Customer acquisition spend per 30-day period.
ACQUISITION_SPEND = 120_000.0

# Display formatters for KPIs that are not counts.
KPI_FORMATTERS = {
    "revenue_per_customer": format_dollars,
    "customer_acquisition_cost": format_dollars,
    "churn_rate": format_share,
    "payment_success_rate": format_share,
}


def _load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "payments")


def read_targets(
    spark: SparkSession, path: str | None = None
) -> dict[str, alerts.Band]:
    """Read ``{"kpi": {"min": ..., "max": ...}}`` targets from ``path`` or the bundled defaults."""
    if path is None:
        text = (resources.files(__package__) / "kpi_targets.json").read_text(
            encoding="utf-8"
        )
    else:
        text = storage.read_text(spark, path)
    return {
        name: alerts.Band(band["min"], band["max"])
        for name, band in json.loads(text).items()
    }


def kpi_target_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    targets_path: str | None = None,
    spend: float = ACQUISITION_SPEND,
    as_of: datetime | None = None,
) -> DataFrame:
    """Hold the five core KPIs against their target ranges, and write ``kpi_report.json``."""
    targets = read_targets(spark, targets_path)
    folder = resolve_output_folder(spark, "kpi_target_report", output_dir)
    metrics = kpis.unpivot_metrics(
        kpis.core_kpis(_load_payments(spark, data_dir), spend, as_of)
    )
    report = materialize(alerts.kpi_targets(metrics, targets))
    format_exprs = (
        F.when(report.kpi_name == kpi, formatter("actual_value"))
        for kpi, formatter in KPI_FORMATTERS.items()
    )
    formatted = report.withColumn(
        "shown", F.coalesce(*format_exprs, format_count("actual_value"))
    )
    write_json_report(
        spark, {"kpis": collect_report_rows(formatted)}, f"{folder}/kpi_report.json"
    )
    return report


def kpi_scorecard(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compare five KPIs over the last and prior 30 days, with change, trend and assessment."""
    return kpis.kpi_scorecard(_load_payments(spark, data_dir), as_of).drop(
        "change_label"
    )


def window_kpis(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, days: int = 7
) -> DataFrame:
    """Compute revenue, average order value and satisfaction over the last ``days`` days."""
    return kpis.window_kpis(_load_payments(spark, data_dir), as_of, days)


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for company-wide KPIs that breach their dashboard thresholds."""
    return alerts.threshold_alerts(
        kpis.unpivot_metrics(kpis.overview_kpis(_load_payments(spark, data_dir)))
    )


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time row count, revenue, average order value, customer count and top segment."""
    return kpis.executive_summary(_load_payments(spark, data_dir))


def weekly_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an executive summary per week to the ``weeks`` CSV. Does not send the report."""
    folder = resolve_output_folder(spark, "weekly_report", output_dir)
    dated_payments = _load_payments(spark, data_dir).filter(
        "transaction_date IS NOT NULL"
    )
    weekly_summary = materialize(
        kpis.executive_summary(
            dated_payments, {"week_end": week_end("transaction_date")}
        )
    )
    write_csv(weekly_summary, f"{folder}/weeks")
    return weekly_summary


def kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily active, new and churned customer counts and 30-day revenue."""
    return kpis.kpi_history(_load_payments(spark, data_dir))
