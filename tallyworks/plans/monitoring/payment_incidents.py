"""Root cause analysis of payment incidents."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import incidents
from tallyworks.sources.files import collect_report_rows, write_json_report
from tallyworks.sources.tables import load_table
from tallyworks.sources.workspace import materialize, resolve_output_folder


def _load_payments_and_incident(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, incidents.Incident]:
    payments = load_table(spark, data_dir, "payments")
    return payments, incidents.detect_incident(payments)


def incident_investigation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Identify the incident time, the most affected segment and the most frequent error.

    Writes ``investigation_report.json``.
    """
    folder = resolve_output_folder(spark, "incident_investigation", output_dir)
    findings = materialize(
        incidents.incident_findings(*_load_payments_and_incident(spark, data_dir))
    )
    report = {"findings": collect_report_rows(findings)}
    write_json_report(spark, report, f"{folder}/investigation_report.json")
    return findings


def incident_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the incident hour by payment method, customer type, region and device."""
    return incidents.incident_crosstab(*_load_payments_and_incident(spark, data_dir))


def incident_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed payments in the incident hour by error message."""
    return incidents.incident_errors(*_load_payments_and_incident(spark, data_dir))


def incident_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly timeline of the incident day.

    Covers all payments, the most affected payment method and the remaining methods.
    """
    timeline = incidents.incident_timeline(
        *_load_payments_and_incident(spark, data_dir)
    )
    return timeline.withColumnRenamed("affected_value", "affected_method")
