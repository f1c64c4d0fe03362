"""Validation and ingestion of user and partner uploads in the landing folder.

Each step takes a landing table, so it runs on ``read_landing_folder`` as well as on stored uploads.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.functions.dates import current_timestamp_iso
from tallyworks.functions.parsing import parse_number
from tallyworks.operators.intake import (
    failed_checks,
    validate_csv_files,
    audit_input_files,
)
from tallyworks.operators.profiling import null_profile
from tallyworks.operators.skew import ensure_parallelism
from tallyworks.session import run_concurrently
from tallyworks.sources import csv_uploads, json_uploads
from tallyworks.sources.files import (
    flatten_nested,
    collect_report_rows,
    write_csv,
    write_json,
    write_json_report,
)
from tallyworks.sources.landing import detect_encoding
from tallyworks.sources.schemas import SALES_COLUMNS
from tallyworks.sources.tables import load_table
from tallyworks.sources.workspace import materialize, resolve_output_folder

# The columns that a customer transaction file should have.
EXPECTED_COLUMNS = (
    "customer_id",
    "customer_name",
    "transaction_amount",
    "transaction_date",
)

# A JSON transaction holds its customer ID either at the top level or in a nested object.
JSON_TRANSACTION = """
    id bigint, customer_id bigint, customer struct<id: bigint, name: string>, amount double,
    status string
"""


def _load_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(load_table(spark, data_dir, "upload_files"), "file_name")


def _get_accepted_records(records: DataFrame) -> DataFrame:
    return records.filter("record_no IS NOT NULL").drop("rejection")


def _get_rejected_files(records: DataFrame) -> DataFrame:
    return records.filter("rejection IS NOT NULL").selectExpr(
        "file_name", "rejection AS reason"
    )


def validate_sales_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Validate each sales CSV file, and write every failed check to ``failed_checks``."""
    validation_results = materialize(validate_csv_files(files, SALES_COLUMNS))
    write_json(failed_checks(validation_results), f"{output_dir}/failed_checks")
    return validation_results


def audit_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Audit each file, and write the results with the run timestamp to ``intake_report``."""
    audit = materialize(audit_input_files(files, EXPECTED_COLUMNS))
    write_json(
        audit.withColumn("audited_at", current_timestamp_iso()),
        f"{output_dir}/intake_report",
    )
    return audit


def load_csv_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Load sales CSV files; write ``rows``, ``rejected`` and ``ingestion_report.json``."""
    spark = files.sparkSession
    raw_records = csv_uploads.read_csv_uploads(files, [*SALES_COLUMNS, "notes"])
    records = materialize(raw_records.withColumn("amount", parse_number("amount")))
    accepted = _get_accepted_records(records)
    column_profiles, *_ = run_concurrently(
        spark,
        lambda: collect_report_rows(null_profile(accepted)),
        lambda: write_csv(accepted, f"{output_dir}/rows"),
        lambda: write_csv(_get_rejected_files(records), f"{output_dir}/rejected"),
    )
    report = {"rows": column_profiles[0]["row_count"], "columns": column_profiles}
    write_json_report(spark, report, f"{output_dir}/ingestion_report.json")
    return accepted


def load_json_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Load JSON transaction files; write the flattened ``rows`` and the ``rejected`` files."""
    records = materialize(json_uploads.read_json_uploads(files, JSON_TRANSACTION))
    accepted = _get_accepted_records(records)
    run_concurrently(
        files.sparkSession,
        lambda: write_csv(flatten_nested(accepted), f"{output_dir}/rows"),
        lambda: write_csv(_get_rejected_files(records), f"{output_dir}/rejected"),
    )
    return accepted.selectExpr(
        "file_name",
        "record_no",
        "id",
        "coalesce(customer_id, customer.id) AS customer_id",
        "customer.name AS customer_name",
        "amount",
        "status",
    )


def sales_file_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether each sales CSV file passes pre-load validation."""
    folder = resolve_output_folder(spark, "sales_file_gate", output_dir)
    validation_results = validate_sales_files(_load_uploads(spark, data_dir), folder)
    return validation_results.drop("missing_columns", "empty_columns")


def intake_file_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report every upload's size, format, encoding and columns before anything is loaded."""
    folder = resolve_output_folder(spark, "intake_file_audit", output_dir)
    return audit_files(_load_uploads(spark, data_dir), folder)


def ingest_csv_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSVs of any delimiter and encoding into one table, rejecting files with ragged rows."""
    folder = resolve_output_folder(spark, "ingest_csv_uploads", output_dir)
    return load_csv_files(_load_uploads(spark, data_dir), folder)


def ingest_json_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load flat and nested JSON transactions into one typed table, rejecting malformed files."""
    folder = resolve_output_folder(spark, "ingest_json_uploads", output_dir)
    return load_json_files(_load_uploads(spark, data_dir), folder)


def standardize_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map arbitrary CSV headers to the dashboard schema: date, revenue, segment and customer."""
    return csv_uploads.standardize_csv_uploads(_load_uploads(spark, data_dir))


def detect_file_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each upload's character encoding from its bytes, with a confidence score."""
    return detect_encoding(_load_uploads(spark, data_dir))
