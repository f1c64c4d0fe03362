"""Load and validate the warehouse customer table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.errors import CheckFailed
from tallyworks.functions import money
from tallyworks.operators import validation
from tallyworks.operators.conversion import conform_columns
from tallyworks.session import run_concurrently
from tallyworks.sources.files import collect_report_rows, write_csv, write_json_report
from tallyworks.sources.tables import (
    IfExists,
    load_with_file_schema,
    read_table,
    write_table,
)
from tallyworks.sources.workspace import (
    materialize,
    resolve_output_folder,
    get_warehouse_folder,
)

log = logging.getLogger(__name__)

TABLE = "customers_cleaned"

# Target schema, defaults for columns missing from the source, and the types consumers rely on.
CUSTOMER_COLUMN_TYPES = {
    "customer_id": "bigint",
    "email": "string",
    "signup_date": "date",
    "customer_type": "string",
    "product": "string",
    "churn": "int",
    "revenue": "double",
    "lifetime_value": "double",
    "support_tickets": "bigint",
}
COLUMN_DEFAULTS = {
    "email": "concat('customer_', customer_id, '@example.com')",
    "signup_date": "DATE '2025-01-01'",
    "lifetime_value": "revenue",
}
REQUIRED_TYPES = {"customer_id": "integer", "email": "text", "signup_date": "date"}


def _summarize_by_customer_type(customers: DataFrame) -> DataFrame:
    lifetime_cents = F.sum(money.cents("lifetime_value"))
    total_tickets = F.sum("support_tickets")
    return customers.groupBy("customer_type").agg(
        F.count("*").alias("customers"),
        money.rounded_average_dollars(lifetime_cents, F.count("lifetime_value")).alias(
            "avg_ltv"
        ),
        money.sum_dollars_or_null("revenue").alias("total_revenue"),
        money.divide_rounded(total_tickets, F.count("support_tickets")).alias(
            "avg_tickets"
        ),
    )


def load_customer_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    if_exists: IfExists = "replace",
) -> DataFrame:
    """Load ``customers_cleaned``, validate its schema and return a summary by customer type.

    The table is stored under ``output_dir``, which defaults to the warehouse folder. Also writes
    ``load_report.json`` and the ``summary`` and ``enterprise_customers`` CSV outputs.
    """
    folder = resolve_output_folder(spark, "load_customer_table", output_dir)
    defaults = {name: F.expr(default) for name, default in COLUMN_DEFAULTS.items()}
    conformed_df = conform_columns(
        load_with_file_schema(spark, data_dir, "crm_customers"),
        CUSTOMER_COLUMN_TYPES,
        defaults,
    )
    path = f"{output_dir or get_warehouse_folder(spark)}/{TABLE}"
    row_count = write_table(conformed_df, TABLE, if_exists, path=path)
    log.info("%s holds %d rows", TABLE, row_count)

    stored_df = read_table(spark, TABLE)
    enterprise_df = stored_df.filter("customer_type = 'Enterprise'")
    column_checks, summary_df, _ = run_concurrently(
        spark,
        lambda: collect_report_rows(
            validation.validate_schema(stored_df, REQUIRED_TYPES)
        ),
        lambda: materialize(_summarize_by_customer_type(stored_df)),
        lambda: write_csv(enterprise_df, f"{folder}/enterprise_customers"),
    )
    report = {"table": TABLE, "rows": row_count, "columns": column_checks}
    write_json_report(spark, report, f"{folder}/load_report.json")
    if invalid_columns := [
        c["column_name"] for c in column_checks if c["status"] not in ("ok", "extra")
    ]:
        raise CheckFailed(
            f"{TABLE} doesn't store {', '.join(invalid_columns)} as required"
        )
    write_csv(summary_df, f"{folder}/summary")
    return summary_df


def schema_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate intake records against the required customer types and count invalid values."""
    intake_records = load_with_file_schema(spark, data_dir, "intake_records")
    return validation.validate_schema(intake_records, REQUIRED_TYPES)
