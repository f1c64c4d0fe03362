"""End-to-end pipeline that cleans raw purchase forms and aggregates monthly revenue."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions import money
from tallyworks.functions.columns import count_nulls_per_row, sql
from tallyworks.functions.dates import month_start
from tallyworks.functions.parsing import parse_currency, parse_date
from tallyworks.functions.text import clean_text
from tallyworks.operators.duplicates import find_removed_rows
from tallyworks.operators.missing import impute_mean_median
from tallyworks.operators.outliers import cap_outliers, compute_iqr_bounds
from tallyworks.operators.revenue import UNKNOWN_SEGMENT
from tallyworks.plans.cleaning.forms import SEGMENT_LABELS
from tallyworks.session import run_concurrently
from tallyworks.sources.files import write_json_report, write_parquet
from tallyworks.sources.tables import load_table
from tallyworks.sources.workspace import materialize, resolve_output_folder


def deduplicate_valid_forms(forms_df: DataFrame) -> DataFrame:
    """Return the parsed purchase fields of the most complete valid form per customer and day.

    Ties are broken by the lowest ``row_no``.
    """
    purchase_fields = F.struct("row_no", "amount", "customer_segment")
    return (
        forms_df.withColumn("purchased_on", parse_date("transaction_date"))
        .dropna(subset=["customer_id", "purchased_on"])
        .groupBy("customer_id", "purchased_on")
        .agg(
            F.min_by(
                purchase_fields,
                F.struct(count_nulls_per_row(forms_df.columns), "row_no"),
            ).alias("best")
        )
        .select("customer_id", "purchased_on", "best.*")
        .withColumn("value", parse_currency("amount"))
        .drop("amount")
    )


def get_rejected_forms(forms_df: DataFrame, deduped_df: DataFrame) -> DataFrame:
    """Return the forms missing from ``deduped_df``, with all columns and a rejection ``reason``."""
    reason = (
        F.when(F.isnull("customer_id"), "no_customer")
        .when(F.isnull(parse_date("transaction_date")), "bad_date")
        .otherwise("duplicate")
    )
    return find_removed_rows(forms_df, deduped_df, "row_no").withColumn(
        "reason", reason
    )


def prepare_purchases(deduped_df: DataFrame) -> DataFrame:
    """Impute missing amounts with the median, cap outliers and standardize segment labels."""
    imputed_df = impute_mean_median(
        deduped_df.withColumn("was_missing", F.isnull("value")), ["value"]
    )
    capped_df = cap_outliers(
        imputed_df, "value", compute_iqr_bounds(imputed_df, ["value"])["value"]
    )
    segment_label = clean_text("customer_segment", mapping=SEGMENT_LABELS)
    return capped_df.select(
        "row_no",
        "customer_id",
        "purchased_on",
        F.coalesce(segment_label, F.lit(UNKNOWN_SEGMENT)).alias("segment"),
        *sql(
            "value_capped AS amount",
            "was_missing AND value IS NOT NULL AS filled",
            "NOT value <=> value_capped AS capped",
        ),
    )


def _aggregate_monthly(purchases_df: DataFrame) -> DataFrame:
    return purchases_df.groupBy(
        "segment", month_start("purchased_on").alias("month")
    ).agg(
        F.count("*").alias("records"),
        money.sum_unrounded("amount").alias("revenue"),
        *sql("count_if(filled) AS filled", "count_if(capped) AS capped"),
    )


def intake_to_segment_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate, deduplicate and clean purchase forms, then aggregate revenue by segment and month.

    Writes ``quarantine``, ``prepared``, ``monthly_totals`` and ``stage_counts.json``.
    """
    output_path = resolve_output_folder(spark, "intake_to_segment_revenue", output_dir)
    forms_df = load_table(spark, data_dir, "intake_records")
    deduped_df = materialize(deduplicate_valid_forms(forms_df))

    def write_totals() -> DataFrame:
        prepared_df = write_parquet(
            prepare_purchases(deduped_df), f"{output_path}/prepared"
        )
        return write_parquet(
            _aggregate_monthly(prepared_df), f"{output_path}/monthly_totals"
        )

    def write_quarantine() -> Row:
        quarantine_df = write_parquet(
            get_rejected_forms(forms_df, deduped_df), f"{output_path}/quarantine"
        )
        return quarantine_df.selectExpr(
            "count(*)", "count_if(reason = 'duplicate')"
        ).first()

    totals_df, (rejected_count, duplicate_count), received_count = run_concurrently(
        spark, write_totals, write_quarantine, forms_df.count
    )
    grand_totals = totals_df.selectExpr(
        "sum(records)", "sum(filled)", "sum(capped)"
    ).first()
    prepared_count, imputed_count, capped_count = (count or 0 for count in grand_totals)
    stage_counts = {
        "received": received_count,
        "validated": received_count - rejected_count + duplicate_count,
        "deduplicated": received_count - rejected_count,
        "filled": imputed_count,
        "capped": capped_count,
        "prepared": prepared_count,
    }
    write_json_report(spark, stage_counts, f"{output_path}/stage_counts.json")
    return totals_df
