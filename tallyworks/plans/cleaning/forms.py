"""Cleaning of manually entered purchase forms: types, text, nulls, duplicates and validation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.columns import count_nulls_per_row
from tallyworks.functions.dates import moment
from tallyworks.functions.parsing import parse_boolean, parse_currency, parse_date
from tallyworks.functions.text import clean_text
from tallyworks.operators import (
    conversion,
    duplicates,
    missing,
    profiling,
    strings,
    validation,
)
from tallyworks.operators.skew import ensure_parallelism
from tallyworks.session import run_concurrently
from tallyworks.sources.files import (
    observe_metrics,
    collect_report_rows,
    write_json_report,
    write_parquet,
    write_partitioned,
)
from tallyworks.sources.tables import load_table
from tallyworks.sources.workspace import resolve_output_folder

DATE_COLUMNS = ("transaction_date", "signup_date")
CONVERTERS = {
    **dict.fromkeys(DATE_COLUMNS, parse_date),
    "amount": parse_currency,
    "is_active": parse_boolean,
}

# Maps lowercase spelling variants to canonical segment labels.
SEGMENT_LABELS = {
    "b2b": "B2B",
    "b 2 b": "B2B",
    "b2 b": "B2B",
    "business-to-business": "B2B",
    "sme": "SMB",
    "smb": "SMB",
    "small medium enterprise": "SMB",
    "enterprise": "Enterprise",
}

IMPUTATION_STRATEGIES = {
    "customer_id": "drop_rows",
    "email": "drop_rows",
    "price": "median",
    "product_category": "mode",
    "status_date": "forward_fill",
}

# Deduplication key: forms that match on these columns describe the same purchase.
PURCHASE_KEY = ("customer_id", "transaction_date")

# A form is quarantined for failing one of these; the other rules only flag it.
BLOCKING_RULES = (
    "valid_age",
    "valid_price",
    "valid_customer_id",
    "valid_email_format",
    "valid_date_order",
)
MIN_BIRTH_DATE = date(1920, 1, 1)

# Rules never read the system clock, so reruns are deterministic. Pass the actual run date.
DEFAULT_RUN_DATE = date(2025, 3, 21)


def _load_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "intake_records")


def enforce_types(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse the date, amount and boolean columns, and count conversion failures.

    Writes ``typed`` and ``conversion_report.json``. With ``strict``, an invalid date fails the run.
    """
    folder = resolve_output_folder(spark, "enforce_types", output_dir)
    forms = _load_forms(spark, data_dir)
    typed = conversion.convert_columns(
        forms, CONVERTERS, strict=DATE_COLUMNS if strict else (), lost="lost_values"
    )
    stored, audit = run_concurrently(
        spark,
        lambda: write_parquet(typed, f"{folder}/typed"),
        lambda: collect_report_rows(conversion.conversion_audit(forms, CONVERTERS)),
    )
    write_json_report(spark, {"columns": audit}, f"{folder}/conversion_report.json")
    return stored.select("row_no", *CONVERTERS, "lost_values")


def conversion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's type conversion and failure count without writing output."""
    return conversion.conversion_audit(_load_forms(spark, data_dir), CONVERTERS)


def clean_strings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trim all string columns, and standardize names, cities, categories and segment labels.

    Writes ``cleaned`` and ``whitespace_report.json``.
    """
    folder = resolve_output_folder(spark, "clean_strings", output_dir)
    forms = _load_forms(spark, data_dir)
    standardized_columns = {
        "customer_name": clean_text("customer_name", trim=False, remove_special=True),
        "product_category": clean_text("product_category", trim=False),
        "customer_segment": clean_text(
            "customer_segment", trim=False, mapping=SEGMENT_LABELS
        ),
        "city": clean_text("city", trim=False, lowercase=False, remove_special=True),
    }
    cleaned = strings.strip_strings(forms).withColumns(standardized_columns)
    stored, audit = run_concurrently(
        spark,
        lambda: write_parquet(cleaned, f"{folder}/cleaned"),
        lambda: collect_report_rows(strings.audit_whitespace(forms)),
    )
    write_json_report(spark, {"columns": audit}, f"{folder}/whitespace_report.json")
    return stored.select("row_no", *standardized_columns, "notes")


def whitespace_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per string column, the padded values and the variants that trimming would merge."""
    return strings.audit_whitespace(_load_forms(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the forms."""
    return profiling.null_profile(_load_forms(spark, data_dir))


def impute_missing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop forms missing a customer ID or email, and impute prices, categories and status dates.

    Writes ``filled`` and ``imputation_log.json``.
    """
    folder = resolve_output_folder(spark, "impute_missing", output_dir)
    forms = _load_forms(spark, data_dir)
    imputation, null_counts = run_concurrently(
        spark,
        lambda: missing.impute(forms, IMPUTATION_STRATEGIES, order_by="row_no"),
        lambda: collect_report_rows(profiling.null_profile(forms)),
    )
    stored = write_parquet(imputation.rows, f"{folder}/filled")
    audit = collect_report_rows(
        missing.imputation_audit(forms, imputation._replace(rows=stored))
    )
    report = {
        "input_nulls": null_counts,
        "decisions": audit,
        "rows_dropped": audit[0]["rows_dropped"],
    }
    write_json_report(spark, report, f"{folder}/imputation_log.json")
    return stored.select(
        "row_no", "customer_id", "price", "product_category", "status_date"
    )


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run imputation: report each column's strategy, fill value and nulls before and after."""
    forms = _load_forms(spark, data_dir)
    return missing.imputation_audit(
        forms, missing.impute(forms, IMPUTATION_STRATEGIES, "row_no")
    )


def deduplicate_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the most complete form per purchase key, with a count of the duplicates removed.

    Writes ``forms/verdict=kept``, ``forms/verdict=removed`` and ``deduplication_summary.json``.
    """
    folder = resolve_output_folder(spark, "deduplicate_records", output_dir)
    forms = ensure_parallelism(_load_forms(spark, data_dir), "row_no")
    marked = duplicates.mark_most_complete(forms, PURCHASE_KEY, "row_no")
    removed_count_expr = "count_if(verdict = 'removed')"
    labeled, get_metrics = observe_metrics(
        marked.selectExpr("*", "nvl2(rows_removed, 'kept', 'removed') AS verdict"),
        rows_before=F.count("*"),
        rows_after=F.count("rows_removed"),
        rows_removed=F.expr(removed_count_expr),
        removed_pct=F.expr(f"nvl(try_divide(100 * {removed_count_expr}, count(*)), 0)"),
        null_cells_before=F.nvl(F.sum(count_nulls_per_row(forms.columns)), F.lit(0)),
        null_cells_after=F.expr("nvl(sum(null_fields), 0)"),
    )
    stored = write_partitioned(labeled, f"{folder}/forms", "verdict")
    write_json_report(spark, get_metrics(), f"{folder}/deduplication_summary.json")
    return stored.filter("verdict = 'kept'").select(
        "row_no",
        *PURCHASE_KEY,
        "email",
        "amount",
        "null_fields",
        "rows_removed",
        "exact_copies",
    )


def removed_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the forms that deduplication would remove."""
    forms = _load_forms(spark, data_dir)
    deduplicated = duplicates.drop_key_duplicates(forms, PURCHASE_KEY, "row_no")
    return duplicates.find_removed_rows(forms, deduplicated, "row_no")


def before_after_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row and null counts before and after deduplication."""
    forms = _load_forms(spark, data_dir)
    deduplicated = duplicates.drop_key_duplicates(forms, PURCHASE_KEY, "row_no")
    return duplicates.before_after_summary(forms, deduplicated)


def flag_forms(forms: DataFrame, run_date: date) -> DataFrame:
    """Add a flag for each of the eight rules, plus an overall pass flag for the blocking rules."""
    birth_date = parse_date("birth_date")
    date_range = parse_date("start_date"), parse_date("end_date")
    rules = {
        "valid_age": validation.check_range("age", 0, 150),
        "valid_price": validation.check_range("price", low=0),
        "valid_date": validation.check_range(
            birth_date, moment(MIN_BIRTH_DATE), moment(run_date)
        ),
        "valid_customer_id": validation.check_not_null("customer_id"),
        "valid_email": validation.check_not_null("email"),
        "valid_email_format": validation.check_pattern("email", "@", whole=False),
        "valid_phone": validation.check_pattern("phone", r"\d{10}"),
        "valid_date_order": validation.check_column_order(*date_range),
    }
    return validation.apply_rules(forms, rules, BLOCKING_RULES)


def validate_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Validate every form against range, not-null, format and date-order rules.

    Writes ``forms/verdict=passed`` and ``forms/verdict=quarantine``, collecting the counts for
    ``validation_report.json`` in the same pass.
    """
    folder = resolve_output_folder(spark, "validate_records", output_dir)
    forms = ensure_parallelism(_load_forms(spark, data_dir), "row_no")
    flagged = flag_forms(forms, run_date)
    verdict_expr = (
        f"if({validation.PASSES_ALL_COLUMN}, 'passed', 'quarantine') AS verdict"
    )
    labeled, get_rule_counts = validation.observe_rule_counts(
        flagged.selectExpr("*", verdict_expr), BLOCKING_RULES
    )
    stored = write_partitioned(labeled, f"{folder}/forms", "verdict")
    report = {"run_date": run_date, "rules": get_rule_counts()}
    write_json_report(spark, report, f"{folder}/validation_report.json")
    return stored.select("row_no", *flagged.drop(*forms.columns).columns)


def quarantine_rows(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """List the forms that fail a blocking rule, with those rules' input columns and flags."""
    _, failed = validation.quarantine_rows(
        flag_forms(_load_forms(spark, data_dir), run_date)
    )
    validated_columns = (
        "age",
        "price",
        "customer_id",
        "email",
        "start_date",
        "end_date",
    )
    return failed.select("row_no", *validated_columns, *BLOCKING_RULES)


def rule_summary(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count passing and failing forms per blocking rule and overall."""
    return validation.rule_summary(
        flag_forms(_load_forms(spark, data_dir), run_date), BLOCKING_RULES
    )
