"""Column profiles and data quality issues."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators import profiling
from tallyworks.session import run_concurrently
from tallyworks.sources.files import collect_report_rows, write_json_report
from tallyworks.sources.tables import load_table
from tallyworks.sources.workspace import materialize, resolve_output_folder

# Identifiers carry no descriptive data, so statistics and duplicate detection exclude them.
ID_COLUMNS = ("row_no", "customer_id")

PROFILED_TABLES = ("intake_records", "crm_customers")
RAW_TABLES = ("payments", "intake_records", "pick_logs", "customer_orders")


def _to_rounded_report_rows(summary: DataFrame) -> list[dict]:
    rounded_exprs = {
        name: F.bround(name, 2) for name, dtype in summary.dtypes if dtype == "double"
    }
    return collect_report_rows(summary.withColumns(rounded_exprs))


def _profile_table(table: DataFrame, name: str, folder: str) -> DataFrame:
    spark = table.sparkSession
    profile, duplicate_stats = run_concurrently(
        spark,
        lambda: materialize(profiling.column_profile(table, ID_COLUMNS)),
        lambda: materialize(profiling.duplicate_profile(table, ID_COLUMNS)),
    )
    issues = profiling.quality_issues(table, nulls=profile, duplicates=duplicate_stats)
    report = {
        "table": name,
        **_to_rounded_report_rows(duplicate_stats)[0],
        "quality_issues": _to_rounded_report_rows(issues),
        "columns": _to_rounded_report_rows(profile),
    }
    write_json_report(spark, report, f"{folder}/{name}.json")
    return profile.select(F.lit(name).alias("table_name"), "*").drop("top_values")


def profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile all intake form and CRM customer columns, and write a JSON report per table."""
    folder = resolve_output_folder(spark, "profile_report", output_dir)
    tasks = (
        partial(_profile_table, load_table(spark, data_dir, name), name, folder)
        for name in PROFILED_TABLES
    )
    return reduce(DataFrame.unionByName, run_concurrently(spark, *tasks))


def categorical_profile(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return the most frequent values, distinct count and null count per intake string column."""
    return profiling.categorical_profile(
        load_table(spark, data_dir, "intake_records"), top
    )


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute range, mean, exact median and standard deviation of pick times and item counts."""
    return profiling.numeric_profile(
        load_table(spark, data_dir, "pick_logs"), ["order_id"]
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact null and approximate distinct counts per payments column in a single pass."""
    return profiling.approximate_profile(load_table(spark, data_dir, "payments"))


def quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the raw tables for high null rates, high duplicate rates and negative amounts."""

    def scan_table(name: str) -> DataFrame:
        issues = profiling.quality_issues(load_table(spark, data_dir, name), ID_COLUMNS)
        return issues.select(F.lit(name).alias("table_name"), "*")

    tasks = (partial(scan_table, name) for name in RAW_TABLES)
    return reduce(DataFrame.unionByName, run_concurrently(spark, *tasks))
