"""Duplicate row and key detection, and deduplication."""

from collections.abc import Mapping
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators import duplicates, profiling
from tallyworks.operators.skew import join_aggregate
from tallyworks.plans.cleaning.forms import PURCHASE_KEY
from tallyworks.plans.quality.profiles import ID_COLUMNS
from tallyworks.sources.files import (
    counted,
    observe_metrics,
    write_json_report,
    write_parquet,
)
from tallyworks.sources.tables import load_table
from tallyworks.sources.workspace import resolve_output_folder


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List messages that share a transaction ID, distinguishing exact duplicates from versions.

    Messages with the same ``transaction_id`` and ``received_at`` are identical in every column,
    so only a subset of the columns is read.
    """
    messages = load_table(spark, data_dir, "payments").select(
        "transaction_id", "received_at", "customer_id", "amount", "payment_status"
    )
    duplicate_keys = (
        messages.groupBy("transaction_id")
        .agg(F.count("*").alias("key_rows"))
        .filter("key_rows > 1")
    )
    versions = duplicates.count_row_occurrences(
        join_aggregate(messages, duplicate_keys, "transaction_id")
    )
    return versions.select(*messages.columns, "copies", "key_rows")


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List exact duplicate rows in the pick logs, with their occurrence counts."""
    return duplicates.find_exact_duplicates(load_table(spark, data_dir, "pick_logs"))


def find_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all intake forms with a duplicate (customer, transaction date) key."""
    forms = load_table(spark, data_dir, "intake_records")
    projected = forms.select("row_no", *PURCHASE_KEY, "email", "amount")
    return duplicates.find_key_duplicates(projected, PURCHASE_KEY)


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count intake forms that duplicate an earlier one, ignoring identifier columns."""
    return profiling.duplicate_profile(
        load_table(spark, data_dir, "intake_records"), ID_COLUMNS
    )


def _write_removal_report(
    forms: DataFrame, retained_counts: Mapping[str, int], folder: str
) -> None:
    rows_before = forms.count()
    report = {
        strategy: {
            "rows_before": rows_before,
            "rows_after": rows_after,
            "rows_removed": rows_before - rows_after,
            "removed_pct": (
                100 * (rows_before - rows_after) / rows_before if rows_before else 0.0
            ),
        }
        for strategy, rows_after in retained_counts.items()
    }
    write_json_report(forms.sparkSession, report, f"{folder}/removal_report.json")


def drop_exact_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate intake forms with each strategy: keep the first, the last or no occurrence.

    Writes ``kept_by_rule`` and ``removal_report.json``.
    """
    folder = resolve_output_folder(spark, "drop_exact_duplicates", output_dir)
    forms = load_table(spark, data_dir, "intake_records")
    strategies = get_args(duplicates.ExactDedupStrategy)
    deduplicated = duplicates.deduplicate_by_strategies(forms, "row_no", strategies)
    deduplicated, get_counts = observe_metrics(
        deduplicated.select("keep", "row_no", *PURCHASE_KEY, "amount", "copies"),
        **{strategy: F.count_if(F.col("keep") == strategy) for strategy in strategies},
    )
    written_df = write_parquet(deduplicated, f"{folder}/kept_by_rule")
    _write_removal_report(forms, get_counts(), folder)
    return written_df


def drop_duplicate_forms(
    forms: DataFrame, output_dir: str, keep: duplicates.ExactDedupStrategy = "first"
) -> DataFrame:
    """Deduplicate intake forms using the ``keep`` strategy.

    Writes ``kept`` with all columns, and ``removal_report.json``.
    """
    deduplicated, get_row_count = counted(
        duplicates.drop_exact_duplicates(forms, keep, "row_no")
    )
    written_df = write_parquet(deduplicated, f"{output_dir}/kept")
    _write_removal_report(forms, {keep: get_row_count()}, output_dir)
    return written_df
