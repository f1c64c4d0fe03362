"""Warehouse pick rates."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyworks.errors import CheckFailed
from tallyworks.functions.numeric import clip, derive_rate
from tallyworks.operators.duplicates import count_row_occurrences
from tallyworks.operators.missing import impute
from tallyworks.session import run_concurrently
from tallyworks.sources.files import read_dataset, write_csv
from tallyworks.sources.schemas import PICK_LOGS
from tallyworks.sources.tables import table_path
from tallyworks.sources.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)

MEASURES = ("pick_duration_seconds", "item_count")


def process_pick_log(
    spark: SparkSession, input_path: str, output_dir: str, multiline: bool = False
) -> DataFrame:
    """Process the CSV or Parquet log at ``input_path`` and overwrite the CSV output ``pick_rates``.

    Deduplicates before computing medians, so duplicate runs don't bias them. Only empty fields
    count as missing: a malformed record or an unparseable number fails the job.
    """
    runs = materialize(
        count_row_occurrences(read_dataset(spark, input_path, PICK_LOGS, multiline))
    )
    null_count_exprs = (f"count_if({name} IS NULL) AS {name}" for name in MEASURES)
    counts, imputation = run_concurrently(
        spark,
        runs.selectExpr(
            "count(*) AS runs", "sum(copies - 1) AS copies", *null_count_exprs
        ).first,
        lambda: impute(runs.drop("copies"), dict.fromkeys(MEASURES, "median")),
    )
    if not counts["runs"]:
        raise CheckFailed(f"{input_path} holds no picking runs")
    log.info("removed %d copies and kept %d runs", counts["copies"], counts["runs"])
    for name, median in imputation.fill_values.items():
        log.info("filled %d gaps in %s with %s", counts[name], name, median)

    rates = imputation.rows.withColumn(
        "pick_duration_seconds", clip("pick_duration_seconds", lower=1.0)
    ).withColumn(
        "items_per_minute",
        derive_rate("item_count", "pick_duration_seconds", per=60, places=2),
    )
    write_csv(rates, f"{output_dir}/pick_rates")
    return rates


def pick_rate_workflow(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate picking runs, impute nulls with medians and derive items per minute."""
    folder = resolve_output_folder(spark, "pick_rate_workflow", output_dir)
    return process_pick_log(spark, table_path(data_dir, "pick_logs"), folder)
