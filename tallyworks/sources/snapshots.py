"""Export timestamped CSV snapshots with a manifest, and verify them by reading them back."""

import json
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyworks.errors import CheckFailed
from tallyworks.functions import money
from tallyworks.functions.columns import as_column
from tallyworks.sources import storage
from tallyworks.sources.files import CSV_DIALECT, write_csv, write_json_report


def write_snapshot(df: DataFrame, base_dir: str, time_col: str) -> str:
    """Export all rows to a new folder named after the run timestamp, and return its path.

    Manifest metrics are collected during the write. The manifest is written last, so an
    interrupted export has no manifest.
    """
    now = datetime.now(UTC)
    folder = f"{base_dir}/{now:%Y-%m-%d_%H%M%S_%f}"
    observation = Observation()
    observed_df = df.observe(
        observation,
        F.count("*").alias("records"),
        F.min(time_col).alias("first_date"),
        F.max(time_col).alias("last_date"),
    )
    write_csv(observed_df, f"{folder}/data", mode="errorifexists")
    manifest = {"exported_at": now, "columns": df.columns, **observation.get}
    write_json_report(df.sparkSession, manifest, f"{folder}/manifest.json")
    return folder


def verify_snapshot(spark: SparkSession, folder: str, amount_col: str) -> DataFrame:
    """Return a one-row report that reconciles a snapshot's data files with its manifest."""
    for name in ("manifest.json", "data"):
        if not storage.exists(spark, f"{folder}/{name}"):
            raise CheckFailed(f"the snapshot {folder} has no {name}")
    manifest = json.loads(storage.read_text(spark, f"{folder}/manifest.json"))
    snapshot_df = spark.read.options(**CSV_DIALECT, multiLine=True).csv(
        f"{folder}/data"
    )
    expected_count = F.lit(manifest["records"]).cast("bigint")
    columns_match = F.lit(snapshot_df.columns == manifest["columns"])
    return snapshot_df.agg(
        expected_count.alias("records"),
        F.lit(",".join(manifest["columns"])).alias("column_names"),
        F.lit(manifest["first_date"]).cast("timestamp_ntz").alias("first_date"),
        F.lit(manifest["last_date"]).cast("timestamp_ntz").alias("last_date"),
        F.count("*").alias("records_read_back"),
        money.total(as_column(amount_col).try_cast("double")).alias("amount_read_back"),
        (columns_match & (F.count("*") == expected_count)).alias("verified"),
    )
