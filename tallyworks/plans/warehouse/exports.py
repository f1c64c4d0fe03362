"""Data exports for consumers outside the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.errors import CheckFailed
from tallyworks.sources.snapshots import verify_snapshot, write_snapshot
from tallyworks.sources.tables import load_table
from tallyworks.sources.workspace import materialize, resolve_output_folder


def export_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all payments as a dated CSV snapshot, and verify it by reading it back."""
    export_dir = resolve_output_folder(spark, "export_snapshot", output_dir)
    snapshot_dir = write_snapshot(
        load_table(spark, data_dir, "payments"), export_dir, "transaction_date"
    )
    manifest = materialize(verify_snapshot(spark, snapshot_dir, "amount"))
    if not manifest.first()["verified"]:
        raise CheckFailed(f"the snapshot {snapshot_dir} doesn't match its manifest")
    return manifest
