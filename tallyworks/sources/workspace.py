"""Shared storage for intermediate results that must survive executor loss."""

import threading
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_warehouse_folder(spark: SparkSession) -> str:
    """Return the warehouse directory, the default location for persistent tables."""
    return spark.conf.get("spark.sql.warehouse.dir")


def _get_fallback_folder(spark: SparkSession) -> str:
    warehouse_dir = get_warehouse_folder(spark)
    is_local_mode = spark.sparkContext.master.startswith("local")
    if urlparse(warehouse_dir).scheme in ("", "file") and not is_local_mode:
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"{warehouse_dir}/checkpoints"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``.

    Where that is unset, it is a folder in the warehouse, provided that all executors share it.
    """
    context = spark.sparkContext
    with _setup_lock:
        if context.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            context.setCheckpointDir(configured_dir or _get_fallback_folder(spark))
    return context.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, job: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for the job in the shared folder."""
    return output_dir or f"{get_shared_folder(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder so downstream steps don't recompute it."""
    get_shared_folder(df.sparkSession)
    # New attribute IDs avoid ambiguous columns when the result is joined back to its source.
    return df.checkpoint().toDF(*df.columns)
