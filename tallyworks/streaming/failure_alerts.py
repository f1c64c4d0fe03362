"""Alert on payment methods with a high failure rate in a two-minute tumbling window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyworks.functions.columns import sql
from tallyworks.sources.schemas import FAILED
from tallyworks.sources.workspace import resolve_output_folder
from tallyworks.streaming.arrivals import (
    BACKFILL,
    BATCH_BYTES,
    Batching,
    read_table_stream,
)
from tallyworks.streaming.upserts import (
    PartitionedTable,
    BatchUpdate,
    partition_column,
    start_merge_stream,
)

WINDOW = "2 minutes"
MAX_FAILURE_RATE = 0.05

WINDOWS = PartitionedTable(
    "failure_windows",
    """window_start timestamp_ntz, payment_method string, attempts bigint, failures bigint,
       failure_rate double, is_alert boolean""",
    key=("window_start", "payment_method"),
)


def _prepare_attempts(payments: DataFrame) -> DataFrame:
    return payments.dropna(subset=["transaction_date", "payment_method"]).select(
        F.window("transaction_date", WINDOW)["start"].alias("window_start"),
        *sql(
            "payment_method",
            "received_at",
            "1L AS attempts",
            f"bigint({FAILED}) AS failures",
        ),
    )


def _aggregate_counts(df: DataFrame) -> DataFrame:
    return (
        df.groupBy(*WINDOWS.key)
        .agg(*sql("sum(attempts) AS attempts", "sum(failures) AS failures"))
        .withColumn("failure_rate", F.expr("failures / attempts"))
        .withColumn("is_alert", F.col("failure_rate") > MAX_FAILURE_RATE)
    )


def _merge_attempt_counts(attempts: DataFrame, update: BatchUpdate) -> None:
    def aggregate(df: DataFrame) -> DataFrame:
        return _aggregate_counts(df).select(
            "*", partition_column(update.period_of("window_start"))
        )

    update.add_up(WINDOWS, aggregate(attempts), aggregate)


def start_failure_alerts(
    payments: DataFrame, folder: str, batching: Batching = Batching()
) -> StreamingQuery:
    """Incrementally update window counts and alerts. Late-arriving successes can clear an alert."""
    return start_merge_stream(
        _prepare_attempts(payments), folder, _merge_attempt_counts, batching
    )


def read_failure_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the windows and payment methods that currently exceed ``MAX_FAILURE_RATE``."""
    return WINDOWS.read(spark, folder).filter("is_alert").drop("is_alert", "part")


def stream_failure_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream payments and alert when a method's failure rate exceeds 5% in a two-minute window."""
    folder = resolve_output_folder(spark, "stream_failure_alerts", output_dir)
    payments = read_table_stream(spark, data_dir, "payments", batch_bytes)
    start_failure_alerts(payments, folder, BACKFILL).awaitTermination()
    return read_failure_alerts(spark, folder)
