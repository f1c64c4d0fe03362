"""Maintain the current state of each payment, and a daily summary that reflects corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyworks.functions import money
from tallyworks.functions.columns import sql
from tallyworks.functions.dates import month_start
from tallyworks.operators.validation import assert_same_totals
from tallyworks.sources.schemas import SUCCEEDED
from tallyworks.sources.tables import load_table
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

# Columns taken from the latest message for each payment.
STATE_COLUMNS = (
    "customer_id",
    "transaction_date",
    "amount",
    "customer_type",
    "payment_status",
)

LEDGER = PartitionedTable(
    "ledger",
    """transaction_id string, customer_id bigint, transaction_date timestamp_ntz, amount double,
       customer_type string, payment_status string, received_at timestamp_ntz,
       first_received_at timestamp_ntz""",
    key=("transaction_id",),
)
DAILY_METRICS = PartitionedTable(
    "daily_metrics",
    """aggregation_date date, customer_type string, row_count bigint, successes bigint,
       revenue decimal(18,2), updated_at timestamp""",
    key=("aggregation_date", "customer_type"),
)


def _prepare_entries(messages: DataFrame) -> DataFrame:
    first_received = "received_at AS first_received_at"
    return messages.selectExpr(
        "transaction_id", *STATE_COLUMNS, "received_at", first_received
    )


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    return (
        entries.groupBy("transaction_id")
        .agg(
            F.max_by(F.struct(*STATE_COLUMNS, "received_at"), "received_at").alias(
                "latest"
            ),
            F.min("first_received_at").alias("first_received_at"),
        )
        .select("transaction_id", "latest.*", "first_received_at")
    )


def _upsert_entries(entries: DataFrame, update: BatchUpdate) -> DataFrame:
    """Upsert into the ledger, partitioning each payment by when its first message arrived."""
    partition_col = partition_column(
        update.period_of("first_received_at"), update.bucket_of("transaction_id")
    )

    def deduplicate(rows: DataFrame) -> DataFrame:
        return _get_latest_entries(rows).select("*", partition_col)

    id_col = F.col("transaction_id")
    incoming_df, stats = update.keep(
        deduplicate(entries), low=F.min(id_col), high=F.max(id_col)
    )
    # IDs mostly increase over time, so a range filter lets the scan skip rows from other days.
    existing_df = update.read(LEDGER).filter(
        id_col.between(stats["low"], stats["high"])
    )
    return update.merge(LEDGER, incoming_df, existing_df, deduplicate)


def _compute_daily_metrics(entries: DataFrame) -> DataFrame:
    """Aggregate entries by day and customer type, applying each row's ``weight`` of 1 or -1."""
    success_weight = F.expr(f"if({SUCCEEDED}, weight, 0)")
    return (
        entries.filter("transaction_date IS NOT NULL")
        .groupBy(
            F.to_date("transaction_date").alias("aggregation_date"), "customer_type"
        )
        .agg(
            F.sum("weight").alias("row_count"),
            F.sum(success_weight).alias("successes"),
            money.cents_to_decimal_dollars(
                money.sum_cents(success_weight * F.col("amount"))
            ).alias("revenue"),
        )
    )


def _aggregate_metrics(rows: DataFrame) -> DataFrame:
    agg_exprs = sql(
        "sum(row_count) AS row_count",
        "sum(successes) AS successes",
        "CAST(sum(revenue) AS decimal(18,2)) AS revenue",
        "max(updated_at) AS updated_at",
    )
    return (
        rows.groupBy("part", *DAILY_METRICS.key).agg(*agg_exprs).filter("row_count > 0")
    )


def _upsert_entries_and_metrics(entries: DataFrame, update: BatchUpdate) -> None:
    """Upsert into the ledger and apply the deltas to the summary. Replaying a batch is a no-op."""
    deltas_df = (
        _compute_daily_metrics(_upsert_entries(entries, update))
        .filter("row_count != 0 OR successes != 0 OR revenue != 0")
        .select(
            "*",
            F.now().alias("updated_at"),
            partition_column(month_start("aggregation_date")),
        )
    )
    update.add_up(DAILY_METRICS, deltas_df, _aggregate_metrics)


def start_ledger(
    payments: DataFrame, folder: str, batching: Batching = Batching()
) -> StreamingQuery:
    """Upsert messages into the ledger, keeping the latest regardless of processing order."""
    return start_merge_stream(
        _prepare_entries(payments), folder, _upsert_entries, batching
    )


def start_daily_metrics(
    payments: DataFrame, folder: str, batching: Batching = Batching()
) -> StreamingQuery:
    """Upsert messages like ``start_ledger``, and keep the daily summary in sync with the ledger."""
    return start_merge_stream(
        _prepare_entries(payments), folder, _upsert_entries_and_metrics, batching
    )


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per payment, with its latest state and its first arrival time."""
    return LEDGER.read(spark, folder).drop("part")


def read_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Read payment and success counts, revenue and last update time per day and customer type."""
    return DAILY_METRICS.read(spark, folder).drop("part")


def payment_ledger_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Build the ledger by incrementally merging payments, duplicates, refunds and corrections."""
    folder = resolve_output_folder(spark, "payment_ledger_merge", output_dir)
    payments = read_table_stream(spark, data_dir, "payments", batch_bytes)
    start_ledger(payments, folder, BACKFILL).awaitTermination()
    return read_ledger(spark, folder).drop("customer_type")


def daily_metrics_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Build the daily summary incrementally, and reconcile its totals against a full rebuild."""
    folder = resolve_output_folder(spark, "daily_metrics_upsert", output_dir)
    payments = read_table_stream(spark, data_dir, "payments", batch_bytes)
    start_daily_metrics(payments, folder, BACKFILL).awaitTermination()
    metrics_df = read_daily_metrics(spark, folder).drop("updated_at")
    latest_df = _get_latest_entries(
        _prepare_entries(load_table(spark, data_dir, "payments"))
    )
    rebuilt_df = _compute_daily_metrics(latest_df.withColumn("weight", F.lit(1)))
    sum_exprs = [
        f"sum({name}) AS {name}" for name in ("row_count", "successes", "revenue")
    ]
    assert_same_totals(
        "the daily summary",
        metrics_df.selectExpr(*sum_exprs),
        rebuilt_df.selectExpr(*sum_exprs),
    )
    return metrics_df
