"""Aggregate daily revenue per product from deduplicated payment messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyworks.functions import money
from tallyworks.functions.columns import sql
from tallyworks.functions.dates import month_start
from tallyworks.operators.duplicates import row_hash_columns
from tallyworks.sources.schemas import SUCCEEDED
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

SEEN_MESSAGES = PartitionedTable(
    "seen_messages",
    "transaction_id string, digest_0 bigint, digest_1 bigint",
    key=("transaction_id", "digest_0", "digest_1"),
)
TOTALS = PartitionedTable(
    "daily_revenue",
    "day date, product string, messages bigint, successes bigint, revenue double",
    key=("day", "product"),
)


def _prepare_messages(payments: DataFrame) -> DataFrame:
    """Select the columns needed for the totals, plus a content hash for deduplication."""
    content_cols = [name for name in payments.columns if name != "received_at"]
    return payments.filter("transaction_date IS NOT NULL").select(
        *sql(
            "transaction_id", "received_at", "date(transaction_date) AS day", "product"
        ),
        *sql("1L AS messages", f"bigint({SUCCEEDED}) AS successes"),
        F.expr(f"if({SUCCEEDED}, amount, NULL) AS revenue"),
        *row_hash_columns(content_cols),
    )


def _aggregate_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*TOTALS.key, partition_column(month_start("day"))).agg(
        *sql("sum(messages) AS messages", "sum(successes) AS successes"),
        money.total("revenue").alias("revenue"),
    )


def _merge_new_messages(messages: DataFrame, update: BatchUpdate) -> None:
    """Deduplicate a batch against previously seen messages and add the new ones to the totals.

    A duplicate has the same date and ID as its original, so only matching partitions are scanned.
    """
    id_col = F.col("transaction_id")
    partition_col = partition_column(
        update.period_of("day"), update.bucket_of("transaction_id")
    )
    distinct_df = messages.drop("received_at").distinct().select("*", partition_col)
    incoming_df, stats = update.keep(distinct_df, low=F.min(id_col), high=F.max(id_col))
    seen_df = update.read(SEEN_MESSAGES, stats["parts"]).filter(
        id_col.between(stats["low"], stats["high"])
    )
    update.add_up(
        TOTALS,
        _aggregate_totals(update.insert_new(SEEN_MESSAGES, incoming_df, seen_df)),
        _aggregate_totals,
    )


def start_daily_revenue(
    payments: DataFrame, folder: str, batching: Batching = Batching()
) -> StreamingQuery:
    """Incrementally update the daily totals, dropping duplicates however late they arrive."""
    return start_merge_stream(
        _prepare_messages(payments), folder, _merge_new_messages, batching
    )


def read_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Read the message count, success count, revenue and success rate per day and product."""
    totals_df = TOTALS.read(spark, folder)
    return totals_df.selectExpr(
        "* EXCEPT (part)", "successes / messages AS success_rate"
    )


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream deduplicated payments into daily revenue and success rates per product."""
    folder = resolve_output_folder(spark, "stream_daily_revenue", output_dir)
    payments = read_table_stream(spark, data_dir, "payments", batch_bytes)
    start_daily_revenue(payments, folder, BACKFILL).awaitTermination()
    return read_daily_revenue(spark, folder)
