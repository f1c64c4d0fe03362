"""Sessionize customer payments into spells: sessions that end after over 14 full inactive days."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyworks.functions import money
from tallyworks.functions.columns import ColumnOrName, sql
from tallyworks.functions.dates import month_start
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

INACTIVITY_GAP_DAYS = 15

SPELLS = PartitionedTable(
    "spells",
    """customer_id bigint, spell_start timestamp_ntz, spell_end timestamp_ntz, transactions bigint,
       revenue double""",
    key=("customer_id", "spell_start"),
)


def _aggregate_intervals(intervals_df: DataFrame, group_key: ColumnOrName) -> DataFrame:
    return (
        intervals_df.groupBy("customer_id", group_key)
        .agg(
            *sql(
                "min(spell_start) AS spell_start",
                "max(spell_end) AS spell_end",
                "sum(transactions) AS transactions",
            ),
            money.total("revenue").alias("revenue"),
        )
        .select("customer_id", "spell_start", "spell_end", "transactions", "revenue")
    )


def build_partial_spells(payments: DataFrame) -> DataFrame:
    """Pre-aggregate successful payments by customer and tumbling ``INACTIVITY_GAP_DAYS`` window.

    A full inactivity gap can't fit inside a window, so each interval belongs to a single spell.
    Even the most active customer is reduced to 25 intervals a year, whereas a session window would
    sort all their payments in one task.
    """
    events_df = payments.filter(
        f"{SUCCEEDED} AND customer_id IS NOT NULL AND transaction_date IS NOT NULL"
    ).selectExpr(
        "customer_id",
        "transaction_date AS spell_start",
        "transaction_date AS spell_end",
        "1L AS transactions",
        "amount AS revenue",
    )
    return _aggregate_intervals(
        events_df,
        F.expr(f"floor(unix_date(date(spell_start)) / {INACTIVITY_GAP_DAYS})"),
    )


def merge_partial_spells(intervals_df: DataFrame) -> DataFrame:
    """Merge partial and existing spells that are not separated by an inactivity gap."""
    window = Window.partitionBy("customer_id").orderBy("spell_start")
    prev_max_end = F.max("spell_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_spell = F.col("spell_start") >= prev_max_end + F.expr(
        f"INTERVAL {INACTIVITY_GAP_DAYS} DAYS"
    )
    sessionized_df = intervals_df.withColumn("after_break", is_new_spell).withColumn(
        "spell", F.count_if("after_break").over(window)
    )
    return _aggregate_intervals(sessionized_df, "spell")


def _extend_spells(payments: DataFrame, update: BatchUpdate) -> None:
    """Re-sessionize the batch's customers, scanning only the months and buckets it can affect."""
    bucket = update.bucket_of("customer_id")
    partition_col = partition_column(month_start("spell_end"), bucket)
    earliest_month = month_start(
        F.min("spell_start") - F.expr(f"INTERVAL {INACTIVITY_GAP_DAYS} DAYS")
    )
    incoming_df, stats = update.keep(
        build_partial_spells(payments).select("*", partition_col),
        reach=earliest_month.cast("string"),
        buckets=F.collect_set(bucket.cast("string")),
    )
    in_buckets = F.substring_index("part", "_", -1).isin(*stats["buckets"])
    existing_df = update.read(SPELLS).filter(
        (F.col("part") >= stats["reach"]) & in_buckets
    )
    update.merge(
        SPELLS,
        incoming_df,
        existing_df,
        lambda df: merge_partial_spells(df).select("*", partition_col),
        ["customer_id"],
    )


def start_spells(
    payments: DataFrame, folder: str, batching: Batching = Batching()
) -> StreamingQuery:
    """Incrementally update the stored spells. A late payment can merge two spells into one."""
    required_cols = (
        "customer_id",
        "transaction_date",
        "amount",
        "payment_status",
        "received_at",
    )
    return start_merge_stream(
        payments.select(*required_cols), folder, _extend_spells, batching
    )


def read_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Read all spells, including open ones, with their transaction counts and revenue."""
    return SPELLS.read(spark, folder).drop("part")


def stream_customer_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Sessionize the payment stream into activity spells per customer."""
    folder = resolve_output_folder(spark, "stream_customer_activity", output_dir)
    payments = read_table_stream(spark, data_dir, "payments", batch_bytes)
    start_spells(payments, folder, BACKFILL).awaitTermination()
    return read_spells(spark, folder)
