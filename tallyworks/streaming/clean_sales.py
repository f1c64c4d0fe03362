"""Validate the sales feed as files arrive, and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyworks.operators.filters import validate_transactions
from tallyworks.sources.workspace import resolve_output_folder
from tallyworks.streaming.arrivals import (
    BATCH_BYTES,
    build_checkpointed_writer,
    read_table_stream,
)

_VALIDATED_SALES_SCHEMA = """
    source_file string, customer_id string, order_id string, amount double, date string,
    segment string, outcome string, output string
"""


def start_clean_sales(
    feed_df: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append each record to the ``output=clean`` or ``output=quarantine`` partition of ``records``.

    The feed is parsed once, and each record is written exactly once across restarts.
    """
    output_expr = "if(outcome = 'clean', 'clean', 'quarantine') AS output"
    writer = build_checkpointed_writer(
        validate_transactions(feed_df).selectExpr("*", output_expr), folder, interval
    )
    return writer.start(f"{folder}/records", format="parquet", partitionBy="output")


def read_validated_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Read all clean and quarantined records written so far, with their validation ``outcome``."""
    return (
        spark.read.schema(_VALIDATED_SALES_SCHEMA)
        .parquet(f"{folder}/records")
        .drop("output")
    )


def stream_clean_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the stored sales feed into clean and quarantine outputs."""
    folder = resolve_output_folder(spark, "stream_clean_sales", output_dir)
    feed_df = read_table_stream(spark, data_dir, "order_feed", batch_bytes)
    start_clean_sales(feed_df, folder).awaitTermination()
    return read_validated_sales(spark, folder).drop("date")
