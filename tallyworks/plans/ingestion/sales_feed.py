"""Ingestion and validation of the weekly sales feed."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.parsing import parse_any_timestamp, detect_timestamp_format
from tallyworks.operators import validation
from tallyworks.operators.filters import clean_transactions
from tallyworks.operators.revenue import segment_revenue
from tallyworks.operators.skew import ensure_parallelism
from tallyworks.session import run_concurrently
from tallyworks.sources.files import counted, read_dataset, write_csv
from tallyworks.sources.schemas import ORDER_FEED, SALES_COLUMNS
from tallyworks.sources.tables import load_with_file_schema, load_table, table_path
from tallyworks.sources.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)


def refresh_sales(
    spark: SparkSession, input_path: str, output_dir: str, multiline: bool = False
) -> DataFrame:
    """Clean the feed at ``input_path`` and overwrite the ``cleaned`` and ``aggregated`` CSVs.

    The input is either CSV files with a header or a Parquet table of the same rows. It is
    parsed once, and a malformed record fails the run before either output is modified.
    """
    feed = read_dataset(spark, input_path, ORDER_FEED, multiline)
    feed, get_input_count = counted(ensure_parallelism(feed, "order_id"))
    cleaned, get_cleaned_count = counted(clean_transactions(feed))
    cleaned = materialize(cleaned)
    log.info("read %d rows and kept %d", get_input_count(), get_cleaned_count())

    def write_totals() -> DataFrame:
        totals = materialize(segment_revenue(cleaned).drop("avg_amount"))
        write_csv(totals, f"{output_dir}/aggregated")
        return totals

    return run_concurrently(
        spark, write_totals, lambda: write_csv(cleaned, f"{output_dir}/cleaned")
    )[0]


def sales_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop invalid rows from the feed, and aggregate revenue and order counts by segment."""
    folder = resolve_output_folder(spark, "sales_refresh", output_dir)
    return refresh_sales(spark, table_path(data_dir, "order_feed"), folder)


def parse_feed_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's four date formats into one timestamp column and label each row's format."""
    feed = load_table(spark, data_dir, "order_feed").select(
        "source_file", "order_id", "date"
    )
    return feed.withColumn("parsed_at", parse_any_timestamp("date")).withColumn(
        "date_form",
        F.nvl2("parsed_at", detect_timestamp_format("date"), F.lit("unparsed")),
    )


def dataset_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run dataset-level checks: required columns, numeric amounts, row count and empty columns."""
    return validation.validate_dataset(
        load_with_file_schema(spark, data_dir, "order_feed"), SALES_COLUMNS
    )
