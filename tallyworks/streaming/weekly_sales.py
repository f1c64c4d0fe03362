"""Incrementally validate and load sales files from the landing folder into the weekly report."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions import money
from tallyworks.functions.columns import sql
from tallyworks.functions.dates import month_start, week_end
from tallyworks.functions.parsing import parse_date, parse_number
from tallyworks.operators import strict_csv
from tallyworks.operators.intake import MIN_RECORDS, empty_columns
from tallyworks.session import run_concurrently
from tallyworks.sources.csv_uploads import field, is_numeric, position_of, rejection
from tallyworks.sources.files import counted, write_json, write_parquet
from tallyworks.sources.landing import file_extension, with_decoded_text
from tallyworks.sources.schemas import SALES_COLUMNS
from tallyworks.sources.tables import load_table
from tallyworks.sources.workspace import resolve_output_folder
from tallyworks.streaming.arrivals import BACKFILL, Batching, split_into_time_spans
from tallyworks.streaming.upserts import (
    CommitLog,
    PartitionedTable,
    BatchUpdate,
    partition_column,
)

log = logging.getLogger(__name__)

LOW_AVERAGE_ORDER = 30

CONSUMED_FILES = PartitionedTable(
    "consumed_files",
    "file_name string, uploaded_at timestamp_ntz, refusal string",
    ("file_name",),
)
RECORDS = PartitionedTable(
    "records",
    """file_name string, record_no bigint, customer_id string, order_id string, amount double,
       date string, segment string, week_end date""",
    key=("file_name", "record_no"),
)
BUYERS = PartitionedTable(
    "buyers", "week_end date, customer_id string", ("week_end", "customer_id")
)
# File and customer counts aren't additive across segments, so a week's null-segment row holds them.
TOTALS = PartitionedTable(
    "totals",
    """week_end date, segment string, files bigint, customers bigint, records bigint,
       orders bigint, revenue double""",
    key=("week_end", "segment"),
)


def _rejection_reason() -> Column:
    return F.coalesce(
        "fault",
        rejection(),
        F.when(F.size("records") < MIN_RECORDS, "too_few_records")
        .when(F.size(empty_columns()) > 0, "empty_column")
        .when(~is_numeric(position_of("amount")), "bad_amount"),
    )


def _parse_and_validate_files(files: DataFrame) -> DataFrame:
    """Return one row per record of a valid file, and one with the ``refusal`` per rejected file."""
    parsed_df = strict_csv.parse_csv_strict(with_decoded_text(files), SALES_COLUMNS)
    return (
        parsed_df.withColumn("refusal", _rejection_reason())
        .selectExpr(
            "*", "posexplode_outer(if(refusal IS NULL, records, NULL)) AS (i, record)"
        )
        .select(
            *sql("file_name", "uploaded_at", "refusal", "bigint(i + 1) AS record_no"),
            *(field("record", position_of(name)).alias(name) for name in SALES_COLUMNS),
        )
        .withColumns(
            {"amount": parse_number("amount"), "week_end": week_end(parse_date("date"))}
        )
    )


def _aggregate_totals(rows: DataFrame) -> DataFrame:
    count_columns = ("files", "customers", "records", "orders")
    return rows.groupBy(*TOTALS.key, partition_column(F.trunc("week_end", "year"))).agg(
        *sql(*(f"coalesce(sum({name}), 0) AS {name}" for name in count_columns)),
        money.sum_unrounded("revenue").alias("revenue"),
    )


def _load_files(files: DataFrame, update: BatchUpdate) -> None:
    parsed_df, _ = update.keep(
        _parse_and_validate_files(files).select(
            "*", partition_column(month_start("uploaded_at"))
        )
    )
    update.append(CONSUMED_FILES, parsed_df.filter("nvl(record_no, 1) = 1"))
    cleaned_df = parsed_df.filter("customer_id IS NOT NULL AND amount > 0")
    update.append(RECORDS, cleaned_df)

    partition = partition_column("week_end", update.bucket_of("customer_id"))
    buyers_df, stats = update.keep(cleaned_df.select(*BUYERS.key, partition).distinct())
    new_buyers_df = update.insert_new(
        BUYERS, buyers_df, update.read(BUYERS, stats["parts"])
    )
    sales_df = cleaned_df.selectExpr(
        *TOTALS.key,
        "1 AS records",
        "int(order_id IS NOT NULL) AS orders",
        "amount AS revenue",
    )
    source_files_df = cleaned_df.select("week_end", "file_name").distinct()
    for df, metric in ((source_files_df, "files"), (new_buyers_df, "customers")):
        increments_df = df.selectExpr("week_end", f"1 AS {metric}")
        sales_df = sales_df.unionByName(increments_df, allowMissingColumns=True)
    update.add_up(TOTALS, _aggregate_totals(sales_df), _aggregate_totals)


def _publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the reports from the totals table, which has one row per week and segment."""
    totals_df = TOTALS.read(spark, folder)
    revenue = money.sum_unrounded("revenue")
    top_segment_sql = (
        "min(struct(-round(revenue, 2), segment)) FILTER (WHERE segment IS NOT NULL)"
    )
    weekly_df = totals_df.groupBy("week_end").agg(
        *sql(*(f"sum({name}) AS {name}" for name in ("files", "records", "customers"))),
        revenue.alias("revenue"),
        (revenue / F.sum("records")).alias("avg_order"),
        F.expr(f"nvl(({top_segment_sql}).segment, 'N/A') AS top_segment"),
    )
    by_segment = totals_df.filter("segment IS NOT NULL").groupBy("segment")
    segments_df = by_segment.agg(
        revenue.alias("revenue"), F.sum("orders").alias("orders")
    )
    low_avg_df, low_avg_count = counted(
        weekly_df.filter(F.col("avg_order") < LOW_AVERAGE_ORDER)
    )
    report_df, *_ = run_concurrently(
        spark,
        lambda: write_parquet(weekly_df, f"{folder}/weekly_report"),
        lambda: write_parquet(segments_df, f"{folder}/segments"),
        lambda: write_json(
            low_avg_df.select("week_end", "avg_order"), f"{folder}/warnings"
        ),
    )
    if low_avg_count():
        log.warning(
            "%d weeks have an average order below %d",
            low_avg_count(),
            LOW_AVERAGE_ORDER,
        )
    return report_df


def ingest_sales_files(
    files: DataFrame, folder: str, batching: Batching = Batching()
) -> DataFrame:
    """Load the unprocessed CSV files from a landing table and return the weekly report.

    ``consumed_files`` tracks each file and its rejection reason (``refusal``), if any. Cleaned rows
    are appended to ``records``, and ``weekly_report``, ``segments`` and ``warnings`` are refreshed
    after each batch of uploads.
    """
    spark = files.sparkSession
    commit_log = CommitLog(spark, folder, _load_files, batching)
    processed_df = CONSUMED_FILES.read(spark, folder).select("file_name")
    pending_df = files.filter(file_extension() == "csv").join(
        processed_df, "file_name", "anti"
    )
    for batch_df, _ in split_into_time_spans(pending_df, "uploaded_at", batching.spans):
        commit_log.commit(batch_df)
        report_df = _publish_reports(spark, folder)
    return report_df


def landing_to_weekly_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate, load and clean each new sales file once, and refresh the weekly report."""
    folder = resolve_output_folder(spark, "landing_to_weekly_report", output_dir)
    return ingest_sales_files(
        load_table(spark, data_dir, "upload_files"), folder, BACKFILL
    )
