"""Streaming file sources with size-limited micro-batches.

A stream's checkpoint tracks the files it has processed, so a later run ingests only new files,
regardless of their event times. Files must not be modified after they land.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tallyworks.functions.dates import moment
from tallyworks.sources.files import CSV_DIALECT, STRICT_CSV
from tallyworks.sources.schemas import PAYMENTS, SALES_FILE, TABLE_SCHEMAS

BATCH_BYTES = 64 * 1024**3

# By default Spark ignores a new file whose timestamp is a week older than the newest one seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Batching:
    """Trigger, batching and partitioning settings for a streaming job.

    The job triggers at an ``interval`` such as "1 minute"; without one, it processes all available
    data and stops. Each micro-batch is split by arrival time into ``spans`` ranges that are merged
    separately, so a restart reprocesses only the unfinished span.

    Table partitions cover ``days`` days and are hashed by key into ``buckets``. Both are fixed by
    the first run on a folder. The defaults depend on the session's shuffle partition count: weekly
    partitions for 8, daily partitions for 200, and 78 buckets per day for 20,000.
    """

    interval: str | None = None
    spans: int = 1
    days: int | None = None
    buckets: int | None = None


# A stream can't split a file across micro-batches, and one file may hold years of history.
BACKFILL = Batching(spans=3)


def _build_stream_reader(
    spark: SparkSession, schema: str, batch_bytes: int
) -> DataStreamReader:
    reader = spark.readStream.schema(schema)
    return reader.options(maxFileAge=_MAX_FILE_AGE, maxBytesPerTrigger=batch_bytes)


def read_payment_stream(
    spark: SparkSession, landing_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream payment messages from the Parquet files in a landing directory."""
    return _build_stream_reader(spark, PAYMENTS, batch_bytes).parquet(landing_dir)


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a source table in place, whether it is a single file or a folder of files."""
    # File streams need a folder or a glob; the braces form a glob that also matches a single file.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return _build_stream_reader(spark, TABLE_SCHEMAS[name], batch_bytes).parquet(
        pattern
    )


def read_sales_file_stream(
    spark: SparkSession,
    landing_dir: str,
    batch_bytes: int = BATCH_BYTES,
    multiline: bool = False,
) -> DataFrame:
    """Stream sales CSV records from a landing directory, adding each record's source file name.

    A record with too many or too few fields fails the stream.
    """
    reader = _build_stream_reader(spark, SALES_FILE, batch_bytes).options(
        **CSV_DIALECT, **STRICT_CSV
    )
    sales_df = reader.csv(landing_dir, multiLine=multiline)
    return sales_df.selectExpr("_metadata.file_name AS source_file", "*")


def build_checkpointed_writer(
    stream_df: DataFrame, folder: str, interval: str | None
) -> DataStreamWriter:
    """Build a checkpointed writer that triggers every ``interval``, or uses ``availableNow``."""
    writer = stream_df.writeStream.option("checkpointLocation", f"{folder}/_checkpoint")
    if interval:
        return writer.trigger(processingTime=interval)
    return writer.trigger(availableNow=True)


def split_into_time_spans(
    df: DataFrame, time_col: str, num_spans: int, after: datetime | None = None
) -> Iterator[tuple[DataFrame, datetime | None]]:
    """Split the rows later than ``after`` into time spans with roughly equal row counts.

    Yields each span with its inclusive upper bound. The last span's bound is ``None``, and it also
    includes rows with a null timestamp.
    """

    def filter_after(bound: datetime | None) -> DataFrame:
        return (
            df.filter(F.isnull(time_col) | (F.col(time_col) > moment(bound)))
            if bound
            else df
        )

    bounds = []
    if num_spans > 1:
        quantiles = [n / num_spans for n in range(1, num_spans)]
        bounds = (
            filter_after(after)
            .agg(F.percentile_approx(time_col, quantiles, 100))
            .first()[0]
            or []
        )
    for start, end in pairwise([after, *sorted(set(bounds)), None]):
        span_df = filter_after(start)
        yield span_df.filter(F.col(time_col) <= moment(end)) if end else span_df, end
