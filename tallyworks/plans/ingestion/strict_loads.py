"""Strict loads without inference: files and tables must match a declared schema or be rejected."""

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.errors import CheckFailed
from tallyworks.operators import conversion
from tallyworks.operators.skew import ensure_parallelism
from tallyworks.operators.strict_csv import classify_records
from tallyworks.plans.signups.funnel import STAGES
from tallyworks.session import run_concurrently
from tallyworks.sources.files import (
    collect_report_rows,
    write_json_report,
    write_parquet,
)
from tallyworks.sources.schemas import SALES_COLUMNS
from tallyworks.sources.tables import load_with_file_schema, load_table
from tallyworks.sources.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)

SALES_TYPES = dict.fromkeys(SALES_COLUMNS, "string") | {"amount": "double"}

# Target warehouse types, by table and column.
WAREHOUSE_TYPES = {
    "signups": dict.fromkeys(STAGES, "boolean") | {"created_at": "date"},
    "crm_customers": {
        "churn": "boolean",
        "age": "int",
        "revenue": "decimal(18,2)",
        "email": "string",
    },
    "order_feed": {"amount": "double", "date": "timestamp_ntz"},
}


def load_declared_csv(
    files: DataFrame,
    output_dir: str,
    types: Mapping[str, str] = SALES_TYPES,
    delimiter: str = ",",
    encoding: str = "utf-8",
    all_or_nothing: bool = False,
) -> DataFrame:
    """Load a landing table's CSV files; write ``loaded``, ``rejects`` and ``outcomes.json``.

    With ``all_or_nothing``, any reject fails the run and nothing is loaded.
    """
    spark = files.sparkSession
    records = materialize(classify_records(files, types, delimiter, encoding))
    counts, _ = run_concurrently(
        spark,
        lambda: dict(sorted(records.groupBy("outcome").count().collect())),
        lambda: write_parquet(
            records.filter("outcome != 'loaded'"), f"{output_dir}/rejects"
        ),
    )
    write_json_report(spark, counts, f"{output_dir}/outcomes.json")
    log.info("outcomes: %s", counts)
    if all_or_nothing and counts.keys() - {"loaded"}:
        raise CheckFailed(
            f"nothing was loaded; the rejects are in {output_dir}/rejects"
        )
    write_parquet(
        records.filter("outcome = 'loaded'").drop("outcome"), f"{output_dir}/loaded"
    )
    return records


def strict_csv_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    all_or_nothing: bool = False,
) -> DataFrame:
    """Load partner sales files with the declared schema; report an outcome per file and record."""
    folder = resolve_output_folder(spark, "strict_csv_load", output_dir)
    files = ensure_parallelism(
        load_table(spark, data_dir, "partner_files"), "file_name"
    )
    return load_declared_csv(files, folder, all_or_nothing=all_or_nothing)


def publish_typed(
    df: DataFrame,
    types: Mapping[str, str],
    target: str,
    timestamp_format: str = conversion.TIMESTAMP_FORMAT,
    must_convert: bool = False,
) -> DataFrame:
    """Cast ``df`` to ``types`` and write it to ``target`` only if every value converts.

    Returns the conversion log, which is also written to ``<target>_conversion.json``. With
    ``must_convert``, any conversion failure raises ``CheckFailed``.
    """
    conversion_log = materialize(
        conversion.audit_type_conversions(df, types, timestamp_format)
    )
    column_results = collect_report_rows(conversion_log)
    failures = [result for result in column_results if result["status"] == "failed"]
    report = {"published": not failures, "columns": column_results}
    write_json_report(df.sparkSession, report, f"{target}_conversion.json")
    if not failures:
        write_parquet(conversion.cast_columns(df, types, timestamp_format), target)
    elif must_convert:
        raise CheckFailed(
            "cannot convert {column_name}: {offending_value!r}".format(**failures[0])
        )
    return conversion_log.withColumn("published", F.lit(not failures))


def strict_type_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    types: Mapping[str, Mapping[str, str]] = WAREHOUSE_TYPES,
    timestamp_format: str = conversion.TIMESTAMP_FORMAT,
) -> DataFrame:
    """Cast tables to ``types``, publish those with no failures, and return a per-column log."""
    folder = resolve_output_folder(spark, "strict_type_load", output_dir)

    def load_and_publish(name: str) -> DataFrame:
        df = load_with_file_schema(spark, data_dir, name)
        conversion_log = publish_typed(
            df, types[name], f"{folder}/{name}", timestamp_format
        )
        return conversion_log.select(F.lit(name).alias("table_name"), "*")

    logs = run_concurrently(spark, *(partial(load_and_publish, name) for name in types))
    return reduce(DataFrame.union, logs).drop(
        "type_before", "type_after", "offending_value"
    )
