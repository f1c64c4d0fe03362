"""Read and write CSV, JSON and Parquet files, and write JSON job reports."""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tallyworks.errors import CheckFailed
from tallyworks.functions import windows_1252
from tallyworks.functions.columns import quoted, text_columns
from tallyworks.functions.parsing import csv_patterns, is_full_match, null_if_missing
from tallyworks.sources import storage
from tallyworks.sources.csv_uploads import DELIMITERS

# RFC 4180 quoting, with text preserved verbatim.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    # Without this option, the reader drops NUL characters inside quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Fail the read on any record that doesn't match the header or the column types.
STRICT_CSV = {
    "mode": "FAILFAST",
    "enforceSchema": "false",
    "unescapedQuoteHandling": "RAISE_ERROR",
}

_TIMESTAMP_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_CHARSET_NAMES = {"latin-1": "iso-8859-1", "cp1252": windows_1252.ENCODING}


def _validate_csv_text(
    spark: SparkSession, path: str, delimiter: str, charset: str, multiline: bool
) -> None:
    """Reject invalid bytes and malformed quotes, which Spark's CSV reader would silently repair."""
    file_name = F.col("_metadata.file_name").alias("file")
    if charset.startswith(("utf-16", "utf-32")):
        text = F.ltrim(F.decode("content", charset), F.lit("\N{BYTE ORDER MARK}"))
        lines = spark.read.load(path, "binaryFile").select(
            file_name, F.explode(F.split(text, "\r?\n"))
        )
    else:
        lines = spark.read.text(path).select(file_name, "value")
    lines = lines.toDF("file", "line")
    latin1_line = F.decode(F.col("line").cast("binary"), "iso-8859-1")
    encoding_checks = {
        "utf-8": F.is_valid_utf8("line"),
        "us-ascii": is_full_match("line", r"\p{ASCII}*"),
        windows_1252.ENCODING: is_full_match(
            latin1_line, windows_1252.VALID_TEXT_PATTERN
        ),
    }
    error = F.when(
        ~encoding_checks.get(charset, F.lit(True)), f"bytes that aren't {charset}"
    )
    if multiline:
        has_unclosed_quote = F.sum(F.regexp_count("line", F.lit('"'))) % 2 == 1
        error = F.coalesce(
            F.max(error), F.when(has_unclosed_quote, "an unclosed quote")
        )
        errors = lines.groupBy("file").agg(error)
    else:
        sep_pattern, field_pattern = csv_patterns(delimiter)
        is_misquoted = ~is_full_match(
            "line", f"{field_pattern}(?:{sep_pattern}{field_pattern})*+"
        )
        error = error.when(
            F.col("line").contains('"') & is_misquoted, "an unclosed or stray quote"
        )
        errors = lines.select("file", error)
    if first_error := errors.toDF("file", "fault").filter("fault IS NOT NULL").first():
        raise CheckFailed(f"{first_error.file} in {path} has {first_error.fault}")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    *,
    delimiter: str = ",",
    encoding: str = "utf-8",
    multiline: bool = False,
    missing: Sequence[str] = (),
) -> DataFrame:
    """Read CSV files with a header, inferring the types only if no schema is declared.

    Schema fields are matched to the header by name, in any order; undeclared columns are read as
    strings. NaN values and strings listed in ``missing`` become null.

    Malformed input is never dropped or repaired. An eager scan raises ``CheckFailed`` on
    undecodable bytes or malformed quotes. Inconsistent headers across files, wrong field counts
    and type mismatches fail later, in the job that reads the columns.

    Set ``multiline`` if quoted fields may contain line breaks. Each file is then read by one task.
    """
    charset = _CHARSET_NAMES.get(encoding.lower(), encoding.lower())
    _validate_csv_text(spark, path, delimiter, charset, multiline)
    if is_windows_1252 := charset == windows_1252.ENCODING:
        charset = "iso-8859-1"
    decode_name = windows_1252.name_from_latin_1 if is_windows_1252 else str
    reader = spark.read.options(
        **CSV_DIALECT,
        **STRICT_CSV,
        sep=delimiter,
        encoding=charset,
        multiLine=multiline,
    )
    if schema is None:
        df = reader.csv(path, inferSchema=True)
    else:
        declared_types = {
            field.name: field.dataType for field in StructType.fromDDL(schema)
        }
        header = reader.csv(path).columns or declared_types
        fields = [
            StructField(name, declared_types.get(decode_name(name), StringType()))
            for name in header
        ]
        df = reader.csv(path, schema=StructType(fields))
    if is_windows_1252:
        df = df.toDF(*map(decode_name, df.columns))
        df = df.withColumns(
            {name: windows_1252.from_latin_1(name) for name in text_columns(df)}
        )
    null_exprs = {
        name: null_if_missing(name, missing) for name in text_columns(df) if missing
    }
    double_cols = (name for name, dtype in df.dtypes if dtype == "double")
    return df.withColumns(
        null_exprs | {name: F.nanvl(quoted(name), F.lit(None)) for name in double_cols}
    )


def read_csv_fallback(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    delimiters: Sequence[str] = tuple(DELIMITERS),
    multiline: bool = False,
) -> DataFrame:
    """Read a single CSV dataset of any size, detecting its delimiter and encoding.

    Uses the first candidate delimiter found in the header. The encoding is UTF-8 if every line is
    valid UTF-8, otherwise Latin-1. For per-file detection, see ``csv_uploads``.
    """
    lines = spark.read.text(path).filter("value != ''")
    header = lines.selectExpr("make_valid_utf8(value)").first()
    if header is None:
        raise CheckFailed(f"{path} has no header")
    delimiter = next((sep for sep in delimiters if sep in header[0]), delimiters[0])
    encoding = (
        "utf-8" if lines.filter("NOT is_valid_utf8(value)").isEmpty() else "latin-1"
    )
    dialect = {"delimiter": delimiter, "encoding": encoding, "multiline": multiline}
    return read_csv(spark, path, schema, **dialect)


def read_json(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read files that each contain one JSON array of records, failing on malformed input."""
    return spark.read.json(path, schema=schema, multiLine=True, mode="FAILFAST")


def read_dataset(
    spark: SparkSession, path: str, schema: str | None = None, multiline: bool = False
) -> DataFrame:
    """Read a dataset, inferring the format from the path's extension (CSV if there is none)."""
    name = path.rstrip("/").rpartition("/")[2].lower().removesuffix(".gz")
    extension = name.rpartition(".")[2] if "." in name else "csv"
    if extension == "csv":
        return read_csv(spark, path, schema, multiline=multiline)
    if extension == "json":
        return read_json(spark, path, schema)
    if extension == "parquet":
        return spark.read.load(path, "parquet", schema)
    raise ValueError(f"cannot read .{extension} files; use CSV, JSON or Parquet")


def iter_leaf_fields(
    schema: StructType, parent_path: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """Recursively yield the path and data type of every non-struct field."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from iter_leaf_fields(field.dataType, (*parent_path, field.name))
        else:
            yield (*parent_path, field.name), field.dataType


def flatten_nested(df: DataFrame) -> DataFrame:
    """Flatten nested structs into columns named ``parent.child``. Arrays are not exploded."""
    paths = [path for path, _ in iter_leaf_fields(df.schema)]
    return df.select(*(".".join(map(quoted, path)) for path in paths)).toDF(
        *map(".".join, paths)
    )


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write UTF-8 CSV files with a header, in a format compatible with ``read_csv``."""
    df.write.options(**CSV_DIALECT, timestampNTZFormat=_TIMESTAMP_MICROS_FORMAT).csv(
        path, mode=mode
    )


def write_json(df: DataFrame, path: str) -> None:
    """Write one JSON object per row, overwriting existing output."""
    df.write.json(path, mode="overwrite", ignoreNullFields=False)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet files, overwriting existing output, and return the stored rows."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_json_report(spark: SparkSession, report: Mapping, path: str) -> None:
    """Write a report as a single pretty-printed JSON file."""
    text = json.dumps(report, indent=2, ensure_ascii=False, default=str)
    storage.write_text(spark, path, text + "\n")


def collect_report_rows(summary_df: DataFrame) -> list[dict]:
    """Collect rows as dicts. The row count must be bounded by schema or config, not data size."""
    return [row.asDict(recursive=True) for row in summary_df.collect()]


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Write Parquet files like ``write_parquet``, partitioned by a string column."""
    df.write.parquet(path, mode="overwrite", partitionBy=partition_col)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def observe_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, Callable[[], dict]]:
    """Attach aggregate metrics that are computed during the write, without an extra scan.

    Returns the observed DataFrame and a callable that returns the metrics after it is written.
    """
    observation = Observation()
    aggregates = (metric.alias(name) for name, metric in metrics.items())
    return df.observe(observation, *aggregates), lambda: observation.get


def counted(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Observe the row count of ``df``; see ``observe_metrics``."""
    df, get_metrics = observe_metrics(df, rows=F.count("*"))
    return df, lambda: get_metrics()["rows"]
