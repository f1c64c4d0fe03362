"""Validate the files in a landing folder before ingestion."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.sources.csv_uploads import (
    parse_csv_files,
    is_numeric,
    position_of,
    with_csv_records,
)
from tallyworks.sources.json_uploads import with_json_objects
from tallyworks.sources.landing import file_extension, with_decoded_text

MIN_RECORDS = 100


def audit_input_files(
    files_df: DataFrame, expected_columns: Sequence[str]
) -> DataFrame:
    """Return each file's size and ``status``, plus encoding, row count and schema info if readable.

    Malformed files are reported in ``status`` and never raise an error. Spreadsheets are an
    accepted format, but are not parsed and are reported as ``unreadable``.
    """
    parsed_df = with_json_objects(
        with_csv_records(with_decoded_text(files_df))
    ).withColumns(
        {"format": file_extension(), "expected": F.array(*map(F.lit, expected_columns))}
    )
    file_stats_df = parsed_df.selectExpr(
        "file_name",
        "encoding",
        "expected",
        "bigint(length(content)) AS size_bytes",
        """CASE WHEN length(content) = 0 THEN 'empty'
                WHEN format NOT IN ('csv', 'json', 'xlsx') THEN 'bad_format'
                WHEN format = 'xlsx' OR (format = 'json' AND objects IS NULL)
                     OR exists(records, fields -> size(fields) > size(header)) THEN 'unreadable'
           END AS defect""",
        "bigint(if(format = 'csv', size(records), size(objects))) AS row_count",
        """array_distinct(if(format = 'csv', header, flatten(transform(objects, o -> map_keys(o)))))
           AS names""",
    )
    metadata_exprs = {
        "encoding": "encoding",
        "row_count": "row_count",
        "column_count": "size(names)",
        "missing_columns": "array_join(sort_array(array_except(expected, names)), ',')",
        "extra_columns": "array_join(sort_array(array_except(names, expected)), ',')",
    }
    return file_stats_df.selectExpr(
        "file_name",
        "size_bytes",
        """coalesce(defect, if(sort_array(names) = sort_array(expected), 'ok', 'schema_mismatch'))
           AS status""",
        *(
            f"if(defect IS NULL, {expr}, NULL) AS {name}"
            for name, expr in metadata_exprs.items()
        ),
    )


def empty_columns() -> Column:
    """Return the ``header`` names of columns that are null or empty in all ``records``."""
    return F.expr(
        "filter(header, (name, i) -> forall(records, r -> coalesce(get(r, i), '') = ''))"
    )


def validate_csv_files(
    files_df: DataFrame,
    required_columns: Sequence[str],
    numeric_column: str = "amount",
    min_rows: int = MIN_RECORDS,
) -> DataFrame:
    """Return each CSV file's four check results, overall result, and missing and empty columns."""
    parsed_df = parse_csv_files(files_df).withColumn(
        "amount_at", position_of(numeric_column)
    )
    return parsed_df.withColumns(
        {
            "missing_columns": F.array_except(
                F.array(*map(F.lit, required_columns)), "header"
            ),
            "empty_columns": empty_columns(),
            "amount_ok": F.when(F.isnotnull("amount_at"), is_numeric("amount_at")),
            "row_count": F.size("records").cast("bigint"),
        }
    ).selectExpr(
        "file_name",
        "row_count",
        "size(missing_columns) = 0 AS columns_ok",
        "amount_ok",
        f"row_count >= {min_rows:d} AS rows_ok",
        "row_count > 0 AND size(empty_columns) = 0 AS filled_ok",
        "columns_ok AND amount_ok IS TRUE AND rows_ok AND filled_ok AS passed",
        "missing_columns",
        "empty_columns",
    )


def failed_checks(validation_df: DataFrame) -> DataFrame:
    """Return ``file_name, check, detail`` for each failed check from ``validate_csv_files``."""
    return (
        validation_df.selectExpr(
            "file_name",
            """stack(4,
                 'required_columns', columns_ok, 'missing: ' || array_join(missing_columns, ', '),
                 'numeric_amounts', amount_ok IS TRUE,
                     nvl2(amount_ok, 'some amounts are not numbers', 'no amount column'),
                 'enough_rows', rows_ok, 'rows: ' || row_count,
                 'no_empty_columns', filled_ok,
                     if(row_count = 0, 'no records', 'empty: ' || array_join(empty_columns, ', '))
               ) AS (check, passed, detail)""",
        )
        .filter("NOT passed")
        .drop("passed")
    )
