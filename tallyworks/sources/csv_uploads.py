"""Parse uploaded CSV files with varying delimiters, encodings and headers.

Spark's CSV reader applies one dialect and one header to all files. This module detects them per
file. Each file is parsed and validated within a single row, so no shuffle is needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName
from tallyworks.functions.parsing import parse_leading_date, parse_number
from tallyworks.functions.text import map_categories
from tallyworks.sources.landing import file_extension, with_decoded_text
from tallyworks.sources.roles import (
    CUSTOMER,
    DATE,
    DEFAULT_SEGMENT,
    GENERATED_ID_FORMAT,
    REVENUE,
    SEGMENT,
)

# Supported delimiters and their names, in order of precedence.
DELIMITERS = {",": "comma", ";": "semicolon", "\t": "tab"}

# Regexes for RFC 4180, where D is a placeholder for the file's delimiter. The quantifiers are
# possessive, so a field of any length is matched without backtracking.
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?+'
_FIELD_PATTERN = rf"(?:{_QUOTED_FIELD_PATTERN})?+[^D\r\n]*+"
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:D{_FIELD_PATTERN})*+"
_FIRST_LINE_PATTERN = r'(?:"[^"]*+"|[^\r\n])++'


def _substitute_delimiter(pattern: str) -> Column:
    return F.replace(F.lit(pattern), F.lit("D"), "delimiter")


def unquote(text: Column) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes if the field is quoted."""
    unquoted = F.replace(
        F.regexp_replace(text, rf"\A{_QUOTED_FIELD_PATTERN}", "$1"),
        F.lit('""'),
        F.lit('"'),
    )
    return F.when(text.startswith('"'), unquoted).otherwise(text)


def _split_record(line: Column) -> Column:
    fields = F.regexp_extract_all(
        F.concat("delimiter", line), _substitute_delimiter(f"D({_FIELD_PATTERN})")
    )
    simple_split = F.split(line, F.col("delimiter"))
    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        simple_split
    )


def with_csv_records(decoded_df: DataFrame) -> DataFrame:
    """Add ``delimiter``, ``header`` and ``records`` to decoded files, skipping empty lines.

    ``header`` is an array of column names and ``records`` is an array of field arrays. Both are
    empty if the file has no text or its extension isn't ``csv``.
    """
    delimiter_matches = (
        F.when(F.contains("first_line", F.lit(sep)), sep) for sep in DELIMITERS
    )
    csv_text = F.when(file_extension() == "csv", F.col("text")).otherwise("")
    lines = F.regexp_extract_all(csv_text, _substitute_delimiter(_RECORD_PATTERN), 0)
    return (
        decoded_df.withColumn(
            "first_line", F.regexp_extract(csv_text, _FIRST_LINE_PATTERN, 0)
        )
        .withColumn("delimiter", F.coalesce(*delimiter_matches, F.lit(",")))
        .withColumn("lines", F.transform(lines, _split_record))
        .selectExpr(
            "* EXCEPT (first_line, lines)",
            "coalesce(get(lines, 0), array()) AS header",
            "slice(lines, 2, size(lines)) AS records",
        )
    )


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Decode and parse the ``.csv`` files in a landing table."""
    return with_csv_records(with_decoded_text(files.filter(file_extension() == "csv")))


def position_of(name: str) -> Column:
    """Return the first 1-based position of ``name`` in ``header``, or null if it is absent."""
    return F.nullif(F.array_position("header", name), F.lit(0)).cast("int")


def field(record: ColumnOrName, position: ColumnOrName) -> Column:
    """Return the record's field at a 1-based position, or null if it is empty or absent."""
    return F.nullif(F.try_element_at(record, position), F.lit(""))


def is_numeric(position: ColumnOrName) -> Column:
    """Check whether every non-empty value at ``position`` in ``records`` is a finite number."""

    def is_null_or_numeric(record: Column) -> Column:
        value = field(record, position)
        return F.isnull(value) | F.isnotnull(parse_number(value))

    return F.forall("records", is_null_or_numeric)


def rejection() -> Column:
    """Return the rejection reason for a parsed file, or null if the file is valid."""
    return F.expr("""
        CASE WHEN size(header) = 0 THEN 'empty'
             WHEN exists(records, fields -> size(fields) != size(header)) THEN 'uneven_records' END
    """)


def _explode_records(parsed_df: DataFrame) -> DataFrame:
    # Null out the records of rejected files instead of filtering: predicate pushdown would move
    # a filter below the parsing step, so every file would be parsed twice.
    return (
        parsed_df.withColumn("rejection", rejection())
        .selectExpr(
            "*", "posexplode_outer(if(rejection IS NULL, records, NULL)) AS (i, record)"
        )
        .withColumn("record_no", F.expr("bigint(i + 1)"))
    )


def read_csv_uploads(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Read ``columns`` as strings, resolving them by name against each file's header.

    Returns ``file_name, record_no, rejection, encoding, delimiter`` and the requested columns.
    A file that yields no records produces one row with a null ``record_no`` and its ``rejection``.
    """
    position_cols = {name: f"position_{index}" for index, name in enumerate(columns)}
    parsed_df = parse_csv_files(files).withColumns(
        {position_cols[name]: position_of(name) for name in columns}
    )
    return _explode_records(parsed_df).select(
        "file_name",
        "record_no",
        "rejection",
        "encoding",
        map_categories("delimiter", DELIMITERS).alias("delimiter"),
        *(
            field("record", position).alias(name)
            for name, position in position_cols.items()
        ),
    )


def _resolve_column_position(names: Sequence[str], fallback_mask: Column) -> Column:
    leftmost_fallback = F.nullif(F.array_position(fallback_mask, True), F.lit(0)).cast(
        "int"
    )
    return F.coalesce(*map(position_of, names), leftmost_fallback)


def _match_header_fragments(fragments: Sequence[str]) -> Column:
    return F.transform("header", lambda name: name.rlike("(?i)" + "|".join(fragments)))


def standardize_csv_uploads(files: DataFrame) -> DataFrame:
    """Map files with arbitrary headers to ``date, revenue, segment, customer_id``; see ``roles``.

    Missing or unparseable values default to the upload date for ``date`` and 0 for ``revenue``.
    """
    numeric_mask = F.transform("header", lambda _, index: is_numeric(index + 1))
    text_mask = F.transform("header", lambda _, index: ~is_numeric(index + 1))
    parsed_df = parse_csv_files(files).withColumns(
        {
            "date_at": _resolve_column_position(
                DATE.names, _match_header_fragments(DATE.fragments)
            ),
            "revenue_at": _resolve_column_position(REVENUE.names, numeric_mask),
            "segment_at": _resolve_column_position(SEGMENT.names, text_mask),
            "customer_at": _resolve_column_position(
                CUSTOMER.names, _match_header_fragments(CUSTOMER.fragments)
            ),
        }
    )
    record_date = F.coalesce(
        parse_leading_date(field("record", "date_at")), F.to_date("uploaded_at")
    )
    revenue = F.coalesce(parse_number(field("record", "revenue_at")), F.lit(0.0))
    segment = F.nvl2(
        "segment_at", field("record", "segment_at"), F.lit(DEFAULT_SEGMENT)
    )
    generated_id = F.format_string(GENERATED_ID_FORMAT, "record_no")
    customer_id = F.nvl2("customer_at", field("record", "customer_at"), generated_id)
    return (
        _explode_records(parsed_df)
        .filter("record_no IS NOT NULL")
        .select(
            "file_name",
            "record_no",
            record_date.alias("date"),
            revenue.alias("revenue"),
            segment.alias("segment"),
            customer_id.alias("customer_id"),
        )
    )
