"""Strict parsing of a landing table's CSV files in a declared dialect, with no inference or repair."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions import windows_1252
from tallyworks.functions.columns import as_column
from tallyworks.functions.parsing import csv_patterns, is_full_match
from tallyworks.operators.conversion import make_converter
from tallyworks.sources.csv_uploads import field, position_of, unquote
from tallyworks.sources.landing import file_extension

# Valid byte sequences for each encoding other than UTF-8, matched as one character per byte.
_ENCODING_PATTERNS = {
    "us-ascii": r"[\x00-\x7f]*+",
    "iso-8859-1": r"(?s).*+",
    windows_1252.ENCODING: windows_1252.VALID_TEXT_PATTERN,
    "utf-16le": r"(?s)(?:.[^\xd8-\xdf]|.[\xd8-\xdb].[\xdc-\xdf])*+",
    "utf-16be": r"(?s)(?:[^\xd8-\xdf].|[\xd8-\xdb].[\xdc-\xdf].)*+",
}
ENCODINGS = ("utf-8", *_ENCODING_PATTERNS)


def decode_content(encoding: str) -> Column:
    """Decode ``content`` and strip any byte-order mark; null if it is malformed or contains NUL."""
    if encoding == "utf-8":
        text = F.try_validate_utf8(F.col("content").cast("string"))
    elif encoding in _ENCODING_PATTERNS:
        latin1_text = F.decode("content", "iso-8859-1")
        is_windows_1252 = encoding == windows_1252.ENCODING
        text = (
            windows_1252.from_latin_1(latin1_text)
            if is_windows_1252
            else F.decode("content", encoding)
        )
        text = F.when(is_full_match(latin1_text, _ENCODING_PATTERNS[encoding]), text)
    else:
        raise ValueError(f"the encoding must be one of {ENCODINGS}, not {encoding!r}")
    return F.when(~text.contains("\0"), F.regexp_replace(text, r"\A\x{FEFF}", ""))


def parse_csv_strict(
    decoded_df: DataFrame, required_cols: Collection[str], delimiter: str = ","
) -> DataFrame:
    """Parse each file's ``text`` into ``header`` and ``records``, with its first error in ``fault``.

    ``fault`` is ``undecodable``, ``empty``, ``bad_quoting``, ``bad_header`` or null. Lines end in
    LF or CRLF, and empty lines are skipped.
    """
    sep_pattern, field_pattern = csv_patterns(delimiter)

    def split_fields(line: Column) -> Column:
        fields = F.regexp_extract_all(
            F.concat(F.lit(delimiter), line), F.lit(f"{sep_pattern}({field_pattern})")
        )
        return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
            F.split(line, sep_pattern)
        )

    lines = F.regexp_extract_all(
        "text",
        F.lit(rf"(?!\r?\n|\z){field_pattern}(?:{sep_pattern}{field_pattern})*+"),
        0,
    )
    matched_cols = F.sort_array(
        F.filter("header", lambda name: name.isin(*required_cols))
    )
    parse_error = (
        F.when(F.isnull("text"), "undecodable")
        .when(F.size("lines") == 0, "empty")
        .when(
            ~is_full_match(
                "text", rf"{field_pattern}(?:(?:{sep_pattern}|\r?\n){field_pattern})*+"
            ),
            "bad_quoting",
        )
        .when(matched_cols != F.array(*map(F.lit, sorted(required_cols))), "bad_header")
    )
    return (
        decoded_df.withColumn("lines", F.transform(lines, split_fields))
        .selectExpr(
            "*", "get(lines, 0) AS header", "slice(lines, 2, size(lines)) AS records"
        )
        .withColumn("fault", parse_error)
        .drop("lines")
    )


def classify_records(
    files_df: DataFrame,
    column_types: Mapping[str, str],
    delimiter: str = ",",
    encoding: str = "utf-8",
) -> DataFrame:
    """Parse the ``.csv`` files into ``file_name, record_no, outcome`` and the typed columns.

    A file that fails to parse yields one row, with its error as the outcome and record number 0.
    Otherwise each record's outcome is ``loaded``, ``bad_field_count``, or ``bad_<column>`` for the
    first column that fails type conversion. Empty fields become null. Requires no shuffle.
    """
    decoded_df = files_df.filter(file_extension() == "csv").withColumn(
        "text", decode_content(encoding)
    )
    records_df = (
        parse_csv_strict(decoded_df, column_types, delimiter)
        .withColumns(
            {
                "width": F.size("header"),
                "places": F.array(*map(position_of, column_types)),
            }
        )
        .selectExpr(
            "*", "posexplode(if(fault IS NULL, records, array(NULL))) AS (i, record)"
        )
    )
    field_count_matches = F.size("record") == F.col("width")
    raw_values = [
        F.when(field_count_matches, field("record", F.get("places", i)))
        for i in range(len(column_types))
    ]
    typed_df = records_df.select(
        "file_name",
        F.expr("if(fault IS NULL, i + 1L, 0L) AS record_no"),
        F.coalesce("fault", F.when(~field_count_matches, "bad_field_count")).alias(
            "outcome"
        ),
        F.array(*map(F.isnotnull, raw_values)).alias("_filled"),
        *(
            make_converter("string", column_types[name])(value).alias(name)
            for name, value in zip(column_types, raw_values)
        ),
    )
    conversion_errors = (
        F.when(F.get("_filled", i) & F.isnull(as_column(name)), f"bad_{name}")
        for i, name in enumerate(column_types)
    )
    outcome = F.coalesce("outcome", *conversion_errors, F.lit("loaded"))
    return typed_df.withColumn("outcome", outcome).drop("_filled")
