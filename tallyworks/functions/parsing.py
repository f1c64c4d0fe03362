"""Parsers for numbers, booleans and dates. Unparseable strings become null.

Spark's casts are lenient: they accept ``NaN``, ``12d`` and ``2024-01-15 anything``. Values are
therefore validated with a regex before casting.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, as_column
from tallyworks.functions.text import strip

# Null markers used in exports, and boolean strings used in forms.
NULL_STRINGS = ("", "NA", "N/A", "NULL", "null", "NaN")
TRUE_STRINGS = ("yes", "y", "true", "1")
FALSE_STRINGS = ("no", "n", "false", "0")

_NUMBER_PATTERN = r" *+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)? *+"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d?-\d\d?"
_DAY_FIRST_PATTERN = rf"(\d\d?)/(\d\d?)/({_YEAR_PATTERN})"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"

# Regexes for the timestamp formats used by sales systems.
TIMESTAMP_PATTERNS = {
    "date": _DATE_PATTERN,
    "datetime": f"{_DATE_PATTERN} {_TIME_PATTERN}",
    "day_first": f"{_DAY_FIRST_PATTERN} {_TIME_PATTERN}",
    "iso_utc": f"{_DATE_PATTERN}T{_TIME_PATTERN}Z",
}


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return F.rlike(as_column(text), F.lit(rf"\A(?:{pattern})\z"))


def csv_patterns(delimiter: str) -> tuple[str, str]:
    """Return regexes for a single-character delimiter and an RFC 4180-compliant field."""
    sep_pattern = rf"\x{{{ord(delimiter):x}}}"
    return sep_pattern, rf'(?>"(?:[^"]++|"")*+"|(?:[^"{sep_pattern}\r\n]++|\r(?!\n))*+)'


def null_if_missing(
    text: ColumnOrName, null_strings: Sequence[str] = NULL_STRINGS
) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~as_column(text).isin(*null_strings), as_column(text))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number, allowing a sign, an exponent and surrounding spaces."""
    number = F.when(
        is_full_match(text, _NUMBER_PATTERN), as_column(text).try_cast("double")
    )
    # The modulo turns an overflow such as 1e999 into NaN without parsing the text twice.
    return F.nanvl(number % float("inf"), F.lit(None))


def parse_currency(text: ColumnOrName) -> Column:
    """Parse a dollar amount such as ``-$1,200.50``."""
    return parse_number(strip(F.translate(as_column(text), "$,", "")))


def parse_boolean(text: ColumnOrName) -> Column:
    """Parse a boolean by exact match against ``TRUE_STRINGS`` and ``FALSE_STRINGS``."""
    text = as_column(text)
    return F.when(text.isin(*TRUE_STRINGS), True).when(text.isin(*FALSE_STRINGS), False)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date with no extra text; month and day may be unpadded."""
    return F.when(is_full_match(text, _DATE_PATTERN), as_column(text).try_cast("date"))


def parse_leading_date(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date at the start of the string."""
    date_prefix = F.regexp_substr(
        as_column(text), F.lit(rf"\A{_YEAR_PATTERN}-\d\d-\d\d")
    )
    return date_prefix.try_cast("date")


def parse_timestamp(text: ColumnOrName, patterns: Sequence[str]) -> Column:
    """Parse a timezone-naive timestamp using the first matching Spark datetime pattern."""
    # Parse as UTC, because the value may fall in a DST gap in the session time zone.
    utc_text = F.concat(as_column(text), F.lit(" Z"))
    instant = F.coalesce(
        *(F.try_to_timestamp(utc_text, F.lit(f"{p} X")) for p in patterns)
    )
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def parse_exact_timestamp(text: ColumnOrName, pattern: str) -> Column:
    """Like ``parse_timestamp`` with one pattern, but reject year 0 and extra leading zeros."""

    def token_to_regex(token: re.Match) -> str:
        if token[0] == "yyyy":
            return _YEAR_PATTERN
        return (
            r"\d\d?"
            if re.fullmatch("[MdHms]{1,2}", token[0])
            else ".+?" if token[1] else r"\D+"
        )

    regex = re.sub(r"([A-Za-z])\1*|(?:'[^']*'|[^A-Za-z'])+", token_to_regex, pattern)
    return F.when(is_full_match(text, regex), parse_timestamp(text, [pattern]))


def detect_timestamp_format(text: ColumnOrName) -> Column:
    """Return the matching ``TIMESTAMP_PATTERNS`` key, even if the timestamp itself is invalid."""
    formats = TIMESTAMP_PATTERNS.items()
    return F.coalesce(
        *(F.when(is_full_match(text, f" *{regex} *"), name) for name, regex in formats)
    )


def parse_any_timestamp(text: ColumnOrName) -> Column:
    """Parse a naive timestamp in any ``TIMESTAMP_PATTERNS`` format, ignoring surrounding spaces."""
    year_first = F.regexp_replace(
        F.trim(as_column(text)), rf"\A{_DAY_FIRST_PATTERN}", "$3-$2-$1"
    )
    return F.when(
        F.isnotnull(detect_timestamp_format(text)), year_first.try_cast("timestamp_ntz")
    )
