"""Text cleaning and formatting. Nulls and empty strings are preserved."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, as_column

# Characters with the Unicode White_Space property. Spark's ``trim`` only removes ASCII spaces.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches everything except ASCII letters, digits and spaces.
SPECIAL_CHARACTERS = "[^a-zA-Z0-9 ]"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace, including line breaks and non-breaking spaces."""
    return F.btrim(as_column(text), F.lit(WHITESPACE))


def normalize_case(text: ColumnOrName) -> Column:
    """Lowercase using Unicode rules, regardless of the executor locale."""
    return F.collate(F.lower(F.collate(as_column(text), "UNICODE")), "UTF8_BINARY")


def remove_special_chars(
    text: ColumnOrName, pattern: str = SPECIAL_CHARACTERS
) -> Column:
    """Remove matches of ``pattern``. By default, accented letters are dropped, not ASCII-folded."""
    return F.regexp_replace(as_column(text), pattern, "")


def map_categories(text: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Map values that exactly match a key, and leave the others unchanged."""
    lookup = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    return F.coalesce(F.try_element_at(lookup, as_column(text)), as_column(text))


def clean_text(
    text: ColumnOrName,
    *,
    trim: bool = True,
    lowercase: bool = True,
    remove_special: bool = False,
    mapping: Mapping[str, str] | None = None,
) -> Column:
    """Apply the enabled steps in order: trim, lowercase, remove special characters, map values."""
    cleaned = as_column(text)
    if trim:
        cleaned = strip(cleaned)
    if lowercase:
        cleaned = normalize_case(cleaned)
    if remove_special:
        cleaned = remove_special_chars(cleaned)
    return map_categories(cleaned, mapping) if mapping else cleaned


def format_dollars(amount: ColumnOrName, places: int = 2) -> Column:
    """Format a dollar amount for display, such as ``-$1,200.50``."""
    return F.regexp_replace(F.format_number(as_column(amount), places), "^-?", r"$0\$")


def format_count(number: ColumnOrName) -> Column:
    """Format an integer with thousands separators, such as ``12,345``."""
    return F.format_number(as_column(number), 0)


def format_share(share: ColumnOrName, places: int = 2) -> Column:
    """Format a fraction as a percentage, such as ``4.25%``."""
    return F.concat(F.format_number(as_column(share) * 100, places), F.lit("%"))
