"""Decoding for Windows-1252, which Spark lacks. It matches Latin-1 except for bytes 0x80-0x9F."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, as_column

ENCODING = "windows-1252"

_C1_DECODING_MAP = {
    chr(byte): bytes([byte]).decode(ENCODING, "ignore") for byte in range(0x80, 0xA0)
}
_C1_REPLACEMENTS = {
    control: character for control, character in _C1_DECODING_MAP.items() if character
}

# Matches Latin-1-decoded text that contains none of the five bytes unassigned in Windows-1252.
VALID_TEXT_PATTERN = (
    f"[^{''.join(sorted(_C1_DECODING_MAP.keys() - _C1_REPLACEMENTS.keys()))}]*+"
)


def from_latin_1(text: ColumnOrName) -> Column:
    """Correct Windows-1252 text that was decoded as Latin-1."""
    return F.translate(
        as_column(text), "".join(_C1_REPLACEMENTS), "".join(_C1_REPLACEMENTS.values())
    )


def name_from_latin_1(name: str) -> str:
    """Correct a Windows-1252 column name that was decoded as Latin-1."""
    return name.translate(str.maketrans(_C1_REPLACEMENTS))
