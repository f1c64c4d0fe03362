"""Test that both CSV readers decode Windows-1252 as Python does and reject undefined bytes."""

import pytest

from tallyworks.errors import CheckFailed
from tallyworks.operators.strict_csv import classify_records
from tallyworks.sources.files import read_csv
from tests.comparing import assert_rows

NON_ASCII_CHARACTERS = bytes(range(0x80, 0x100)).decode("cp1252", "ignore")
VALID_CSV = f"name,price €\r\n{NON_ASCII_CHARACTERS},5.5\r\n".encode("cp1252")
# Synthetic corruption: 0x81 is undefined in Windows-1252.
CORRUPT_CSV = VALID_CSV + b"a\x81b,1\r\n"


@pytest.mark.parametrize("schema", [None, "`price €` double"])
@pytest.mark.parametrize("multiline", [False, True])
def test_read_csv_decodes_windows_1252_strictly(spark, tmp_path, schema, multiline):
    (tmp_path / "sound.csv").write_bytes(VALID_CSV)
    (tmp_path / "damaged.csv").write_bytes(CORRUPT_CSV)
    read_options = {"encoding": "cp1252", "multiline": multiline}
    parsed_df = read_csv(spark, str(tmp_path / "sound.csv"), schema, **read_options)
    assert parsed_df.dtypes == [("name", "string"), ("price €", "double")]
    assert_rows(parsed_df, [(NON_ASCII_CHARACTERS, 5.5)])
    with pytest.raises(CheckFailed, match="aren't windows-1252"):
        read_csv(spark, str(tmp_path / "damaged.csv"), schema, **read_options)


def test_classify_records_decodes_windows_1252_strictly(table):
    files_df = table(
        "file_name string, content binary",
        [("a.csv", VALID_CSV), ("b.csv", CORRUPT_CSV)],
    )
    classified_df = classify_records(
        files_df, {"name": "string", "price €": "double"}, ",", "windows-1252"
    )
    loaded_row = ("a.csv", 1, "loaded", NON_ASCII_CHARACTERS, 5.5)
    assert_rows(classified_df, [loaded_row, ("b.csv", 0, "undecodable", None, None)])
