"""Compare the upload jobs with reference results from Python's csv and json modules.

The names and malformed text in this module are synthetic test data.
"""

import csv
import io
import json
import math
import random
import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from tallyworks.plans.ingestion import uploads
from tallyworks.sources.csv_uploads import read_csv_uploads
from tallyworks.sources.landing import detect_encoding, read_landing_folder
from tallyworks.sources.schemas import SALES_COLUMNS
from tallyworks.sources.tables import table_path
from tests.awkward_tables import PARTNER_FILES
from tests.comparing import assert_rows

csv.field_size_limit(10**7)

DELIMITER_NAMES = {",": "comma", ";": "semicolon", "\t": "tab"}


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def files(data_dir, suffix=""):
    for row in pq.read_table(table_path(data_dir, "upload_files")).to_pylist():
        if row["file_name"].lower().endswith(suffix):
            yield row["file_name"], row["uploaded_at"], row["content"]


def decode(content):
    try:
        return content.decode("utf-8-sig"), "utf-8"
    except UnicodeDecodeError:
        return content.decode("latin-1"), "latin-1"


def split(content):
    text, _ = decode(content)
    first_line = re.match(r"[\r\n]*([^\r\n]*)", text)[1]
    delimiter = next((sep for sep in DELIMITER_NAMES if sep in first_line), ",")
    lines = list(
        filter(None, csv.reader(io.StringIO(text, newline=""), delimiter=delimiter))
    )
    return delimiter, lines[0] if lines else [], lines[1:]


def number(text):
    if re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text or ""
    ):
        return float(text) if math.isfinite(float(text)) else None
    return None


def column(records, index):
    return [
        record[index] for record in records if index < len(record) and record[index]
    ]


def parse_json_objects(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return (
        value
        if isinstance(value, list) and all(isinstance(v, dict) for v in value)
        else None
    )


def test_sales_file_validation(spark, data_dir):
    expected = []
    for name, _, content in files(data_dir, ".csv"):
        _, header, records = split(content)
        amounts = (
            column(records, header.index("amount")) if "amount" in header else None
        )
        checks = (
            set(SALES_COLUMNS) <= set(header),
            (
                None
                if amounts is None
                else all(number(text) is not None for text in amounts)
            ),
            len(records) >= 100,
            bool(records)
            and all(column(records, index) for index in range(len(header))),
        )
        expected.append((name, len(records), *checks, all(checks)))
    assert_rows(uploads.sales_file_gate(spark, data_dir), expected)


def test_intake_file_audit(spark, data_dir):
    def audit_file(name, content):
        text, encoding = decode(content)
        if not content:
            return ["empty"]
        if not name.lower().endswith((".csv", ".json", ".xlsx")):
            return ["bad_format"]
        if name.lower().endswith(".csv"):
            _, column_names, records = split(content)
            if any(len(record) > len(column_names) for record in records):
                return ["unreadable"]
        elif (
            name.lower().endswith(".json")
            and (records := parse_json_objects(text)) is not None
        ):
            column_names = [key for record in records for key in record]
        else:
            return ["unreadable"]
        actual = set(column_names)
        required = set(uploads.EXPECTED_COLUMNS)
        differences = (
            ",".join(sorted(names)) for names in (required - actual, actual - required)
        )
        status = "ok" if actual == required else "schema_mismatch"
        return [status, encoding, len(records), len(actual), *differences]

    expected = [
        (name, len(content), *(audit_file(name, content) + [None] * 5)[:6])
        for name, _, content in files(data_dir)
    ]
    assert_rows(uploads.intake_file_audit(spark, data_dir), expected)


def test_csv_ingestion(spark, data_dir):
    expected = []
    for name, _, content in files(data_dir, ".csv"):
        delimiter, header, records = split(content)
        if any(len(record) != len(header) for record in records):
            continue
        dialect = decode(content)[1], DELIMITER_NAMES[delimiter]
        for record_no, record in enumerate(records, start=1):
            values = {
                col_name: (
                    record[header.index(col_name)] or None
                    if col_name in header
                    else None
                )
                for col_name in (*SALES_COLUMNS, "notes")
            }
            values["amount"] = number(values["amount"])
            expected.append((name, record_no, *dialect, *values.values()))
    assert_rows(uploads.ingest_csv_uploads(spark, data_dir), expected)


def test_well_formed_csv_round_trips(table):
    rng = random.Random(6)
    alphabet = 'ab D,;\t""\'\\\r\n\x00\x85\u2028é$😀'
    uploaded, expected = [], []
    for name in (f"{file_no}.csv" for file_no in range(300)):
        records = [
            ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(3)]
            for _ in range(rng.randrange(1, 6))
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(buffer, delimiter=rng.choice(",;\t"), quoting=quoting)
        writer.writerows([["a", "b", "c"], *records])
        uploaded.append((name, buffer.getvalue().encode()))
        expected += [
            (name, record_no, *(value or None for value in record))
            for record_no, record in enumerate(records, start=1)
        ]
    parsed_df = read_csv_uploads(
        table("file_name string, content binary", uploaded), ["a", "b", "c"]
    )
    assert_rows(parsed_df.select("file_name", "record_no", "a", "b", "c"), expected)


def test_json_ingestion(spark, data_dir):
    def get_typed_field(obj, key, *types):
        value = obj.get(key) if isinstance(obj, dict) else None
        too_large = types == (int,) and type(value) is int and abs(value) >= 2**63
        return value if type(value) in types and not too_large else None

    expected = []
    for name, _, content in files(data_dir, ".json"):
        text, encoding = decode(content)
        for record_no, record in enumerate(
            encoding == "utf-8" and parse_json_objects(text) or [], start=1
        ):
            nested = record.get("customer")
            top_level_id = get_typed_field(record, "customer_id", int)
            customer_id = (
                get_typed_field(nested, "id", int)
                if top_level_id is None
                else top_level_id
            )
            customer = customer_id, get_typed_field(nested, "name", str)
            other_fields = get_typed_field(
                record, "amount", int, float
            ), get_typed_field(record, "status", str)
            expected.append(
                (
                    name,
                    record_no,
                    get_typed_field(record, "id", int),
                    *customer,
                    *other_fields,
                )
            )
    assert_rows(uploads.ingest_json_uploads(spark, data_dir), expected)


def test_standardization(spark, data_dir):
    def find_column_index(header, preferred_names, fallback_mask):
        candidates = [header.index(name) for name in preferred_names if name in header]
        candidates += [
            index for index, is_match in enumerate(fallback_mask) if is_match
        ]
        return candidates[0] if candidates else None

    def parse_date(text, fallback):
        try:
            return date.fromisoformat(re.match(r"\d{4}-\d\d-\d\d|", text)[0])
        except ValueError:
            return fallback

    expected = []
    for name, uploaded_at, content in files(data_dir, ".csv"):
        _, header, records = split(content)
        if any(len(record) != len(header) for record in records):
            continue
        numeric_mask = [
            None not in map(number, column(records, i)) for i in range(len(header))
        ]
        date_matches = [re.search("date|time", col_name, re.I) for col_name in header]
        customer_matches = [
            re.search("id|user|customer", col_name, re.I) for col_name in header
        ]
        date_idx = find_column_index(header, ["transaction_date", "date"], date_matches)
        revenue_idx = find_column_index(header, ["amount", "revenue"], numeric_mask)
        segment_idx = find_column_index(
            header, ["customer_type", "segment"], [not flag for flag in numeric_mask]
        )
        customer_idx = find_column_index(header, ["customer_id"], customer_matches)
        expected += [
            (
                name,
                record_no,
                parse_date(
                    "" if date_idx is None else record[date_idx], uploaded_at.date()
                ),
                0 if revenue_idx is None else number(record[revenue_idx]) or 0,
                "General" if segment_idx is None else record[segment_idx] or None,
                (
                    f"CUST_{record_no:04d}"
                    if customer_idx is None
                    else record[customer_idx] or None
                ),
            )
            for record_no, record in enumerate(records, start=1)
        ]
    assert_rows(uploads.standardize_uploads(spark, data_dir), expected)


def test_detected_encoding_decodes_each_file(spark, data_dir):
    rows = uploads.detect_file_encoding(spark, data_dir).collect()
    detections = {row.file_name: row for row in rows}
    for name, _, content in files(data_dir):
        detection = detections.pop(name)
        assert (detection.confidence == 0) == (detection.encoding is None)
        assert 0 <= detection.confidence <= 1
        if content and name != "sheet.xlsx":
            assert content.decode(detection.encoding) == decode(content)[0]
    assert not detections


def test_detects_each_encoding(table):
    texts = {
        "ascii": "name,city\nAnn,Oslo\n",
        "utf-8": "x" * 50_000 + "Zoë",
        "latin-1": "x" * 50_000 + "Zoë from Besançon",
        "windows-1252": "5 € for “Zoë”",
        **dict.fromkeys(
            ["utf-8-sig", "utf-16", "utf-32", "utf-16-le", "utf-16-be"], "Zoë,Oslo"
        ),
    }
    rows = [(encoding, text.encode(encoding)) for encoding, text in texts.items()]
    detected_df = detect_encoding(table("file_name string, content binary", rows))
    assert_rows(
        detected_df.select("file_name", "encoding"), [(name, name) for name in texts]
    )


def test_encoding_confidence_reflects_non_ascii_content(table):
    contents = {
        "one accent": "é".encode(),
        "many accents": "é è à ù".encode(),
        "western": "Zoë from Besançon".encode("latin-1"),
        "cyrillic": "Жители города".encode("cp1251"),
    }
    detected_df = detect_encoding(
        table("file_name string, content binary", list(contents.items()))
    )
    confidence = dict(detected_df.select("file_name", "confidence").collect())
    assert confidence["one accent"] < confidence["many accents"] < 1
    assert confidence["cyrillic"] < 0.5 < confidence["western"]


def test_landing_folder_includes_empty_and_hidden_files(spark, tmp_path):
    contents = {
        **PARTNER_FILES,
        "empty + odd 100%.csv": b"",
        "_a=b.csv": b"x",
        "_SUCCESS": b"",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    landing_df = read_landing_folder(spark, str(tmp_path))
    assert_rows(landing_df.select("file_name", "content"), contents.items())
