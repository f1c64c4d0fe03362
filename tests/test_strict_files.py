"""Compare strict loads of landed files with a pure-Python reference. Sales files are synthetic."""

import math
import random
import re
from collections import defaultdict
from contextlib import suppress
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from tallyworks.plans.ingestion.strict_loads import strict_csv_load
from tallyworks.sources import storage
from tallyworks.sources.schemas import SALES_COLUMNS
from tallyworks.sources.tables import table_path
from tallyworks.streaming.weekly_sales import landing_to_weekly_report
from tests.awkward_tables import NOW, to_landing_rows, write_rows
from tests.comparing import assert_rows
from tests.test_uploads import decode, number

FIELD_PATTERN = re.compile(r'(?:"((?:[^"]|"")*+)"|([^",\n]*?))(,|\r?\n|\Z)')


def load_csv_files(data_dir, table_name):
    rows = pq.read_table(table_path(data_dir, table_name)).to_pylist()
    return {
        r["file_name"]: r["content"]
        for r in rows
        if r["file_name"].lower().endswith(".csv")
    }


def parse_csv_lines(text):
    """Parse non-empty CSV lines into lists of fields, or return None if quoting is malformed."""
    lines, fields, position = [], [], 0
    while position < len(text) or fields:
        if not (match := FIELD_PATTERN.match(text, position)):
            return None
        quoted, unquoted, terminator = match.groups()
        fields.append(unquoted if quoted is None else quoted.replace('""', '"'))
        if terminator != ",":
            lines += [fields] if len(fields) > 1 or unquoted != "" else []
            fields = []
        position = match.end()
    return lines


def has_required_columns(header):
    return all(header.count(name) == 1 for name in SALES_COLUMNS)


def outcomes(content):
    text, encoding = decode(content)
    lines = parse_csv_lines(text)
    null_fields = (None,) * 5
    if encoding != "utf-8" or "\0" in text:
        yield 0, "undecodable", *null_fields
    elif not lines or not has_required_columns(lines[0]):
        yield 0, (
            "bad_header" if lines else "bad_quoting" if lines is None else "empty"
        ), *null_fields
    else:
        for record_no, fields in enumerate(lines[1:], start=1):
            if len(fields) != len(lines[0]):
                yield record_no, "bad_field_count", *null_fields
                continue
            record = {name: value or None for name, value in zip(lines[0], fields)}
            amount = number(record["amount"])
            outcome = "bad_amount" if record["amount"] and amount is None else "loaded"
            yield record_no, outcome, *map(
                (record | {"amount": amount}).get, SALES_COLUMNS
            )


def parse_valid_records(content):
    header, *lines = parse_csv_lines(decode(content)[0]) or [[]]
    records = [dict(zip(header, fields)) for fields in lines]
    has_valid_shape = len(lines) >= 100 and {len(fields) for fields in lines} == {
        len(header)
    }
    if has_valid_shape and has_required_columns(header) and all(map(any, zip(*lines))):
        if all(number(record["amount"] or "0") is not None for record in records):
            return records
    return []


def get_week_end(text):
    with suppress(ValueError):
        if match := re.fullmatch(r"([0-9]{4})-([0-9][0-9]?)-([0-9][0-9]?)", text):
            day = date(*map(int, match.groups()))
            return day + timedelta(6 - day.weekday())
    return None


def weekly_report(files):
    sales_by_week = defaultdict(list)
    for name, content in files.items():
        for record in parse_valid_records(content):
            if (
                record["customer_id"]
                and (amount := number(record["amount"] or "0")) > 0
            ):
                sale = name, record["customer_id"], amount, record["segment"]
                sales_by_week[get_week_end(record["date"])].append(sale)
    for week_end, sales in sales_by_week.items():
        file_names, customers, amounts, segments = zip(*sales)
        ranking = [
            (
                -round(math.fsum(sale[2] for sale in sales if sale[3] == segment), 2),
                segment,
            )
            for segment in set(segments) - {""}
        ]
        counts = (len(set(file_names)), len(sales), len(set(customers)))
        revenue = math.fsum(amounts)
        yield week_end, *counts, revenue, revenue / len(sales), min(
            ranking, default=(0, "N/A")
        )[1]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_strict_load_classifies_every_file_and_record(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    files = load_csv_files(data_dir, "partner_files")
    expected = [
        (name, *row) for name, content in files.items() for row in outcomes(content)
    ]
    assert_rows(strict_csv_load(spark, data_dir), expected)


@pytest.mark.parametrize("tables", ["sample_dir", "empty_dir"])
def test_weekly_report_aggregates_valid_files(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = weekly_report(load_csv_files(data_dir, "upload_files"))
    assert_rows(landing_to_weekly_report(spark, data_dir), expected)


def test_rerun_after_crash_loads_each_file_exactly_once(spark, tmp_path, monkeypatch):
    def make_sales_csv(seed, last_line=""):
        rng = random.Random(seed)
        dates = ["2025-1-5", "2025-01-06", "2025-02-30", f"202{seed}-06-01", ""]
        choices = [
            ["a", "b", f"c{seed}", ""],
            ["o", ""],
            ["5", " 1e2", "-1", ""],
            dates,
            "AB ",
        ]
        lines = (",".join(map(rng.choice, choices)).strip() for _ in range(100))
        return "\n".join([",".join(SALES_COLUMNS), *lines, last_line]).encode("latin-1")

    def simulate_crash(*_):
        raise OSError("simulated crash")

    first_batch = {
        "1.csv": make_sales_csv(1, "é,o,1,1999-01-01,"),
        "2.csv": make_sales_csv(2, "a,o,$1,,"),
    }
    second_batch = {
        "3.csv": make_sales_csv(3),
        "4.csv": make_sales_csv(4, 'a,"o'),
        "5.csv": make_sales_csv(5, "a"),
    }
    output_dir = str(tmp_path / "out")
    landing_path = table_path(str(tmp_path), "upload_files")
    write_rows(landing_path, "upload_files", to_landing_rows(first_batch, NOW))
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="simulated crash"
    ):
        patch.setattr(storage, "move_folders", simulate_crash)
        landing_to_weekly_report(spark, str(tmp_path), output_dir)
    write_rows(
        landing_path,
        "upload_files",
        to_landing_rows(first_batch, NOW) + to_landing_rows(second_batch),
    )
    report_df = landing_to_weekly_report(spark, str(tmp_path), output_dir)

    expected = list(weekly_report(first_batch | second_batch))
    assert_rows(report_df, expected)
    assert spark.read.parquet(f"{output_dir}/records").count() == sum(
        week[2] for week in expected
    )
    assert_rows(
        spark.read.parquet(f"{output_dir}/consumed_files").select(
            "file_name", "refusal"
        ),
        zip(
            first_batch | second_batch,
            [None, "bad_amount", None, "bad_quoting", "uneven_records"],
        ),
    )
    warnings_df = spark.read.json(
        f"{output_dir}/warnings", "week_end date, avg_order double"
    )
    assert_rows(warnings_df, [(week[0], week[5]) for week in expected if week[5] < 30])
    assert_rows(
        spark.read.parquet(f"{output_dir}/segments").select("segment"), [("A",), ("B",)]
    )
