"""Tests for CLI commands and their exit codes. File contents are synthetic."""

import json
from datetime import datetime

import pytest

from tallyworks.cli import main
from tallyworks.sources.files import read_csv
from tallyworks.sources.tables import load_table
from tallyworks.streaming.ledger import read_ledger
from tests import awkward_tables
from tests.awkward_tables import UPLOADS
from tests.comparing import assert_rows

pytestmark = pytest.mark.usefixtures("spark")


def status(*args):
    return main([str(arg) for arg in args])


def test_list_prints_jobs(capsys):
    assert status("list") == 0
    assert "sales_refresh" in capsys.readouterr().out


def test_run_applies_options_and_writes_result(spark, awkward_dir, tmp_path):
    args = ("run", "revenue_histogram", "--data", awkward_dir, "--output", tmp_path)
    assert status(*args, "--set", "bins=3") == 0
    assert spark.read.parquet(str(tmp_path / "revenue_histogram")).count() == 3
    assert status(*args, "--set", "colour=red") == 1


def test_run_backfills_report_for_earlier_date(spark, awkward_dir, tmp_path):
    args = ("run", "daily_activity", "--data", awkward_dir, "--output", tmp_path)
    assert status(*args, "--set", "today=2025-01-31") == 0
    max_day_df = spark.read.parquet(str(tmp_path / "daily_activity")).selectExpr(
        "string(max(day))"
    )
    assert_rows(max_day_df, [("2025-01-31",)])


def test_refresh_sales_overwrites_outputs(spark, tmp_path, caplog):
    input_path = tmp_path / "feed.csv"
    output_dir = tmp_path / "out"
    header = "segment,customer_id,order_id,amount"
    for amount in (99, 5):
        input_path.write_text(f"{header}\nSMB,a,1,{amount}\nSMB,NA,2,1\n,b,3,1\n")
        assert (
            status("refresh-sales", "--input", input_path, "--output", output_dir) == 0
        )
    assert_rows(read_csv(spark, str(output_dir / "aggregated")), [("SMB", 5, 1)])
    assert read_csv(spark, str(output_dir / "cleaned")).count() == 2
    assert "read 3 rows and kept 2" in caplog.text


@pytest.mark.parametrize(
    "name, expected", [("good.csv", 0), ("short.CSV", 1), ("empty.csv", 1)]
)
def test_gate_exit_code_reflects_validation_result(tmp_path, name, expected):
    (tmp_path / name).write_bytes(UPLOADS[name])
    assert status("gate", "--input", tmp_path / name) == expected


@pytest.mark.parametrize("name", ["_x.csv", ".x.csv"])
def test_gate_fails_on_invalid_hidden_files(tmp_path, name):
    (tmp_path / "good.csv").write_bytes(UPLOADS["good.csv"])
    (tmp_path / name).write_bytes(UPLOADS["short.CSV"])
    assert (
        status("gate", "--input", tmp_path)
        == status("gate", "--input", tmp_path / name)
        == 1
    )


def test_gate_dataset_exit_code_reflects_validation_result(tmp_path):
    for name, expected in (("good.csv", 0), ("short.CSV", 1)):
        (tmp_path / name).write_bytes(UPLOADS[name])
        assert status("gate-dataset", "--input", tmp_path / name) == expected


def test_load_csv_supports_dialect_options_and_all_or_nothing(spark, tmp_path):
    input_path = tmp_path / "_partner.csv"
    csv_options = (
        "--delimiter",
        "|",
        "--encoding",
        "utf-16le",
        "--type=n=int",
        "--type=s=string",
    )
    args = (
        "load-csv",
        "--input",
        input_path,
        "--output",
        tmp_path / "out",
        *csv_options,
    )
    assert status(*args) == 1
    input_path.write_text("s|n\nZoë|1\nx|1.5\n", encoding="utf-16")
    assert status(*args, "--all-or-nothing") == 1
    assert not (tmp_path / "out/loaded").exists()
    assert status(*args) == 0
    loaded_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}") for name in ("loaded", "rejects")
    )
    assert_rows(loaded_df, [(input_path.name, 1, 1, "Zoë")])
    assert_rows(rejected_df, [(input_path.name, 2, "bad_n", None, "x")])
    assert json.loads((tmp_path / "out/outcomes.json").read_text()) == {
        "bad_n": 1,
        "loaded": 1,
    }


def test_cast_writes_table_only_if_all_values_convert(spark, table, tmp_path):
    table("n string, at string", [("3000000000", "5/1/2025 7:00")]).write.parquet(
        f"{tmp_path}/in"
    )
    args = ("cast", "--input", tmp_path / "in", "--output", tmp_path / "out")
    timestamp_options = (
        "--type",
        "at=timestamp_ntz",
        "--timestamp-format",
        "d/M/yyyy H:mm",
    )
    assert status(*args, *timestamp_options, "--type", "n=int") == 1
    assert not (tmp_path / "out").exists()
    logged_columns = json.loads((tmp_path / "out_conversion.json").read_text())[
        "columns"
    ]
    assert {column["offending_value"] for column in logged_columns} == {
        None,
        "3000000000",
    }
    assert status(*args, *timestamp_options, "--type", "n=bigint") == 0
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out"), [(3 * 10**9, datetime(2025, 1, 5, 7))]
    )


def test_drop_copies_keeps_last_duplicate(spark, awkward_dir, tmp_path):
    assert (
        status(
            "drop-copies", "--data", awkward_dir, "--output", tmp_path, "--keep", "last"
        )
        == 0
    )
    rows = load_table(spark, awkward_dir, "intake_records").orderBy("row_no").collect()
    assert_rows(
        spark.read.parquet(f"{tmp_path}/kept"), {row[1:]: row for row in rows}.values()
    )


def test_uploads_load_from_directory(spark, tmp_path):
    landing_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    landing_dir.mkdir()
    (landing_dir / "latin.csv").write_bytes(UPLOADS["latin.csv"])
    assert (
        status("uploads", "load-csv", "--input", landing_dir, "--output", output_dir)
        == 0
    )
    assert_rows(
        read_csv(spark, str(output_dir / "rows")).select("segment"),
        [("Café",), (None,)],
    )


def test_pick_rates_requires_non_empty_log(spark, tmp_path, caplog):
    log_path = tmp_path / "log.csv"
    args = ("pick-rates", "--input", log_path, "--output", tmp_path / "out")
    header = "order_id,station,pick_duration_seconds,item_count\n"
    assert status(*args) == 1
    for content in ("", header):
        log_path.write_text(content)
        assert status(*args) == 1
    log_path.write_text(header + "1,A,30,2\n1,A,30,2\n2,A,,4\n3,A,90,1\n")
    assert status(*args) == 0
    rates = read_csv(spark, str(tmp_path / "out/pick_rates")).select(
        "order_id", "items_per_minute"
    )
    assert_rows(rates, [(1, 4), (2, 4), (3, 0.67)])
    assert "removed 1 copies" in caplog.text
    assert "filled 1 gaps in pick_duration_seconds with 60.0" in caplog.text


def test_kpi_targets_are_read_from_file(awkward_dir, tmp_path):
    targets_path = tmp_path / "targets.json"
    args = (
        "kpi-targets",
        "--data",
        awkward_dir,
        "--targets",
        targets_path,
        "--output",
        tmp_path,
    )
    assert status(*args) == 1
    targets_path.write_text(json.dumps({"uptime": {"min": 0.99, "max": 1}}))
    assert status(*args) == 0
    (kpi,) = json.loads((tmp_path / "kpi_report.json").read_text())["kpis"]
    assert (kpi["kpi_name"], kpi["actual_value"], kpi["status"]) == (
        "uptime",
        0,
        "ALERT",
    )


def test_dashboard_without_filters_selects_all_rows(
    spark, awkward_dir, tmp_path, capsys
):
    rule = {
        "metric": "records",
        "direction": "above",
        "threshold": 1,
        "severity": "busy",
    }
    (tmp_path / "rules.json").write_text(json.dumps([rule]))
    args = ("dashboard", "--data", awkward_dir, "--output", tmp_path)
    assert status(*args, "--thresholds", tmp_path / "rules.json") == 0
    selection = read_csv(spark, str(tmp_path / "selection"), multiline=True)
    assert selection.count() == load_table(spark, awkward_dir, "payments").count()
    assert "busy" in capsys.readouterr().out


def test_dashboard_filters_apply_to_pages(spark, awkward_dir, tmp_path):
    args = (
        "dashboard",
        "--data",
        awkward_dir,
        "--output",
        tmp_path,
        "--page",
        "segments",
    )
    assert status(*args, "--segment", "SMB", "--segment", "smb") == 0
    segments = spark.read.parquet(str(tmp_path / "dashboard_segments")).select(
        "customer_type"
    )
    assert_rows(segments, [("SMB",), ("smb",)])


def test_stream_processes_available_data_and_exits(spark, tmp_path):
    (tmp_path / "in").mkdir()
    payment = {"transaction_id": "t", "received_at": awkward_tables.NOW}
    awkward_tables.write_rows(tmp_path / "in" / "1.parquet", "payments", [payment])
    assert (
        status(
            "stream", "ledger", "--input", tmp_path / "in", "--output", tmp_path / "out"
        )
        == 0
    )
    assert read_ledger(spark, str(tmp_path / "out")).count() == 1
