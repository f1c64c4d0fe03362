"""Test that data quality checks and strict readers detect invalid data. All faults are synthetic."""

import pandas as pd
import pytest

from tallyworks.errors import CheckFailed
from tallyworks.operators import orders
from tallyworks.operators.alerts import Threshold
from tallyworks.plans.ingestion.pick_rates import process_pick_log
from tallyworks.plans.ingestion.sales_feed import dataset_gate, refresh_sales
from tallyworks.plans.kpis.dashboard import dashboard_overview
from tallyworks.plans.orders.listings import order_line_detail
from tallyworks.plans.warehouse.customer_table import schema_contract
from tallyworks.sources.tables import table_path
from tests.comparing import assert_rows

SALES_CASE = (
    refresh_sales,
    b"customer_id,order_id,amount,date,segment\n",
    b"c,o,1,2025-01-01,SMB\n",
)
PICK_LOG_CASE = (
    process_pick_log,
    b"order_id,station,pick_duration_seconds,item_count\n",
    b"1,A,90,2\n",
)


@pytest.mark.parametrize(
    "job, header, good, bad, error",
    [
        (*SALES_CASE, b'c,o,1,2025-01-01,"SMB\n', "unclosed"),
        (*SALES_CASE, b"c,o,1,2025-01-01,SMB,surplus\n", "MALFORMED_RECORD"),
        (*SALES_CASE, b"c,o,1\n", "MALFORMED_RECORD"),
        (*SALES_CASE, b"c,o,1,2025-01-01,Zo\xeb\n", "utf-8"),
        (*PICK_LOG_CASE, b'2,"A,600,1\n', "unclosed"),
        (*PICK_LOG_CASE, b"2,A,600,1,surplus\n", "MALFORMED_RECORD"),
        (*PICK_LOG_CASE, b"2,A,600.0,1\n", "MALFORMED_RECORD"),
        (*PICK_LOG_CASE, b"2,Zo\xeb,600,1\n", "utf-8"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_single_malformed_record_fails_job(
    spark, tmp_path, job, header, good, bad, error
):
    (tmp_path / "in.csv").write_bytes(header + good * 10 + bad + good * 1000)
    with pytest.raises(Exception, match=error):
        job(spark, str(tmp_path / "in.csv"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_schema_contract_validates_stored_schema(spark, tmp_path):
    intake_records = pd.DataFrame({"customer_id": ["7"], "signup_date": ["2025-01-01"]})
    intake_records.to_parquet(table_path(str(tmp_path), "intake_records"))
    assert_rows(
        schema_contract(spark, str(tmp_path)).select("column_name", "status"),
        [("customer_id", "wrong_type"), ("email", "missing"), ("signup_date", "ok")],
    )


def test_dataset_gate_detects_missing_columns_and_null_markers(spark, tmp_path):
    feed = {
        "customer_id": "c",
        "order_id": "o",
        "amount": ["1", "", "NA"] * 40,
        "date": "",
    }
    pd.DataFrame(feed).to_parquet(table_path(str(tmp_path), "order_feed"))
    assert_rows(
        dataset_gate(spark, str(tmp_path)),
        [
            ("required_columns", False, "missing: segment"),
            ("numeric_amounts", True, "not numbers: 0"),
            ("enough_rows", True, "rows: 120"),
            ("no_empty_columns", False, "empty: date"),
        ],
    )


def test_order_line_detail_raises_when_orders_are_dropped(
    spark, sample_dir, monkeypatch
):
    original_fn = orders.order_line_detail
    monkeypatch.setattr(
        orders,
        "order_line_detail",
        lambda *tables: original_fn(*tables).where("order_id % 2 = 0"),
    )
    with pytest.raises(CheckFailed, match="changed the total"):
        order_line_detail(spark, sample_dir)


def test_metric_with_multiple_breaches_reports_highest_severity(spark, sample_dir):
    limits = {"warning": 2, "critical": 1, "unreached": 1e12}
    thresholds = [
        Threshold("records", "above", limit, severity)
        for severity, limit in limits.items()
    ]
    overview = dashboard_overview(spark, sample_dir, thresholds=thresholds)
    assert_rows(overview.where("metric = 'records'").select("alert"), [("critical",)])
