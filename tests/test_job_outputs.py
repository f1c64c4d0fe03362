"""Tests for job side outputs: files, reports, tables and views."""

import json
import logging
from datetime import date

import pandas as pd
import pytest

from tallyworks.errors import CheckFailed
from tallyworks.plans.catalog import discover_jobs, get_reference_sql
from tallyworks.plans.ingestion.pick_rates import process_pick_log
from tallyworks.plans.ingestion.sales_feed import refresh_sales
from tallyworks.plans.warehouse.metric_layer import union_stored_and_live_revenue
from tallyworks.sources.files import read_csv, collect_report_rows, write_csv
from tallyworks.sources.tables import load_table, table_path
from tests import awkward_tables
from tests.comparing import assert_matches_sql, assert_rows

JOBS = discover_jobs()


class JobRunner:
    """Runs a job on the edge-case tables and reads its outputs."""

    def __init__(self, spark, data_dir, folder):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder

    def run(self, job, **options):
        return JOBS[job](self.spark, self.data_dir, str(self.folder), **options)

    def source(self, name):
        return load_table(self.spark, self.data_dir, name)

    def parquet(self, name):
        return self.spark.read.parquet(str(self.folder / name))

    def csv(self, name, schema=None):
        return read_csv(self.spark, str(self.folder / name), schema, multiline=True)

    def lines(self, name):
        return self.spark.read.json(str(self.folder / name))

    def report(self, name):
        return json.loads((self.folder / f"{name}.json").read_text())


@pytest.fixture
def out(spark, awkward_dir, tmp_path):
    return JobRunner(spark, awkward_dir, tmp_path)


def test_every_job_has_docstring():
    assert all(job.__doc__ for job in JOBS.values())


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize(
    "job, entry_point, source",
    [
        ("sales_refresh", refresh_sales, "order_feed"),
        ("pick_rate_workflow", process_pick_log, "pick_logs"),
    ],
)
def test_csv_input_matches_reference_sql(
    spark, request, tmp_path, tables, job, entry_point, source
):
    data_dir = request.getfixturevalue(tables)
    input_path = str(tmp_path / "in")
    write_csv(load_table(spark, data_dir, source).repartition(3), input_path)
    result_df = entry_point(
        spark, input_path, str(tmp_path / "out"), tables == "awkward_dir"
    )
    assert_matches_sql(result_df, get_reference_sql(JOBS[job]), data_dir)


def test_rejected_uploads_are_listed_with_a_reason(out):
    ingested_df = out.run("ingest_csv_uploads")
    assert dict(out.csv("rejected").collect()) == {
        "empty.csv": "empty",
        "blank.csv": "empty",
        "long record.csv": "uneven_records",
        "short record.csv": "uneven_records",
    }
    assert (
        out.report("ingestion_report")["rows"]
        == out.csv("rows").count()
        == ingested_df.count()
    )

    out.run("ingest_json_uploads")
    reasons = dict(out.csv("rejected").collect())
    assert (reasons["latin.json"], reasons["cut.json"]) == (
        "not_utf8",
        "not_an_array_of_objects",
    )
    assert "none.json" not in reasons
    assert {"customer.id", "customer.name"} <= set(out.csv("rows").columns)


def test_file_validation_and_audit_reports(out):
    out.run("sales_file_gate")
    assert_rows(
        out.lines("failed_checks")
        .where("file_name = 'short record.csv'")
        .select("detail"),
        [
            ("missing: customer_id, order_id, date, segment",),
            ("rows: 2",),
            ("empty: b",),
        ],
    )
    out.run("intake_file_audit")
    audited_df = out.lines("intake_report").where("audited_at IS NOT NULL")
    assert audited_df.count() == len(awkward_tables.UPLOADS)


def test_cast_failure_counts_reconcile_and_strict_mode_raises(out):
    typed_df = out.run("enforce_types")
    lost_count = sum(
        column["values_lost"] for column in out.report("conversion_report")["columns"]
    )
    assert lost_count == typed_df.groupBy().sum("lost_values").first()[0] > 0
    assert (
        lost_count
        == JOBS["conversion_audit"](out.spark, out.data_dir).groupBy().sum().first()[0]
    )
    source_rows = out.source("intake_records").select("row_no", "notes").collect()
    assert_rows(out.parquet("typed").select("row_no", "notes"), source_rows)
    with pytest.raises(Exception, match="cannot convert"):
        out.run("enforce_types", strict=True)


def test_all_string_columns_are_trimmed(out):
    out.run("clean_strings")
    assert out.parquet("cleaned").where(r"phone RLIKE '\\s'").isEmpty()
    assert len(out.report("whitespace_report")["columns"]) == 14


def test_imputation_log(out):
    imputed_df = out.run("impute_missing")
    log = out.report("imputation_log")
    assert (
        log["rows_dropped"] == out.source("intake_records").count() - imputed_df.count()
    )
    assert out.parquet("filled").columns == [
        entry["column_name"] for entry in log["input_nulls"]
    ]
    dry_run_df = JOBS["imputation_audit"](out.spark, out.data_dir)
    assert_rows(dry_run_df, [decision.values() for decision in log["decisions"]])


def test_deduplication_accounts_for_every_input_record(out):
    source_df = out.source("intake_records")
    out.run("deduplicate_records")
    deduped_df, removed_df = (
        out.parquet(f"forms/verdict={name}") for name in ("kept", "removed")
    )
    assert_rows(
        deduped_df.union(removed_df).select(source_df.columns), source_df.collect()
    )
    summary = out.report("deduplication_summary")
    assert summary["rows_removed"] == removed_df.count()
    dry_run_df = JOBS["before_after_summary"](out.spark, out.data_dir)
    assert_rows(dry_run_df.select(*summary), [summary.values()])


def test_each_keep_rule_reports_removed_duplicates(out):
    row_counts = dict(
        out.run("drop_exact_duplicates").groupBy("keep").count().collect()
    )
    before = out.source("intake_records").count()
    report = out.report("removal_report")
    assert row_counts["none"] < row_counts["first"] == row_counts["last"] < before
    for rule, after in row_counts.items():
        removed = before - after
        assert list(report[rule].values()) == [
            before,
            after,
            removed,
            100 * removed / before,
        ]


def test_each_record_passes_or_is_quarantined(out):
    out.run("validate_records")
    passed_df, failed_df = (
        out.parquet(f"forms/verdict={name}").select("row_no")
        for name in ("passed", "quarantine")
    )
    assert_rows(
        passed_df.union(failed_df),
        out.source("intake_records").select("row_no").collect(),
    )
    overall = out.report("validation_report")["rules"][-1]
    assert (overall["passed"], overall["failed"]) == (
        passed_df.count(),
        failed_df.count(),
    )
    reported_rows = [rule.values() for rule in out.report("validation_report")["rules"]]
    assert_rows(JOBS["rule_summary"](out.spark, out.data_dir), reported_rows)


def test_stage_counts_account_for_every_record(out):
    out.run("intake_to_segment_revenue")
    counts = out.report("stage_counts")
    reasons = dict(out.parquet("quarantine").groupBy("reason").count().collect())
    assert (
        counts["received"] - counts["validated"]
        == reasons["no_customer"] + reasons["bad_date"]
    )
    assert counts["validated"] - counts["deduplicated"] == reasons["duplicate"]
    assert (
        counts["deduplicated"] == counts["prepared"] == out.parquet("prepared").count()
    )


def test_outlier_log_counts_removed_customers(out):
    treated_df = out.run("treat_outliers")
    removed_count = (
        out.csv("cleaning_log").where("action = 'remove'").first().affected_rows
    )
    assert removed_count == out.source("crm_customers").count() - treated_df.count() > 0


def test_profile_reports(out):
    out.run("profile_report")
    profile = out.report("intake_records")
    assert profile["duplicate_count"] > 0
    issues = {issue["issue"] for issue in profile["quality_issues"]}
    assert issues == {"High nulls", "High duplicates"}
    top_values = {
        column["column_name"]: column["top_values"] for column in profile["columns"]
    }
    assert [entry["position"] for entry in top_values["city"]] == [1, 2, 3, 4, 5]
    assert top_values["age"] is None
    means = [column["mean_value"] for column in out.report("crm_customers")["columns"]]
    assert all(mean is None or mean == round(mean, 2) for mean in means)


def test_loading_customers_replaces_or_appends(out):
    count = out.source("crm_customers").count()
    for if_exists, expected in [
        ("replace", count),
        ("append", 2 * count),
        ("replace", count),
    ]:
        out.run("load_customer_table", if_exists=if_exists)
        assert out.report("load_report")["rows"] == expected
    customer_types_df = (
        out.csv("enterprise_customers").select("customer_type").distinct()
    )
    assert_rows(customer_types_df, [("Enterprise",)])


def test_missing_customer_columns_get_defaults(spark, tmp_path):
    customers_pdf = pd.DataFrame({"customer_id": [7], "revenue": [5.0]})
    customers_pdf.to_parquet(table_path(str(tmp_path), "crm_customers"))
    JOBS["load_customer_table"](spark, str(tmp_path))
    stored_df = spark.table("customers_cleaned").select(
        "email", "signup_date", "lifetime_value"
    )
    assert_rows(stored_df, [("customer_7@example.com", date(2025, 1, 1), 5)])


def test_metric_layer_registers_table_and_views(out):
    for _ in range(2):
        out.run("metric_layer_refresh")
    query = "SELECT sum(row_count) FROM agg_daily_metrics WHERE updated_at <= now()"
    assert out.spark.sql(query).first()[0] == out.source("customer_orders").count()
    for view in ("active_customers", "product_performance"):
        assert_rows(
            out.spark.table(f"vw_{view}"), JOBS[view](out.spark, out.data_dir).collect()
        )


def test_views_persist_across_sessions_and_reflect_new_orders(out):
    out.run("serve_metric_layer", database="served")
    session = out.spark.newSession()
    customer_id = session.table("served.vw_active_customers").first().customer_id
    session.sql(
        f"INSERT INTO served.customer_orders VALUES (0, {customer_id}, DATE '2030-01-01', 5, '')"
    )
    active_df = session.table("served.vw_active_customers").where("order_count_30d > 0")
    assert_rows(
        active_df.select("customer_id", "revenue_30d", "days_since_order"),
        [(customer_id, 5, 0)],
    )


@pytest.mark.parametrize(
    "job, name",
    [
        ("load_customer_table", "customers_cleaned"),
        ("metric_layer_refresh", "agg_daily_metrics"),
    ],
)
def test_catalog_tables_default_to_warehouse_dir(spark, awkward_dir, job, name):
    JOBS[job](spark, awkward_dir)
    assert all(f"/warehouse/{name}/" in file for file in spark.table(name).inputFiles())


def test_current_day_uses_live_revenue_even_if_stored(table):
    yesterday = date(2025, 1, 1)
    today = date(2025, 1, 2)
    stored_df = table(
        "aggregation_date date, metric_name string, metric_value int, row_count long",
        [(yesterday, "total_revenue", 1, 1), (today, "total_revenue", 2, 1)],
    )
    orders_df = table(
        "order_date date, order_amount double", [(yesterday, 9.0), *[(today, 4.0)] * 2]
    )
    result_df = union_stored_and_live_revenue(stored_df, orders_df, today)
    assert_rows(result_df, [(yesterday, "stored", 1, 1), (today, "live", 8, 2)])


def test_side_reports_match_job_results(out):
    out.run("datetime_features")
    weekly_df = JOBS["weekly_payment_totals"](out.spark, out.data_dir)
    assert_rows(out.csv("weekly_totals", weekly_df.schema.toDDL()), weekly_df.collect())

    comparison_df = out.run("reconcile_metrics")
    checked_df = out.csv("comparison").where("checked_at IS NOT NULL")
    assert_rows(checked_df.drop("checked_at"), comparison_df.collect())

    findings = json.dumps(
        collect_report_rows(out.run("incident_investigation")), default=str
    )
    assert out.report("investigation_report")["findings"] == json.loads(findings) != []

    out.run("segment_insights")
    customers_pdf = out.source("crm_customers").toPandas()
    summary = out.report("segment_summary")
    expected = (
        len(customers_pdf),
        customers_pdf.revenue.sum(),
        customers_pdf.churn.mean(),
    )
    assert list(summary.values())[:3] == pytest.approx(expected)


def test_merge_report_matches_output_files(out):
    merged_df = out.run("merge_customer_orders")
    report = out.report("merge_report")
    assert report["left_join_rows"] == merged_df.count()
    assert (
        report["unmatched_left"] == out.parquet("customers_without_orders").count() > 0
    )
    assert report["unmatched_right"] == out.parquet("orphan_orders").count() > 0


def test_order_line_jobs_report_row_counts(out):
    lines_df = out.run("order_line_detail", customer_type="SMB")
    summary = out.report("join_summary")
    assert summary["rows"] == lines_df.count() and summary["lines_without_product"] > 0
    assert summary["source_total"] == pytest.approx(
        lines_df.groupBy().sum("line_total").first()[0]
    )
    lines_df = out.run("filtered_star_join")
    report = out.report("reduction_report")
    assert (
        report["all_lines"] > report["after_date_and_amount"] > report["result_lines"]
    )
    assert report["result_lines"] == lines_df.count()


@pytest.mark.parametrize("job", ["business_metrics_report", "revenue_ranking_report"])
def test_published_results_include_quality_checks(out, job):
    out.run(job)
    checks = out.report("checks")["checks"]
    null_checks = {
        check["result"]: check for check in checks if check["check"] == "no_nulls"
    }
    assert len(null_checks) == 3
    for name, check in null_checks.items():
        stored_df = out.parquet(name)
        assert check["failing_rows"] == stored_df.count() - stored_df.dropna().count()
        assert check["passed"] == (check["failing_rows"] == 0)
    with pytest.raises(CheckFailed, match="no_nulls"):
        out.run(job, strict=True)


def test_customer_features_include_rfm_scores(out, caplog):
    with caplog.at_level(logging.INFO, "tallyworks"):
        features_df = out.run("customer_features")
    scores_df = JOBS["rfm_scores"](out.spark, out.data_dir).select(
        "customer_id", "rfm_score"
    )
    assert_rows(out.parquet("features").select(scores_df.columns), scores_df.collect())
    unclassified_count = features_df.where("engagement_tier IS NULL").count()
    assert out.csv("unclassified").count() == unclassified_count
    assert f"{unclassified_count} customers have no engagement tier" in caplog.text


def test_outlet_reports(out):
    trends_df = out.run("trend_report")
    assert out.parquet("best_periods").count() == 2 * trends_df.count()
    anomalies_df = out.run("anomaly_log")
    logged_df = out.csv("anomalies").where(
        "logged_at IS NOT NULL AND z_score = round(z_score, 2)"
    )
    assert logged_df.count() == anomalies_df.count() > 0
    alerts_df = out.csv("latest_alerts").select("outlet_id", "date")
    latest_dates_df = (
        out.source("daily_reports").groupBy("outlet_id").agg({"date": "max"})
    )
    assert set() < set(alerts_df.collect()) <= set(latest_dates_df.collect())


def test_growing_funnel_stages_are_reported(out):
    stages = [
        row.to_stage
        for row in out.run("funnel_report").where("users_lost < 0").collect()
    ]
    assert stages and sorted(out.report("funnel_report")["stages_that_grew"]) == sorted(
        stages
    )


@pytest.mark.parametrize(
    "job, name",
    [
        ("weekly_report", "weeks"),
        ("segment_insights", "insights"),
        ("segment_behavior", "behavior"),
    ],
)
def test_written_summaries_match_result_columns_and_count(out, job, name):
    result_df = out.run(job)
    assert (out.csv(name).columns, out.csv(name).count()) == (
        result_df.columns,
        result_df.count(),
    )
