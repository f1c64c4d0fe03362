"""Test KPI, time series, statistics and incident operators against hand-computed results."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallyworks.operators import (
    alerts,
    anomalies,
    distribution,
    incidents,
    joins,
    kpis,
    series,
)
from tallyworks.operators.features import recency, rfm_scores
from tallyworks.operators.ranking import average_rank, top_key_per_metric, top_k
from tests.comparing import assert_rows

AS_OF = datetime(2026, 7, 23, 12)
DAILY = series.SeriesSpec("day")


@pytest.fixture
def payments(table):
    def build(*rows):
        return table(
            """customer_id string, transaction_date timestamp_ntz, amount double,
               payment_status string""",
            [
                (customer, AS_OF - timedelta(days_ago), *rest)
                for customer, days_ago, *rest in rows
            ],
        )

    return build


@pytest.fixture
def daily(table):
    def build(*values):
        rows = [
            (date(2025, 1, 1) + timedelta(n), value) for n, value in enumerate(values)
        ]
        return table("day date, x double", [row for row in rows if row[1] != "gap"])

    return build


def test_individual_kpis(payments):
    payments_df = payments(
        ("a", 45, 100, "Success"),
        ("b", 40, 50, "Success"),
        ("a", 15, 150, "Success"),
        ("c", 10, 80, "Success"),
        ("d", 50, 200, "Success"),
        ("e", 5, 120, "Failed"),
    )
    assert_rows(kpis.active_users(payments_df, AS_OF), [(2,)])
    assert_rows(kpis.revenue_per_customer(payments_df), [(145,)])
    assert_rows(kpis.churn_rate(payments_df, AS_OF), [(2 / 3,)])
    assert_rows(kpis.payment_success_rate(payments_df), [(5 / 6,)])
    assert_rows(kpis.acquisition_cost(payments_df, 1000, AS_OF), [(1000,)])
    assert_rows(kpis.window_kpis(payments_df, AS_OF), [(230, 115, 3.33)])
    assert_rows(kpis.find_retained_customers(payments_df, AS_OF), [("a",)])


def test_kpis_ignore_payments_after_as_of_date(payments):
    payments_df = payments(
        ("a", 40, 1, "Success"), ("a", -1, 1, "Success"), ("b", -1, 1, "Success")
    )
    kpis_df = kpis.compute_kpis(
        payments_df, ["active_users", "new_customers", "churn_rate"], AS_OF
    )
    assert_rows(kpis_df, [(0, 0, 1)])


def test_kpis_without_payments(payments):
    assert_rows(kpis.core_kpis(payments(), 1000), [(0, 0, 0, 1, 0)])


def test_percent_change_rounds_half_to_even(payments):
    scorecard_df = kpis.kpi_scorecard(
        payments(("a", 0, 4.03, "Success"), ("a", 40, 4, "Success"))
    )
    assert scorecard_df.filter("metric = 'Revenue'").first().change_pct == 0.8


def test_kpi_trend_treats_lower_churn_as_improvement(table):
    changes = [
        ("Revenue", 2.0),
        ("Revenue", 2.1),
        ("Revenue", -3.0),
        ("Churn Rate", -2.1),
    ]
    assert_rows(
        kpis.kpi_trend(table("metric string, change_pct double", changes)).drop(
            "change_pct"
        ),
        [
            ("Revenue", "flat", "neutral", "+2.0%"),
            ("Revenue", "up", "good", "+2.1%"),
            ("Revenue", "down", "bad", "-3.0%"),
            ("Churn Rate", "down", "good", "-2.1%"),
        ],
    )


def test_alerts_use_strict_thresholds_and_skip_missing_metrics(table):
    metrics_df = table(
        "metric string, value double", [("churn_rate", 8.2), ("avg_order_value", 30.0)]
    )
    assert_rows(
        alerts.threshold_alerts(metrics_df),
        [("churn_rate", 8.2, "above", 7, "critical", "churn_rate is 8.20, above 7.0")],
    )


def test_ties_in_rankings(table):
    df = table("name string, x int", [("a", 5), ("b", 9), ("c", 9), ("d", None)])
    ranks_df = df.select("name", average_rank("x", descending=True))
    assert_rows(ranks_df, [("a", 3), ("b", 1.5), ("c", 1.5), ("d", None)])
    top_df = top_k(df, "x", 3, ["name"], share_ranks=True)
    assert_rows(top_df, [("b", 9, 1), ("c", 9, 1), ("a", 5, 3)])
    assert_rows(top_key_per_metric(df, "name", ["x"]), [("x", "b", 9)])


def test_rfm_quintiles_use_ranks_instead_of_ntile(table):
    df = table(
        "id string, r int, f int, m double", [(name, 1, 1, 1.0) for name in "abcdefg"]
    )
    scored_rows = rfm_scores(df, "id", "r", "f", "m").orderBy("id").collect()
    assert [row.frequency_score for row in scored_rows] == [1, 1, 2, 3, 4, 5, 5]
    assert_rows(
        rfm_scores(df.limit(1), "id", "r", "f", "m"), [("a", 1, 1, 1, 5, 1, 1, 7)]
    )


def test_recency_handles_far_future_sentinel_date(table):
    df = table("customer int, at timestamp_ntz", [(1, datetime(9999, 12, 31))])
    assert_rows(recency(df, "customer", "at").drop("at"), [(1, 1, 1, False)])


def test_reconciliation_detects_join_fan_out_and_dropped_rows(table):
    line_items_df = table("order_id int, cents int", [(1, 100), (1, 50), (2, 999)])
    for order_ids, total in (([1, 1, 2], 12.99), ([1], 1.5), ([1, 2], 11.49)):
        joined_df = line_items_df.join(table("order_id int", order_ids), "order_id")
        result_df = joins.reconcile_join_total(joined_df, line_items_df, F.col("cents"))
        assert_rows(result_df, [(total, 11.49, total == 11.49)])


@pytest.mark.parametrize(
    "interpolated, expected",
    [(("x",), [None, 10, 20, 30, 40, 40]), ((), [10, 10, 10, 10, 40, 40])],
)
def test_gaps_are_filled(daily, interpolated, expected):
    sparse_df = daily(None, 10.0, "gap", None, 40.0, None)
    filled_rows = (
        series.fill_calendar_gaps(sparse_df, DAILY, interpolated)
        .orderBy("day")
        .collect()
    )
    assert [row.x for row in filled_rows] == pytest.approx(expected)
    assert [row.reported for row in filled_rows] == [
        True,
        True,
        False,
        True,
        True,
        True,
    ]


def test_resample_includes_empty_periods(daily):
    resampled_df = series.resample(daily(4.0, "gap", 2.0), "x", DAILY, "day").drop(
        "period_end"
    )
    assert_rows(resampled_df, [(4, 1, 4, None), (0, 0, None, -100), (2, 1, 2, None)])


def test_constant_series_has_no_upward_trend_or_anomalies(daily):
    constant_df = daily(*[0.1] * 45)
    assert series.summarize_trend(constant_df, "x", DAILY).first().direction == "down"
    assert_rows(
        anomalies.series_anomalies(constant_df, "x", DAILY)
        .select("z_score")
        .distinct(),
        [(0,)],
    )


def test_z_score_of_exactly_two_is_not_an_anomaly(daily):
    assert anomalies.anomaly_log(daily(0.7, 1.3, *[1.0] * 7), "x", DAILY).isEmpty()
    assert anomalies.anomaly_log(daily(0.7, 1.3, *[1.0] * 8), "x", DAILY).count() == 2


def test_anomaly_severity_levels(table):
    expected = {
        0.5: "LOW",
        1.5: "LOW",
        -1.8: "MEDIUM",
        2.5: "HIGH",
        3.0: "HIGH",
        3.5: "CRITICAL",
    }
    severity_df = table("z double", list(expected)).select(
        "z", anomalies.anomaly_severity("z")
    )
    assert dict(severity_df.collect()) == expected


def test_histogram_edges(table):
    bins_df = distribution.compute_histogram(
        table("x double", [0.1, 0.3, 0.4]), "x", 3, decimals=2
    )
    assert_rows(bins_df, [(1, 0.1, 0.2, 1), (2, 0.2, 0.3, 0), (3, 0.3, 0.4, 2)])
    assert_rows(
        distribution.compute_histogram(table("x double", [7.0, 7.0]), "x"),
        [(1, 7, 7, 2)],
    )


def test_distribution_shape_and_tails(table):
    df = table("x int", [1, 2, 3, 4, 5, 6, 7, 8, 90])
    assert_rows(distribution.compare_tails(df, "x"), [(49, 49, 1.5, 1.5)])
    shape = distribution.describe_shape(df, "x").first()
    assert shape.skewed and shape.heavy_tailed
    constant_df = table("x double", [0.1] * 21).repartition(4)
    assert_rows(distribution.describe_shape(constant_df, "x"), [(None,) * 4])


def test_detects_simulated_outage(table):
    def make_transaction(day, hour, method):
        is_failure = (day, hour, method) == (18, 14, "card") or (day, hour) == (20, 3)
        outcome = ("Failed", "timeout") if is_failure else ("Success", None)
        return datetime(2026, 7, day, hour, 30), method, "SMB", None, None, *outcome

    transactions_df = table(
        """transaction_date timestamp_ntz, payment_method string, customer_type string,
           region string, device_type string, payment_status string, error_message string""",
        [
            make_transaction(day, hour, method)
            for day in range(1, 25)
            for hour in (3, 13, 14)
            for method in ("card", "wallet")
        ],
    )
    incident = incidents.detect_incident(transactions_df)
    assert incident == (date(2026, 7, 18), 14)
    assert_rows(
        incidents.incident_findings(transactions_df, incident),
        [(*incident, 2, 0.5, 1, None, "payment_method", "card", "timeout", 1)],
    )
