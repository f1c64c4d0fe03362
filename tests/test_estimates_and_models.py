"""Test approximations against exact results, and models against independent fits and held-out data."""

import json
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyworks.operators import regression
from tallyworks.operators.churn import predict_churn, evaluate_churn_predictions
from tallyworks.operators.distribution import PERCENTILES, estimate_kernel_density
from tallyworks.operators.regression import fit_logistic
from tallyworks.plans.customers import churn_risk, statistics
from tallyworks.plans.kpis.engagement import approx_active_users
from tallyworks.plans.kpis.revenue_breakdowns import approx_amount_percentiles
from tallyworks.plans.quality.profiles import approx_distinct_profile
from tallyworks.sources.tables import load_table, table_path
from tests.comparing import assert_rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def frame(data_dir, table_name):
    return pd.read_parquet(table_path(data_dir, table_name))


def test_approx_active_users_within_tolerance(spark, data_dir):
    logins = frame(data_dir, "logins").dropna(subset="login_date")
    rows = approx_active_users(spark, data_dir).collect()
    days = logins.login_date
    expected_days = pd.date_range(days.min(), days.max()).date if len(logins) else []
    assert sorted(row.day for row in rows) == list(expected_days)
    for row in rows:
        assert row.logins == (days == row.day).sum()
        for window_days in (1, 7, 30):
            exact = logins.user_id[
                (days > row.day - timedelta(window_days)) & (days <= row.day)
            ].nunique()
            assert abs(row[f"users_{window_days}d"] - exact) <= (
                max(0.05 * exact, 2) if exact else 0
            )


def test_approx_percentiles_within_tolerance(spark, data_dir):
    payments = frame(data_dir, "payments").dropna(subset=["transaction_date", "amount"])
    amounts_by_group = {}
    for payment in payments[payments.payment_status == "Success"].itertuples():
        month = payment.transaction_date.date().replace(day=1)
        amounts_by_group.setdefault((month, payment.customer_type), []).append(
            payment.amount
        )
    for row in approx_amount_percentiles(spark, data_dir).collect():
        amounts = np.array(amounts_by_group.pop((row.month, row.customer_type)))
        assert (row.n, row.min_amount, row.max_amount) == (
            len(amounts),
            min(amounts),
            max(amounts),
        )
        for name, quantile in PERCENTILES.items():
            assert (amounts < row[name]).sum() <= (quantile + 0.001) * row.n + 1
            assert (amounts <= row[name]).sum() >= (quantile - 0.001) * row.n - 1
    assert not amounts_by_group


def test_approx_distinct_counts_within_tolerance(spark, data_dir):
    payments = frame(data_dir, "payments")
    rows = approx_distinct_profile(spark, data_dir).collect()
    assert [row.column_name for row in rows] == list(payments)
    for row in rows:
        values = payments[row.column_name]
        assert (row.row_count, row.null_count) == (len(values), values.isna().sum())
        assert row.distinct_estimate == pytest.approx(values.nunique(), rel=0.05)


def assert_density(density_df, values):
    rows = sorted(density_df.collect())
    if len(set(values)) < 2:
        assert not rows
        return
    bandwidth = np.std(values, ddof=1) * len(values) ** -0.2
    margin = np.ptp(values) / 2
    grid = np.linspace(min(values) - margin, max(values) + margin, len(rows))
    kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2)
    expected = kernels.mean(axis=1) / bandwidth / np.sqrt(2 * np.pi)
    assert [row.x for row in rows] == pytest.approx(grid, abs=1e-6)
    assert [row.bandwidth for row in rows] == pytest.approx([bandwidth] * len(rows))
    assert (
        np.abs([row.density for row in rows] - expected).max() <= 0.001 * expected.max()
    )


def test_revenue_density_matches_exact_kde(spark, data_dir):
    values = frame(data_dir, "crm_customers").revenue.dropna().to_numpy()
    density_df = statistics.revenue_density(spark, data_dir)
    assert density_df.count() == (1000 if len(values) else 0)
    assert_density(density_df, values)


@pytest.mark.parametrize("points", [20, 1000])
def test_kernel_density_is_accurate_with_extreme_outlier(table, points):
    values = np.append(np.random.default_rng(1).normal(100, 30, 5000), 1e5)
    assert_density(
        estimate_kernel_density(table("x double", values.tolist()), "x", points), values
    )


def test_feature_selection_drops_correlated_features(spark, data_dir):
    corr_matrix = frame(data_dir, "crm_customers")[list(statistics.FEATURES)].corr()
    selected, expected = [], []
    for priority, feature in enumerate(statistics.FEATURES, start=1):
        correlated = [(other, corr_matrix[feature][other]) for other in selected]
        correlated = [pair for pair in correlated if abs(pair[1]) > 0.7]
        expected.append(
            (
                feature,
                priority,
                not correlated,
                *(correlated[0] if correlated else (None, None)),
            )
        )
        selected += [] if correlated else [feature]
    assert_rows(statistics.select_features(spark, data_dir), expected)
    assert spark.table(statistics.MODEL_INPUT_VIEW).columns == [
        "customer_id",
        *selected,
        "churn",
    ]


def assert_at_optimum(terms, features, labels):
    design_matrix = np.column_stack([np.ones(len(labels)), features])
    coefficients = np.array([row.coefficient for row in terms])
    fitted = np.exp(-np.logaddexp(0, -design_matrix @ coefficients))
    hessian = design_matrix.T @ (design_matrix * (fitted * (1 - fitted))[:, None])
    assert (
        np.abs(np.linalg.solve(hessian, design_matrix.T @ (labels - fitted))).max()
        < 1e-8
    )
    assert [row.odds_ratio for row in terms] == pytest.approx(np.exp(coefficients))
    assert {row.rows_used for row in terms} == {len(labels)}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_regression_converges_to_optimum(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    features = list(churn_risk.SERVICE_FEATURES)
    customers = frame(data_dir, "crm_customers").dropna(subset=["churn", *features])
    terms = churn_risk.churn_driver_regression(spark, data_dir, str(tmp_path)).collect()
    assert [row.term for row in terms] == ["intercept", *features]
    assert_at_optimum(terms, customers[features].to_numpy(), customers.churn.to_numpy())
    assert json.loads((tmp_path / "fit_report.json").read_text())["converged"]


def test_regression_converges_with_extreme_outlier(table):
    rows = [(0, 1.0), (0, 2.0), (1, 3.0), (0, 4.0), (1, 5.0), (1, 6.0), (1, 1e9)]
    fit = fit_logistic(table("y int, x double", rows), "y", ["x"])
    labels, values = np.array(rows).T
    assert_at_optimum(fit.terms.collect(), values, labels)


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param([], id="no rows"),
        pytest.param([(1, 1, 5), (1, 2, 3), (1, 4, 4)], id="one class"),
        pytest.param(
            [(0, 1, 7), (1, 2, 7), (0, 3, 7), (1, 4, 7)], id="constant column"
        ),
        pytest.param(
            [(0, 1, 3), (1, 2, 5), (0, 3, 7), (1, 4, 9)], id="dependent columns"
        ),
        pytest.param([(0, 1, 2), (0, 2, 1), (1, 3, 2), (1, 4, 1)], id="separated"),
        pytest.param(
            [
                (0, 0, 1),
                (1, 0, 1),
                (0, 0, 2),
                (1, 0, 2),
                (1, 0, 2),
                (1, 1, 1),
                (1, 2, 2),
            ],
            id="separated but for ties",
        ),
        pytest.param(
            [
                (0, 1, 1),
                (1, 1, 1),
                (0, 2, 2),
                (1, 2, 2),
                (1, 2, 2),
                (1, 3, 1),
                (0, 1, 2),
            ],
            id="separated along a diagonal",
        ),
    ],
)
def test_regression_returns_nulls_when_no_optimum_exists(table, rows):
    fit = fit_logistic(table("y int, a int, b int", rows), "y", ["a", "b"])
    assert not fit.converged
    assert_rows(
        fit.terms, [(term, None, None, len(rows)) for term in ("intercept", "a", "b")]
    )


def test_regression_raises_at_iteration_limit_when_optimum_exists(table, monkeypatch):
    monkeypatch.setattr(regression, "_MAX_PASSES", 1)
    rows = [(0, 1.0), (0, 2.0), (1, 3.0), (0, 4.0), (1, 5.0), (1, 1e9)]
    with pytest.raises(ArithmeticError, match="an optimum exists"):
        fit_logistic(table("y int, x double", rows), "y", ["x"])


def test_churn_model_encodes_all_categorical_levels(spark):
    customers = spark.range(4000).selectExpr(
        "id AS customer_id",
        "'plan ' || id % 200 AS plan",
        "int(id % 2) AS churn",
        "1 AS age",
    )
    predictions = predict_churn(customers, ["age"], ["plan"])
    assert (
        evaluate_churn_predictions(predictions).first().held_out_area_under_roc > 0.99
    )


def test_auc_is_exact_for_imbalanced_classes(table):
    rows = [
        *((0, n * 1e-7) for n in range(100)),
        (1, 99 * 1e-7),
        (1, 2e-5),
        (None, 0.9),
    ]
    metrics = evaluate_churn_predictions(
        table("churn int, churn_probability double", rows)
    ).first()
    assert metrics.held_out_area_under_roc == pytest.approx((99.5 + 100) / 200)


def test_churn_scores_meet_auc_and_calibration_thresholds(spark, sample_dir, tmp_path):
    scores = churn_risk.churn_scoring(spark, sample_dir, str(tmp_path)).toPandas()
    assert sorted(scores.customer_id) == sorted(
        frame(sample_dir, "crm_customers").customer_id
    )
    assert scores.churn_probability.between(0, 1).all()
    labelled = scores.dropna()
    positive_scores, negative_scores = (
        labelled.churn_probability[labelled.churn == y].to_numpy() for y in (1, 0)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.75
    assert labelled.churn_probability.mean() == pytest.approx(
        labelled.churn.mean(), abs=0.01
    )
    report = json.loads((tmp_path / "model_report.json").read_text())
    assert report["held_out_area_under_roc"] == pytest.approx(auc)


def test_customer_label_does_not_leak_into_own_score(spark, awkward_dir):
    customers = load_table(spark, awkward_dir, "crm_customers")

    def score_with_label(label):
        churn = F.expr(f"if(customer_id = 7, {label}, churn)")
        relabelled_df = customers.withColumn("churn", churn)
        predictions = predict_churn(
            relabelled_df, statistics.FEATURES, churn_risk.CATEGORICAL_FEATURES
        )
        return dict(predictions.select("customer_id", "churn_probability").collect())

    scores_if_retained = score_with_label(0)
    scores_if_churned = score_with_label(1)
    assert all(0 <= score <= 1 for score in scores_if_retained.values())
    assert scores_if_retained[7] == pytest.approx(scores_if_churned[7])
    assert scores_if_retained != pytest.approx(scores_if_churned)


@pytest.mark.parametrize("label, expected", [(None, 0), (0, 0), (1, 1)])
def test_predict_churn_returns_base_rate_for_single_class(table, label, expected):
    customers = table(
        "customer_id long, churn int, age int", [(1, label, 30), (2, None, None)]
    )
    predictions = predict_churn(customers, ["age"])
    assert_rows(predictions, [(1, label, expected), (2, None, expected)])


def test_observed_churn_rate_increases_with_risk_class(spark, sample_dir):
    labels = load_table(spark, sample_dir, "crm_customers").select(
        "customer_id", "churn"
    )
    classified_df = churn_risk.churn_risk_classes(spark, sample_dir).join(
        labels, "customer_id"
    )
    churn_rates = dict(classified_df.groupBy("churn_risk").avg("churn").collect())
    assert churn_rates["low"] < churn_rates["medium"] < churn_rates["high"]
