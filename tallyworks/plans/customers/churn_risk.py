"""Churn driver analysis and churn risk scoring."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators import churn
from tallyworks.operators import orders as order_book
from tallyworks.operators.features import build_customer_summary
from tallyworks.operators.regression import fit_logistic
from tallyworks.operators.segments import churn_rate_by_bucket
from tallyworks.plans.customers.statistics import FEATURES
from tallyworks.sources.files import (
    collect_report_rows,
    write_json_report,
    write_parquet,
)
from tallyworks.sources.tables import load_table
from tallyworks.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)

RESPONSE_BUCKETS = {
    "under_2h": "first_response_hours < 2",
    "2_to_4h": "first_response_hours >= 2 AND first_response_hours <= 4",
    "4_to_24h": "first_response_hours > 4 AND first_response_hours <= 24",
    "over_24h": "first_response_hours > 24",
}
SERVICE_FEATURES = ("first_response_hours", "support_tickets", "satisfaction_score")
CATEGORICAL_FEATURES = ("customer_type", "product")


def _load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "crm_customers")


def churn_by_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate for each bucket of support first-response time."""
    buckets = {
        label: F.expr(condition) for label, condition in RESPONSE_BUCKETS.items()
    }
    return churn_rate_by_bucket(_load_customers(spark, data_dir), buckets)


def churn_driver_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a logistic regression of churn on first-response time, ticket count and satisfaction.

    Writes ``fit_report.json``. If no unique finite optimum exists, the coefficients are null.
    """
    folder = resolve_output_folder(spark, "churn_driver_regression", output_dir)
    fit = fit_logistic(_load_customers(spark, data_dir), "churn", SERVICE_FEATURES)
    if not fit.converged:
        log.warning("the regression has no optimum: %s", fit.failure)
    report = {
        "converged": fit.converged,
        "failure": fit.failure,
        "terms": collect_report_rows(fit.terms),
    }
    write_json_report(spark, report, f"{folder}/fit_report.json")
    return fit.terms


def churn_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict an out-of-sample churn probability for every customer.

    Writes ``scores`` and ``model_report.json``.
    """
    folder = resolve_output_folder(spark, "churn_scoring", output_dir)
    predictions = churn.predict_churn(
        _load_customers(spark, data_dir), FEATURES, CATEGORICAL_FEATURES
    )
    stored = write_parquet(predictions, f"{folder}/scores")
    (metrics,) = collect_report_rows(churn.evaluate_churn_predictions(stored))
    write_json_report(spark, metrics, f"{folder}/model_report.json")
    return stored


def churn_risk_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify customers as low, medium or high risk by purchase recency and support tickets."""
    orders = load_table(spark, data_dir, "customer_orders")
    classified = churn.churn_risk_classes(
        build_customer_summary(_load_customers(spark, data_dir), orders)
    )
    return classified.select(
        "customer_id",
        "days_since_last_purchase",
        "support_tickets",
        "risk_points",
        "churn_risk",
    )


def order_churn_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag orders followed by 90 days of inactivity, and add the customer's history to date."""
    return order_book.order_churn_flags(load_table(spark, data_dir, "customer_orders"))
