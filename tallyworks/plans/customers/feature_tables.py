"""Feature tables for models and campaigns."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import features
from tallyworks.plans.kpis.revenue_breakdowns import weekly_payment_totals
from tallyworks.session import run_concurrently
from tallyworks.sources.files import counted, write_csv, write_parquet
from tallyworks.sources.tables import load_table
from tallyworks.sources.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)

CALENDAR_FEATURES = ("day_of_week", "dow_numeric", "hour", "week_num")
RECENCY_FEATURES = ("days_since_transaction", "days_since_last_purchase", "inactive")
QUARTILE_LABELS = ("Q1", "Q2", "Q3", "Q4")
RFM_SCORES = ("recency_score", "frequency_score", "monetary_score", "rfm_score")


def datetime_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add calendar and recency features to every payment, and flag inactive customers.

    Writes ``features`` and the CSV ``weekly_totals``.
    """
    folder = resolve_output_folder(spark, "datetime_features", output_dir)

    def write_features() -> DataFrame:
        payment_features = (
            load_table(spark, data_dir, "payments")
            .select("transaction_id", "customer_id", "transaction_date", "amount")
            .transform(features.recency, "customer_id", "transaction_date")
            .transform(features.calendar_features, "transaction_date")
        )
        return write_parquet(payment_features, f"{folder}/features")

    def write_weekly_totals() -> None:
        write_csv(weekly_payment_totals(spark, data_dir), f"{folder}/weekly_totals")

    stored, _ = run_concurrently(spark, write_features, write_weekly_totals)
    return stored.select(
        "transaction_id",
        "customer_id",
        "transaction_date",
        *CALENDAR_FEATURES,
        *RECENCY_FEATURES,
    )


def _build_buyer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = load_table(spark, data_dir, "crm_customers").select(
        "customer_id", "signup_date"
    )
    summary = features.build_customer_summary(
        customers, load_table(spark, data_dir, "customer_orders")
    )
    return features.add_ratio_features(summary.drop("signup_date", "last_order_date"))


def customer_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute spend, tenure, recency, monthly rates, engagement tier and spend quartile per buyer.

    Writes ``features`` with RFM scores added, and the CSV ``unclassified`` with the customers whose
    tier or quartile is null.
    """
    folder = resolve_output_folder(spark, "customer_features", output_dir)
    buyers = materialize(_build_buyer_features(spark, data_dir))
    binned, scores = run_concurrently(
        spark,
        lambda: features.bin_quantile(
            buyers, "total_spent", QUARTILE_LABELS, "spend_quartile"
        ),
        lambda: features.rfm_scores(buyers).select("customer_id", *RFM_SCORES),
    )
    stored = write_parquet(binned.join(scores, "customer_id"), f"{folder}/features")
    unclassified, get_unclassified_count = counted(
        stored.filter("engagement_tier IS NULL OR spend_quartile IS NULL")
    )
    write_csv(unclassified, f"{folder}/unclassified")
    log.info(
        "%d customers have no engagement tier or spend quartile",
        get_unclassified_count(),
    )
    return stored.drop(*RFM_SCORES)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    scores = features.rfm_scores(_build_buyer_features(spark, data_dir))
    return scores.toDF(
        "customer_id", "recency_days", "frequency", "monetary", *RFM_SCORES
    )
