"""Customer revenue distributions and feature correlations."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import correlation, distribution
from tallyworks.operators.skew import ensure_parallelism
from tallyworks.sources.tables import load_table

# Numeric CRM features, in descending order of importance for explaining churn.
FEATURES = (
    "transactions_per_month",
    "support_tickets",
    "first_response_hours",
    "revenue",
    "retention_days",
    "age",
    "engagement",
    "satisfaction_score",
    "lifetime_value",
)

MODEL_INPUT_VIEW = "vw_churn_features"


def _load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "crm_customers")


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    features = _load_customers(spark, data_dir).select(
        "customer_id", *FEATURES, "churn"
    )
    return ensure_parallelism(features, "customer_id")


def correlation_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations among features and churn, and rank strong pairs."""
    matrix = correlation.spearman_matrix(
        _load_features(spark, data_dir), [*FEATURES, "churn"]
    )
    return correlation.with_strong_rank(matrix)


def strong_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strongly correlated pairs using only Pearson, which needs a single pass."""
    matrix = correlation.pearson_matrix(
        _load_features(spark, data_dir), [*FEATURES, "churn"]
    )
    return correlation.filter_strong_correlations(matrix)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop features that are highly correlated with a more important one.

    Registers the customers' selected features and churn as the temp view ``vw_churn_features``.
    """
    customers = _load_features(spark, data_dir)
    decisions = correlation.find_redundant_features(customers, FEATURES)
    selected = correlation.drop_redundant_features(customers, decisions)
    selected.createOrReplaceTempView(MODEL_INPUT_VIEW)
    return decisions


def revenue_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe customer revenue: moments, exact percentiles, shape, and upper and lower tails."""
    return distribution.describe_distribution(
        _load_customers(spark, data_dir), "revenue"
    )


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, range and exact percentiles of order amounts."""
    orders = load_table(spark, data_dir, "customer_orders")
    return distribution.describe_percentiles(orders, "order_amount")


def revenue_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Count customers in equal-width revenue bins."""
    counts = distribution.compute_histogram(
        _load_customers(spark, data_dir), "revenue", bins, decimals=2
    )
    return counts.withColumnRenamed("count", "customers")


def revenue_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of customer revenue at 1,000 points."""
    return distribution.estimate_kernel_density(
        _load_customers(spark, data_dir), "revenue"
    )


def revenue_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress lifetime value on revenue for each customer type, excluding revenue outliers."""
    customers = _load_customers(spark, data_dir)
    return distribution.fit_linear_trend(
        customers, "revenue", "lifetime_value", "customer_type"
    )
