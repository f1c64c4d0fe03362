"""Outlier handling and scaling for CRM customer revenue and age."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import outliers, scaling
from tallyworks.operators.ranking import with_row_rank
from tallyworks.session import run_concurrently
from tallyworks.sources.files import write_csv, write_parquet
from tallyworks.sources.tables import load_table
from tallyworks.sources.workspace import resolve_output_folder

# Revenue outliers may be legitimate, so they are only capped. Age outliers indicate bad records.
OUTLIER_ACTIONS = {"revenue": "cap", "age": "remove"}


def treat_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag and cap revenue outliers, and remove customers whose age is an outlier.

    All bounds are computed on the unfiltered table. Writes ``treated`` and the CSV ``cleaning_log``.
    """
    output_path = resolve_output_folder(spark, "treat_outliers", output_dir)
    customers_df = load_table(spark, data_dir, "crm_customers").select(
        "customer_id", "age", "revenue"
    )
    bounds, scored_df = run_concurrently(
        spark,
        lambda: outliers.compute_iqr_bounds(customers_df, list(OUTLIER_ACTIONS)),
        lambda: outliers.flag_zscore_outliers(customers_df, "revenue"),
    )
    treated_df = (
        scored_df.transform(outliers.iqr_outliers, "revenue", bounds["revenue"])
        .transform(outliers.cap_outliers, "revenue", bounds["revenue"])
        .transform(outliers.flag_outliers)
        .transform(outliers.remove_outliers, "age", bounds["age"])
        .drop("is_outlier_zscore")
    )
    cleaning_log_df = outliers.build_outlier_log(customers_df, bounds, OUTLIER_ACTIONS)
    output_df, _ = run_concurrently(
        spark,
        lambda: write_parquet(treated_df, f"{output_path}/treated"),
        lambda: write_csv(cleaning_log_df, f"{output_path}/cleaning_log"),
    )
    return output_df


def outlier_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IQR bounds and outlier counts for revenue and age without writing any files."""
    customers_df = load_table(spark, data_dir, "crm_customers")
    bounds = outliers.compute_iqr_bounds(customers_df, list(OUTLIER_ACTIONS))
    return outliers.build_outlier_log(customers_df, bounds, OUTLIER_ACTIONS)


def normalize_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each customer's min-max scaled revenue, z-score and rank; write ``normalized``."""
    output_path = resolve_output_folder(spark, "normalize_revenue", output_dir)
    customers_df = load_table(spark, data_dir, "crm_customers").select(
        "customer_id", "revenue"
    )
    scaling_stats, ranked_df = run_concurrently(
        spark,
        lambda: scaling.compute_scaling_stats(customers_df, "revenue"),
        lambda: with_row_rank(customers_df, "revenue", "customer_id"),
    )
    normalized_df = (
        ranked_df.transform(scaling.minmax_scale, "revenue", scaling_stats)
        .transform(scaling.zscore_scale, "revenue", scaling_stats)
        .select(
            "customer_id",
            "revenue",
            "revenue_normalized",
            "revenue_zscore",
            "revenue_rank",
        )
    )
    return write_parquet(normalized_df, f"{output_path}/normalized")
