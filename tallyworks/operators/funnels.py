"""Funnel analysis: users per stage, drop-off between stages and its revenue impact."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions import money
from tallyworks.functions.columns import quoted, sql
from tallyworks.functions.dates import moment
from tallyworks.operators.filters import latest


def funnel_stages(
    users_df: DataFrame, stages: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count users flagged 1 per group and stage, and compare with the previous and first stages.

    Flags are counted independently, so a stage can have more users than the previous one.
    """
    stage_counts_sql = ", ".join(f"count_if({quoted(stage)} = 1)" for stage in stages)
    return (
        users_df.groupBy(*by)
        .agg(*sql("count(*) AS cohort_size", f"array({stage_counts_sql}) AS totals"))
        .withColumn("names", F.array(*map(F.lit, stages)))
        .selectExpr("*", "posexplode(totals) AS (index, users)")
        .selectExpr(
            *by,
            "index + 1 AS stage_no",
            "names[index] AS stage",
            "cohort_size",
            "users",
            "try_divide(100 * users, totals[0]) AS pct_of_first",
            "get(names, index - 1) AS previous_stage",
            "get(totals, index - 1) AS previous_users",
            "try_divide(100 * (previous_users - users), previous_users) AS drop_pct",
        )
    )


def funnel_dropoff(stages_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return drop-off metrics for each step between consecutive stages from ``funnel_stages``."""
    return stages_df.filter("stage_no > 1").selectExpr(
        *by,
        "stage_no - 1 AS step_no",
        "previous_stage AS from_stage",
        "stage AS to_stage",
        "previous_users AS users_before",
        "users AS users_after",
        "previous_users - users AS users_lost",
        "try_divide(100 * users, previous_users) AS completion_pct",
        "drop_pct",
        "pct_of_first",
    )


def funnel_impact(
    dropoff_df: DataFrame,
    value_per_user: float = 100,
    high_priority_threshold: float = 100_000,
    recoverable_pct: float = 10,
) -> DataFrame:
    """Rank one funnel's steps by lost revenue and estimate recoverable revenue for the worst step."""
    revenue_loss_df = dropoff_df.selectExpr(
        "*", f"users_lost * double({value_per_user}) AS revenue_lost"
    )
    return revenue_loss_df.selectExpr(
        "*",
        f"if(revenue_lost > {high_priority_threshold}, 'HIGH', 'MEDIUM') AS priority",
        "row_number() OVER (ORDER BY revenue_lost DESC, drop_pct DESC, step_no) AS impact_rank",
        f"if(impact_rank = 1, revenue_lost * {recoverable_pct} / 100, NULL) AS recoverable_revenue",
    )


def signup_conversion(
    signups_df: DataFrame, as_of: datetime | None = None, days: int = 90
) -> DataFrame:
    """Count signups, verifications and first purchases by signup date over a trailing window."""
    as_of = as_of or latest(signups_df, "created_at")
    return (
        signups_df.filter(
            F.col("created_at").between(moment(as_of, -days), moment(as_of))
        )
        .groupBy(F.to_date("created_at").alias("signup_date"))
        .agg(
            *sql(
                "count(*) AS signups",
                "count(email_verified_at) AS email_verified",
                "count(first_purchase_at) AS first_purchase",
            )
        )
        .withColumn(
            "conversion_pct",
            money.rounded_percent("first_purchase", "signups", places=1),
        )
    )
