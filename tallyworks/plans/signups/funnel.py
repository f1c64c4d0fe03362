"""Funnel conversion and drop-off from signup to first purchase."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyworks.functions.dates import month_start
from tallyworks.operators import funnels
from tallyworks.sources.files import collect_report_rows, write_json_report
from tallyworks.sources.tables import load_table
from tallyworks.sources.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)

# Stage flag columns, in funnel order.
STAGES = (
    "signup_completed",
    "email_entered",
    "password_created",
    "email_verified",
    "payment_added",
    "first_purchase",
)


def _load_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "signups")


def funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who reached each stage, with their percentage of the first stage."""
    stages = funnels.funnel_stages(_load_signups(spark, data_dir), STAGES)
    return stages.select("stage_no", "stage", "users", "pct_of_first")


def funnel_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the drop-off at each funnel step and rank the steps by revenue impact.

    Writes ``funnel_report.json``, which also lists any stage with more users than the previous one.
    """
    folder = resolve_output_folder(spark, "funnel_report", output_dir)
    stages = funnels.funnel_stages(_load_signups(spark, data_dir), STAGES)
    steps = materialize(funnels.funnel_impact(funnels.funnel_dropoff(stages)))
    ranked_steps = sorted(
        collect_report_rows(steps), key=lambda step: step["impact_rank"]
    )
    increased_stages = [
        step["to_stage"] for step in ranked_steps if step["users_lost"] < 0
    ]
    if increased_stages:
        log.warning(
            "these stages are larger than the one before: %s",
            ", ".join(increased_stages),
        )
    report = {"steps": ranked_steps, "stages_that_grew": increased_stages}
    write_json_report(spark, report, f"{folder}/funnel_report.json")
    return steps


def funnel_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the funnel across monthly signup cohorts."""
    dated_signups = _load_signups(spark, data_dir).filter("created_at IS NOT NULL")
    cohorts = dated_signups.withColumn("cohort_month", month_start("created_at"))
    stages = funnels.funnel_stages(cohorts, STAGES, by=["cohort_month"])
    return stages.drop("previous_stage", "previous_users")


def signup_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily signups, verifications, first purchases and conversion for the last 90 days."""
    return funnels.signup_conversion(_load_signups(spark, data_dir))
