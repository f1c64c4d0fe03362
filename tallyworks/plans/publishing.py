"""Publish result tables together with their data quality check results."""

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession

from tallyworks.operators.validation import assert_checks_passed, check_result
from tallyworks.session import run_concurrently
from tallyworks.sources.files import (
    collect_report_rows,
    write_json_report,
    write_parquet,
)

log = logging.getLogger(__name__)


def publish_and_validate(
    spark: SparkSession,
    results: Mapping[str, DataFrame],
    folder: str,
    rules: Mapping[str, Mapping[str, Column]] | None = None,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Write each result to Parquet under its name, validate it and write ``checks.json``.

    Each written result is checked for emptiness and nulls, and against its own ``rules``. Failed
    checks are recorded and logged, and fail the run only if ``strict`` is set. Returns the written
    DataFrames keyed by name.
    """

    def write_and_check(name: str) -> tuple[DataFrame, DataFrame]:
        written_df = write_parquet(results[name], f"{folder}/{name}")
        return written_df, check_result(written_df, name, (rules or {}).get(name))

    written_dfs, check_dfs = zip(
        *run_concurrently(spark, *(partial(write_and_check, name) for name in results))
    )
    checks = reduce(DataFrame.union, check_dfs)
    check_rows = collect_report_rows(checks)
    write_json_report(spark, {"checks": check_rows}, f"{folder}/checks.json")
    for check in check_rows:
        if not check["passed"]:
            log.warning("%(result)s fails the check %(check)s", check)
    if strict:
        assert_checks_passed(checks)
    return dict(zip(results, written_dfs))
