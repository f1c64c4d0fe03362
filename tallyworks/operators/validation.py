"""Rules for rows, tables and computed results. A rule is never null: a null input fails it."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.errors import CheckFailed
from tallyworks.functions.columns import (
    ColumnOrName,
    as_column,
    count_nulls_per_row,
    numeric_columns,
    quoted,
    text_columns,
)
from tallyworks.functions.parsing import (
    is_full_match,
    null_if_missing,
    parse_date,
    parse_number,
)
from tallyworks.operators.profiling import aggregate_per_column
from tallyworks.session import run_concurrently
from tallyworks.sources.files import observe_metrics
from tallyworks.sources.tables import create_literal_table

PASSES_ALL_COLUMN = "passes_all_checks"

# The stored types that each expected family accepts. Databases often keep dates as text.
TYPE_FAMILIES = {
    "integer": ("tinyint", "smallint", "int", "bigint"),
    "number": ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal"),
    "text": ("string", "varchar", "char"),
    "date": ("date", "timestamp", "timestamp_ntz", "string"),
    "boolean": ("boolean",),
}


def holds(condition: Column) -> Column:
    """A condition as a rule: false where it is unknown."""
    return F.coalesce(condition, F.lit(False))


def check_range(value: ColumnOrName, low: object = None, high: object = None) -> Column:
    """The value lies within the inclusive bounds; a bound that is ``None`` is open."""
    value = as_column(value)
    inside = F.isnotnull(value)
    if low is not None:
        inside &= value >= low
    if high is not None:
        inside &= value <= high
    return inside


def check_not_null(value: ColumnOrName) -> Column:
    """The value is present."""
    return F.isnotnull(as_column(value))


def check_pattern(text: ColumnOrName, pattern: str, whole: bool = True) -> Column:
    """The text matches a regular expression, as a whole or anywhere."""
    return holds(
        is_full_match(text, pattern) if whole else as_column(text).rlike(pattern)
    )


def check_column_order(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Both values are present, and the last isn't before the first."""
    return holds(as_column(first) <= as_column(last))


def apply_rules(
    df: DataFrame, rules: Mapping[str, Column], deciding: Sequence[str] | None = None
) -> DataFrame:
    """Add a flag per rule, and ``passes_all_checks`` over the deciding rules (by default all)."""
    verdict = reduce(and_, map(as_column, deciding or rules))
    return df.withColumns(dict(rules)).withColumn(PASSES_ALL_COLUMN, verdict)


def quarantine_rows(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the result of ``apply_rules`` into passing and failing rows."""
    return flagged.filter(PASSES_ALL_COLUMN), flagged.filter(f"NOT {PASSES_ALL_COLUMN}")


def rule_summary(flagged: DataFrame, rules: Sequence[str]) -> DataFrame:
    """The rows that passed and failed each rule, and all checks together."""
    return aggregate_per_column(
        flagged,
        [*rules, PASSES_ALL_COLUMN],
        passed="count_if({0})",
        failed="count_if(NOT {0})",
        pass_pct="try_divide(100 * count_if({0}), count(*))",
    ).withColumnRenamed("column_name", "rule")


def observe_rule_counts(
    flagged: DataFrame, rules: Sequence[str]
) -> tuple[DataFrame, Callable[[], list[dict]]]:
    """Get the rows of ``rule_summary`` from a write of ``flagged``, without a pass of their own."""
    names = [*rules, PASSES_ALL_COLUMN]
    flagged, counts = observe_metrics(
        flagged, _rows=F.count("*"), **{n: F.count_if(n) for n in names}
    )

    def line(rule: str, passed: int, rows: int) -> dict:
        share = 100 * passed / rows if rows else None
        return {
            "rule": rule,
            "passed": passed,
            "failed": rows - passed,
            "pass_pct": share,
        }

    return flagged, lambda: [
        line(name, counts()[name], counts()["_rows"]) for name in names
    ]


def validate_dataset(
    df: DataFrame, required: Sequence[str], numeric: str = "amount", min_rows: int = 100
) -> DataFrame:
    """Decide whether one table may be loaded. Returns ``check, passed, detail`` for four checks.

    Empty text, and the words that exports write for a missing value, count as missing.
    """
    df = df.withColumns({name: null_if_missing(name) for name in text_columns(df)})
    missing = [name for name in required if name not in df.columns]
    is_text = numeric in df.columns and numeric not in numeric_columns(df)
    text = as_column(numeric).cast("string") if is_text else F.lit(None).cast("string")
    empty = (F.when(F.count(quoted(name)) == 0, name) for name in df.columns)
    return df.agg(
        F.lit(", ".join(missing)).alias("missing"),
        F.lit(numeric in df.columns).alias("has_numbers"),
        (F.count(text) - F.count(parse_number(text))).alias("not_numbers"),
        F.count("*").alias("row_count"),
        F.concat_ws(", ", *empty).alias("empty"),
    ).selectExpr(
        f"""
        stack(4, 'required_columns', missing = '', 'missing: ' || nullif(missing, ''),
                 'numeric_amounts', has_numbers AND not_numbers = 0, 'not numbers: ' || not_numbers,
                 'enough_rows', row_count >= {min_rows:d}, 'rows: ' || row_count,
                 'no_empty_columns', empty = '', 'empty: ' || nullif(empty, ''))
        AS (check, passed, detail)
    """
    )


def validate_schema(df: DataFrame, expected: Mapping[str, str]) -> DataFrame:
    """Hold a table against the ``TYPE_FAMILIES`` expected of its columns.

    One row per expected or stored column, with its nulls. ``status`` is ``ok``, ``missing``,
    ``extra``, ``wrong_type``, or ``bad_values`` where text stands for dates and some isn't one.
    """
    types = dict(df.dtypes)

    def accepted(name: str) -> Column:
        family = TYPE_FAMILIES[expected[name]] if name in expected else ()
        return F.lit(types.get(name, "").partition("(")[0] in family)

    def bad_values(name: str) -> Column:
        if (expected.get(name), types.get(name)) != ("date", "string"):
            return F.expr("0L")
        day = parse_date(F.regexp_extract(quoted(name), "^[^ T]*", 0))
        return F.count(quoted(name)) - F.count(day)

    return aggregate_per_column(
        df,
        list({**expected, **types}),
        expected_type=lambda name: F.lit(expected.get(name)).cast("string"),
        stored_type=lambda name: F.lit(types.get(name)).cast("string"),
        null_count=lambda name: F.count_if(
            F.isnull(quoted(name) if name in types else F.lit(0))
        ),
        bad_values=bad_values,
        accepted=accepted,
    ).selectExpr(
        "* EXCEPT (accepted)",
        """CASE WHEN stored_type IS NULL THEN 'missing'
                WHEN expected_type IS NULL THEN 'extra'
                WHEN NOT accepted THEN 'wrong_type'
                WHEN bad_values > 0 THEN 'bad_values'
                ELSE 'ok' END AS status""",
    )


def check_result(
    result: DataFrame, name: str, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Check a computed table for being empty, holding nulls and breaking further rules.

    Returns ``result, check, failing_rows, passed`` for each check.
    """
    rules = {"no_nulls": count_nulls_per_row(result.columns) == 0, **(rules or {})}
    outcomes = [F.struct(F.lit("not_empty"), F.expr("0L"), F.count("*") > 0)]
    for check, rule in rules.items():
        failing = F.count_if(~holds(rule))
        outcomes.append(F.struct(F.lit(check), failing, failing == 0))
    return (
        result.agg(F.array(*outcomes).alias("outcomes"))
        .select(F.lit(name), F.inline("outcomes"))
        .toDF("result", "check", "failing_rows", "passed")
    )


def assert_checks_passed(checks: DataFrame) -> None:
    """Raise ``CheckFailed`` if any outcome of ``check_result`` is a failure."""
    failures = (
        checks.filter("NOT passed").selectExpr("concat(result, ': ', check)").collect()
    )
    if failures:
        raise CheckFailed("; ".join(sorted(failure[0] for failure in failures)))


def assert_same_totals(subject: str, stored: DataFrame, source: DataFrame) -> None:
    """Raise ``CheckFailed`` unless two rows of totals are equal; a null total counts as 0."""
    found, expected = run_concurrently(stored.sparkSession, stored.first, source.first)
    if [total or 0 for total in found] != [total or 0 for total in expected]:
        raise CheckFailed(f"{subject} adds up to {found}, but its source to {expected}")


def reconcile_metrics(
    published: DataFrame, check: DataFrame, tolerances: Mapping[str, float]
) -> DataFrame:
    """Compare two tables of ``metric, value``, within a tolerance in percent for each metric.

    A metric that one side lacks fails.
    """
    limits = create_literal_table(
        published.sparkSession,
        tolerances.items(),
        "metric string, tolerance_pct double",
    )
    return (
        limits.join(
            published.withColumnRenamed("value", "published_value"), "metric", "left"
        )
        .join(check.withColumnRenamed("value", "check_value"), "metric", "left")
        .selectExpr(
            "metric",
            "published_value",
            "check_value",
            """CASE WHEN published_value = check_value THEN 0
                    WHEN published_value = 0 THEN 100
                    ELSE 100 * abs(published_value - check_value) / abs(published_value)
               END AS pct_difference""",
            "tolerance_pct",
            "if(pct_difference <= tolerance_pct, 'PASS', 'FAIL') AS status",
        )
    )
