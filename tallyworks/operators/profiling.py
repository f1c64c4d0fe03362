"""Column profiling. All columns are profiled in shared passes, regardless of table width."""

from collections.abc import Callable, Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import (
    numeric_columns,
    normalized_sql_exprs,
    quoted,
    sql,
    text_columns,
)
from tallyworks.operators.quantiles import exact_medians
from tallyworks.operators.skew import group_by_shard
from tallyworks.sources.tables import create_literal_table

# HyperLogLog sketches use 2 ** 14 registers, for a standard error of 0.8 percent.
SKETCH_PRECISION = 14

NUMERIC_STATS = ("min_value", "max_value", "mean_value", "median_value", "std_value")


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], **metrics: str | Callable[[str], Column]
) -> DataFrame:
    """Return one row per column with ``column_name`` and the metrics, in a single aggregation.

    Each metric is either a SQL template with ``{0}`` as the column placeholder, or a function that
    takes the column name.
    """

    def build_metrics_struct(name: str) -> Column:
        agg_exprs = (
            (
                F.expr(metric.format(quoted(name)))
                if isinstance(metric, str)
                else metric(name)
            )
            for metric in metrics.values()
        )
        return F.struct(F.lit(name), *agg_exprs)

    aggregated = df.agg(F.array(*map(build_metrics_struct, columns)).alias("rows"))
    return aggregated.selectExpr("inline(rows)").toDF("column_name", *metrics)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``occurrences`` per ``column_name`` and ``value`` (cast to string), including nulls."""
    if not columns:
        schema = "column_name string, value string, occurrences bigint"
        return create_literal_table(df.sparkSession, [], schema)
    string_exprs = ", ".join(
        f"string({expr})" for expr in normalized_sql_exprs(df, columns)
    )
    return (
        df.selectExpr(f"posexplode(array({string_exprs})) AS (index, value)")
        .groupBy("index", "value")
        .count()
        .select(F.get(F.array(*map(F.lit, columns)), "index"), "value", "count")
        .toDF("column_name", "value", "occurrences")
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return the data type, row count, null count and null percentage of each column."""
    dtypes = dict(df.dtypes)
    return aggregate_per_column(
        df,
        df.columns,
        data_type=lambda name: F.lit(dtypes[name]),
        row_count="count(*)",
        null_count="count(*) - count({0})",
    ).selectExpr(
        "*", "coalesce(try_divide(100 * null_count, row_count), 0) AS null_pct"
    )


def numeric_profile(df: DataFrame, id_columns: Collection[str] = ()) -> DataFrame:
    """Return the min, max, mean, exact median and sample stddev of each non-ID numeric column."""
    columns = [name for name in numeric_columns(df) if name not in id_columns]
    if not columns:
        stat_fields = ", ".join(f"{name} double" for name in NUMERIC_STATS)
        return create_literal_table(
            df.sparkSession, [], f"column_name string, {stat_fields}"
        )
    medians = exact_medians(df, columns)
    return aggregate_per_column(
        df,
        columns,
        min_value="double(min({0}))",
        max_value="double(max({0}))",
        mean_value="avg(double({0}))",
        median_value=lambda name: F.lit(medians[name]).cast("double"),
        std_value="stddev_samp({0}) * int(min({0}) < max({0}))",
    )


def column_profile(
    df: DataFrame, id_columns: Collection[str] = (), top_n: int = 5
) -> DataFrame:
    """Return null and exact distinct counts per column, plus numeric statistics or top values."""
    counts = value_counts(df, df.columns)
    top_values = (
        _with_totals(get_top_values(counts, top_n), counts)
        .groupBy("column_name", "distinct_count")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(position, value, occurrences))) AS top_values"
            )
        )
    )
    return (
        null_profile(df)
        .drop("data_type")
        .join(top_values, "column_name", "left")
        .fillna(0, ["distinct_count"])
        .withColumn(
            "top_values",
            F.when(F.col("column_name").isin(text_columns(df)), F.col("top_values")),
        )
        .join(numeric_profile(df, id_columns), "column_name", "left")
    )


def approximate_profile(df: DataFrame) -> DataFrame:
    """Return exact null and approximate distinct counts per column. Only sketches are shuffled."""

    def build_partial_agg(name: str) -> Column:
        value = F.col(quoted(name))
        sketch = F.hll_sketch_agg(
            F.when(F.isnotnull(value), F.xxhash64(value)), SKETCH_PRECISION
        )
        counts = F.count("*").alias("n_rows"), F.count(value).alias("n_values")
        return F.struct(*counts, sketch.alias("sketch")).alias(name)

    return aggregate_per_column(
        group_by_shard(df).agg(*map(build_partial_agg, df.columns)),
        df.columns,
        row_count="nvl(sum({0}.n_rows), 0)",
        null_count="nvl(sum({0}.n_rows - {0}.n_values), 0)",
        distinct_estimate="hll_sketch_estimate(hll_union_agg({0}.sketch))",
    )


def get_top_values(counts: DataFrame, top_n: int) -> DataFrame:
    """Return each column's top ``value_counts`` rows with a ``position``; break ties by value."""
    # Spark applies the limit in every task before the shuffle, so no task sorts a whole column.
    window_spec = (
        "PARTITION BY column_name ORDER BY value IS NULL, occurrences DESC, value"
    )
    return (
        counts.withColumn("position", F.expr(f"row_number() OVER ({window_spec})"))
        .filter(f"position <= {top_n:d} AND value IS NOT NULL")
        .select("column_name", "position", "value", "occurrences")
    )


def _with_totals(top_values: DataFrame, counts: DataFrame) -> DataFrame:
    # Both sides of the join read every column of the counts, so Spark can compute them only once.
    totals = counts.groupBy("column_name").agg(
        *sql(
            "count_if(value IS NOT NULL AND occurrences > 0) AS distinct_count",
            "sum(if(value IS NULL, occurrences, 0)) AS null_count",
        )
    )
    return top_values.join(totals, "column_name")


def categorical_profile(df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the most frequent values of each text column, with its distinct and null counts."""
    counts = value_counts(df, text_columns(df))
    return _with_totals(get_top_values(counts, top_n), counts)


def duplicate_profile(df: DataFrame, id_columns: Collection[str] = ()) -> DataFrame:
    """Count duplicate rows beyond the first occurrence, ignoring ID columns. Returns one row."""
    compared_columns = [quoted(name) for name in df.columns if name not in id_columns]
    return (
        df.groupBy(*compared_columns)
        .agg(F.count("*").alias("_copies"))
        .selectExpr(
            "coalesce(sum(_copies), 0) AS row_count",
            "coalesce(sum(greatest(_copies - 1, 0)), 0) AS duplicate_count",
        )
        .selectExpr(
            "*",
            "coalesce(try_divide(100 * duplicate_count, row_count), 0) AS duplicate_pct",
        )
    )


def _build_findings(
    counts: DataFrame, issue: str, severity: str, threshold_pct: float
) -> DataFrame:
    """Build findings from ``column_name, affected_rows, row_count`` rows above the threshold."""
    return (
        counts.toDF("column_name", "affected_rows", "row_count")
        .selectExpr(
            f"'{issue}' AS issue",
            "column_name",
            f"'{severity}' AS severity",
            "affected_rows",
            "try_divide(100 * affected_rows, row_count) AS affected_pct",
        )
        .filter(f"affected_pct > {threshold_pct}")
    )


def _may_have_duplicates(
    df: DataFrame, id_columns: Collection[str], threshold_pct: float
) -> bool:
    """Pre-check the duplicate rate by shuffling only row hashes. Collisions can only inflate it."""
    hashes = df.select(
        F.xxhash64(*map(quoted, df.drop(*id_columns).columns)).alias("hash")
    )
    return duplicate_profile(hashes).first()["duplicate_pct"] > threshold_pct


def quality_issues(
    df: DataFrame,
    id_columns: Collection[str] = (),
    max_null_pct: float = 30,
    max_duplicate_pct: float = 5,
    *,
    nulls: DataFrame | None = None,
    duplicates: DataFrame | None = None,
) -> DataFrame:
    """Return one row per finding: a high null rate, a high duplicate rate or negative amounts.

    Pass the table's ``null_profile`` and ``duplicate_profile``, if available, to reuse them.
    """
    nulls = null_profile(df) if nulls is None else nulls
    null_counts = nulls.select("column_name", "null_count", "row_count")
    findings = [_build_findings(null_counts, "High nulls", "HIGH", max_null_pct)]

    if duplicates is None and _may_have_duplicates(df, id_columns, max_duplicate_pct):
        duplicates = duplicate_profile(df, id_columns)
    if duplicates is not None:
        duplicate_counts = duplicates.selectExpr(
            "'Full row'", "duplicate_count", "row_count"
        )
        findings.append(
            _build_findings(
                duplicate_counts, "High duplicates", "HIGH", max_duplicate_pct
            )
        )

    if amount_columns := [
        name for name in numeric_columns(df) if "amount" in name.lower()
    ]:
        negative_counts = aggregate_per_column(
            df, amount_columns, negatives="count_if({0} < 0)", rows="count(*)"
        )
        findings.append(_build_findings(negative_counts, "Invalid range", "MEDIUM", 0))
    return reduce(DataFrame.union, findings)
