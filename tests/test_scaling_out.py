"""Tests for the correctness and partition balance of skew and global ordering operators."""

import re
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyworks.operators import correlation
from tallyworks.operators.ordering import (
    forward_fill,
    with_running_totals,
    with_row_number,
)
from tallyworks.operators.quantiles import exact_quantiles, grouped_quantiles
from tallyworks.operators.skew import (
    find_hot_keys,
    join_aggregate,
    salted_join,
    ensure_parallelism,
)
from tallyworks.plans.kpis.revenue_breakdowns import (
    revenue_mix,
    segment_transaction_metrics,
)
from tallyworks.plans.monitoring import outlets
from tallyworks.plans.orders.listings import orders_with_customers
from tallyworks.plans.quality.profiles import categorical_profile
from tallyworks.sources.tables import load_table
from tests.comparing import assert_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

ROWS = 24_000


def get_max_partition_fraction(df):
    sizes = df.groupBy(F.spark_partition_id()).count().collect()
    return max(size for _, size in sizes) / sum(size for _, size in sizes)


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def many_tasks(configured):
    with configured({"spark.sql.shuffle.partitions": "24"}):
        yield


@pytest.mark.parametrize(
    "how", ["inner", "left", "right", "full", "left_semi", "left_anti"]
)
def test_salted_join_matches_unsalted_join(table, how):
    keys = ["hot"] * 40 + ["hot orphan"] * 30 + [None] * 20 + list("abcdef")
    fact_df = table(
        "k string, n int", [(key, n % 3) for n, key in enumerate(keys)]
    ).repartition(3)
    dim_df = table(
        "k string, v int", [("hot", 1), ("hot", 2), ("a", 3), ("idle", 4), (None, 5)]
    )
    assert_rows(
        salted_join(fact_df, dim_df, "k", how), fact_df.join(dim_df, "k", how).collect()
    )


@pytest.mark.parametrize("heavy", ["0", "NULL"])
@pytest.mark.parametrize(
    "detail, splits",
    [pytest.param("id", 1, id="one split"), pytest.param("0", 24, id="copies")],
)
def test_salting_spreads_hot_key_across_partitions(
    spark, many_tasks, heavy, detail, splits
):
    df = spark.range(ROWS, numPartitions=splits)
    fact_df = df.selectExpr(f"if(id % 3 = 0, {heavy}, id) AS id", f"{detail} AS detail")
    dim_df = spark.range(ROWS)
    assert get_max_partition_fraction(fact_df.join(dim_df, "id", "full")) > 0.25
    assert get_max_partition_fraction(salted_join(fact_df, dim_df, "id", "full")) < 0.12


def test_small_aggregate_is_broadcast(spark, configured, capsys):
    fact_df = spark.range(10 * ROWS).selectExpr("id % 3 AS k")
    with configured({"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        joined_df = join_aggregate(fact_df, fact_df.groupBy("k").count(), "k")
        assert "hashpartitioning" not in get_query_plan(joined_df, capsys)
        assert_rows(joined_df.distinct(), [(k, 10 * ROWS // 3) for k in range(3)])


def test_find_hot_keys_returns_only_skewed_keys(spark):
    hot_keys = find_hot_keys(
        spark.range(ROWS).selectExpr("if(id % 3 = 0, -1, id) AS k"), "k"
    )
    assert hot_keys == {-1: pytest.approx(1 / 3, abs=0.01)}
    assert (
        find_hot_keys(spark.range(ROWS), "id")
        == find_hot_keys(spark.range(0), "id")
        == {}
    )


def test_ensure_parallelism_repartitions_only_small_tables(spark, configured):
    df = spark.range(ROWS * spark.sparkContext.defaultParallelism, numPartitions=1)
    assert (
        ensure_parallelism(df, "id").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    with configured({"spark.sql.files.maxPartitionBytes": "100"}):
        assert ensure_parallelism(df, "id") is df


def test_row_numbering_spreads_skewed_value_across_partitions(spark, many_tasks):
    df = spark.range(ROWS).selectExpr("id", "if(id % 3 = 0, 7, hash(id) % 500) AS v")
    ranked_df = with_row_number(df, [F.desc("v"), "id"], total="n")
    sorted_rows = sorted(df.collect(), key=lambda row: (-row.v, row.id))
    assert_rows(
        ranked_df, [(*row, rank, ROWS) for rank, row in enumerate(sorted_rows, start=1)]
    )
    assert get_max_partition_fraction(ranked_df) < 0.12


def test_forward_fill_spans_all_null_range_buckets(spark, many_tasks):
    df = spark.range(ROWS).selectExpr(
        "id * id AS n", "if(id IN (5, 20000), id, NULL) AS v"
    )
    filled_df = forward_fill(df, ["v"], "n")
    expected = (None if n < 5 else 5 if n < 20000 else 20000 for n in range(ROWS))
    assert_rows(filled_df, [(n * n, value) for n, value in enumerate(expected)])
    assert get_max_partition_fraction(filled_df.checkpoint()) < 0.25


def test_forward_fill_and_running_totals_are_computed_per_group(table):
    days = [date(2025, 1, 1) + timedelta(n) for n in range(30)]
    groups = ["a", None, "a", "b", "a"] * 6
    values = [n if n % 4 == 1 else None for n in range(30)]
    df = table("g string, day date, v long", list(zip(groups, days, values)))
    windows = [
        [value for key, value in zip(groups, values[: n + 1]) if key == group and value]
        for n, group in enumerate(groups)
    ]
    last_values = [window[-1] if window else None for window in windows]
    sums = [sum(window) or None for window in windows]
    assert_rows(forward_fill(df, ["v"], "day", ["g"]), zip(groups, days, last_values))
    assert_rows(
        with_running_totals(df, {"sum": "v"}, "day", ["g"]),
        zip(groups, days, values, sums),
    )


def test_quantiles_are_exact_across_distributions(spark):
    rng = np.random.default_rng(2)
    columns = {
        "skewed": rng.lognormal(5, 3, ROWS),
        "around zero": rng.normal(0, 1e-9, ROWS),
        "narrow": 1e9 + rng.random(ROWS) * 1e-3,
        "nested.clusters": 1 + 10.0 ** -rng.integers(3, 15, ROWS) * rng.random(ROWS),
        "mostly tied": np.where(rng.random(ROWS) < 0.6, 0, rng.integers(-5, 5, ROWS)),
        "empty": np.full(ROWS, np.nan),
    }
    probs = [0, 0.25, 0.5, 0.99, 1]
    actual = exact_quantiles(
        spark.createDataFrame(pd.DataFrame(columns)), list(columns), probs
    )
    assert actual.pop("empty") == [None] * len(probs)
    for name, quantiles in actual.items():
        assert quantiles == pytest.approx(
            np.quantile(columns[name], probs), rel=1e-13, abs=0
        )


def test_grouped_quantiles_are_exact(table):
    rng = np.random.default_rng(3)
    groups = {
        "big": rng.integers(0, 90, 1001),
        None: rng.random(10),
        "single": np.array([4]),
    }
    rows = [
        (group, float(value)) for group, values in groups.items() for value in values
    ]
    result_df = grouped_quantiles(
        table("g string, v double", rows), "v", {"a": 0.1, "b": 0.75}, ["g"]
    )
    assert_rows(
        result_df,
        [(g, *np.quantile(values, [0.1, 0.75])) for g, values in groups.items()],
    )


def test_spearman_matches_pandas_without_broadcast(spark, monkeypatch, capsys):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame({"a": rng.integers(0, 2, 300), "b": rng.random(300)})
    pdf["c"] = (pdf.a + pdf.b).round(1).where(rng.random(300) < 0.8)
    monkeypatch.setattr(correlation, "MAX_BROADCAST_RANKS", 0)
    matrix_df = correlation.spearman_matrix(spark.createDataFrame(pdf), list(pdf))
    pivoted_df = correlation.pivot_correlation_matrix(matrix_df, list(pdf), "spearman")
    assert_rows(pivoted_df, pdf.corr("spearman").itertuples())
    assert "Broadcast" not in get_query_plan(matrix_df, capsys)


def test_date_filters_are_pushed_down_and_columns_pruned(spark, sample_dir, capsys):
    plan = get_query_plan(revenue_mix(spark, sample_dir), capsys)
    assert re.search(r"PushedFilters: .*GreaterThan\(transaction_date", plan)
    assert "error_message" not in plan
    plan = get_query_plan(orders_with_customers(spark, sample_dir), capsys)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(order_date,2024-01-01", plan
    )
    assert "order_status" not in plan


def test_top_values_are_limited_before_shuffle(spark, sample_dir, capsys):
    plan = get_query_plan(categorical_profile(spark, sample_dir), capsys)
    assert re.search(r"row_number\(\), 5, Partial", plan)


@pytest.mark.parametrize(
    "job", ["rolling_revenue", "fill_series_gaps", "series_anomalies"]
)
def test_outlet_series_are_shuffled_once(spark, sample_dir, capsys, job):
    plan = get_query_plan(getattr(outlets, job)(spark, sample_dir), capsys)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1


def test_inner_join_pushes_not_null_filter_to_both_scans(spark, sample_dir, capsys):
    tables = (
        load_table(spark, sample_dir, name) for name in ("payments", "crm_customers")
    )
    salted_df = salted_join(*tables, "customer_id", hot={1: 0.3})
    for df in (salted_df, segment_transaction_metrics(spark, sample_dir)):
        filters = re.findall(
            r"PushedFilters: .*IsNotNull\(customer_id", get_query_plan(df, capsys)
        )
        assert len(filters) == 2
