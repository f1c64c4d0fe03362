"""Check that two-level sketch merging keeps counts exact and approximation errors small."""

import pytest

from tallyworks.operators.activity import approximate_active_users
from tallyworks.operators.ordering import _with_range_bucket
from tallyworks.operators.profiling import approximate_profile
from tallyworks.operators.quantiles import approximate_quantiles
from tallyworks.operators.skew import find_hot_keys
from tallyworks.sources.tables import load_table

ROWS = 600_000
QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


@pytest.fixture
def numbers(spark, monkeypatch):
    """Return a range with more partitions than merge groups, so both levels merge sketches."""
    monkeypatch.setattr("tallyworks.operators.skew._SKETCH_SHARES", 3)
    return spark.range(ROWS, numPartitions=12)


def test_quantiles_are_accurate_for_groups_exceeding_sketch_size(numbers):
    df = numbers.selectExpr("id % 2 AS half", "id DIV 2 AS position")
    rows = approximate_quantiles(df, "position", QUANTILES, ["half"]).collect()
    assert len(rows) == 2
    for row in rows:
        assert (row.n, row.min_position, row.max_position) == (
            ROWS // 2,
            0,
            ROWS // 2 - 1,
        )
        assert {name: row[name] / row.n for name in QUANTILES} == pytest.approx(
            QUANTILES, abs=1e-3
        )


def test_quantiles_of_empty_input_are_null(numbers):
    (row,) = approximate_quantiles(numbers.filter("id < 0"), "id", QUANTILES).collect()
    assert tuple(row) == (0, *[None] * 5)


def test_unachievable_rank_error_is_rejected(numbers):
    with pytest.raises(ValueError, match="rank error"):
        approximate_quantiles(numbers, "id", QUANTILES, rank_error=1e-6)


def test_distinct_estimates_do_not_double_count_across_sketches(numbers):
    (row,) = approximate_profile(
        numbers.selectExpr("nullif(id % 50000, 0) AS `a.b`")
    ).collect()
    assert (row.column_name, row.row_count, row.null_count) == ("a.b", ROWS, 12)
    assert row.distinct_estimate == pytest.approx(50_000, rel=0.05)
    logins_df = numbers.selectExpr(
        "id % 50000 AS user_id", "DATE'2024-01-01' AS login_date"
    )
    (daily_row,) = approximate_active_users(
        logins_df, "user_id", "login_date"
    ).collect()
    assert daily_row.events == ROWS and daily_row.users_1d == pytest.approx(
        50_000, rel=0.05
    )


def test_hot_keys_are_detected_within_and_across_partitions(numbers):
    key_expr = (
        f"CASE WHEN id < {ROWS // 12} THEN -1 WHEN id % 3 = 0 THEN -2 ELSE id END AS k"
    )
    hot_keys = find_hot_keys(numbers.selectExpr(key_expr), "k")
    assert hot_keys == pytest.approx({-1: 1 / 12, -2: 11 / 36}, abs=0.01)
    assert find_hot_keys(numbers.selectExpr("'only' AS k"), "k") == {"only": 1.0}


@pytest.mark.parametrize("order", ["id", "xxhash64(id)"])
def test_range_buckets_are_balanced_for_sorted_and_unsorted_input(numbers, order):
    bucketed_df = _with_range_bucket(numbers.selectExpr(f"{order} AS n"), "n")
    sizes = [size for _, size in bucketed_df.groupBy("_slice").count().collect()]
    assert len(sizes) >= 30 and max(sizes) < 2 * ROWS / len(sizes)


def test_scan_is_pruned_and_not_coalesced(spark, sample_dir, capsys):
    payments_df = load_table(spark, sample_dir, "payments")
    approximate_quantiles(payments_df, "amount", QUANTILES, ["product"]).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "PushedFilters: [IsNotNull(amount)]" in plan and "Coalesce" not in plan
    assert "ReadSchema: struct<amount:double,product:string>" in plan
