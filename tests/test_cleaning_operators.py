"""Tests for type conversion, imputation, deduplication, validation and outliers on synthetic data."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyworks.errors import CheckFailed
from tallyworks.functions.parsing import parse_currency
from tallyworks.operators import (
    conversion,
    duplicates,
    missing,
    outliers,
    profiling,
    validation,
)
from tallyworks.operators.filters import (
    Facets,
    clean_transactions,
    filter_facets,
    filter_trailing_window,
)
from tallyworks.operators.ranking import with_row_rank
from tallyworks.operators.revenue import segment_revenue
from tallyworks.operators.scaling import minmax_scale, zscore_scale
from tallyworks.operators.strings import strip_strings
from tests.comparing import assert_rows

LOADED_AT = datetime(2025, 3, 1, 8)


def test_typed_sales_are_cleaned_and_aggregated(table):
    sales = table(
        "customer_id string, order_id string, amount double, segment string",
        [
            ("a", "1", 1500.0, "Big"),
            ("b", None, 150.0, "Big"),
            (None, "3", 9.0, "Big"),
            ("c", "4", -5.0, "Small"),
            ("d", "5", float("nan"), "Small"),
            ("e", "6", 1e-5, None),
        ],
    )
    assert clean_transactions(sales).count() == 3
    assert_rows(segment_revenue(clean_transactions(sales)), [("Big", 1650, 1, 825)])


def test_facet_filters_are_inclusive_and_optional(table):
    payments = table(
        "n int, transaction_date timestamp_ntz, amount double, kind string",
        [
            (1, datetime(2025, 1, 31, 23, 59, 59, 999999), 10.5, "a"),
            (2, datetime(2025, 2, 1), None, "b"),
            (3, None, 11.0, None),
        ],
    )

    def get_filtered_ids(**facets):
        return sorted(
            row.n for row in filter_facets(payments, Facets(**facets)).collect()
        )

    assert get_filtered_ids() == get_filtered_ids(one_of={"kind": ["All"]}) == [1, 2, 3]
    assert (
        get_filtered_ids(last_day=date(2025, 1, 31))
        == get_filtered_ids(one_of={"kind": ["a"]})
        == [1]
    )
    assert get_filtered_ids(min_amount=0, max_amount=10.5) == [1, 2]


def test_trailing_window_excludes_start_date(table):
    df = table("day date", [date(2025, 1, n) for n in range(1, 6)])
    filtered_df = filter_trailing_window(df, "day", 2, as_of=date(2025, 1, 4))
    assert_rows(filtered_df, [(date(2025, 1, 3),), (date(2025, 1, 4),)])


def test_strict_cast_skips_missing_columns_and_raises_on_invalid_values(table):
    types = {"n": "int", "absent": "date"}
    assert_rows(
        conversion.cast_columns(table("n string", ["1", None]), types), [(1,), (None,)]
    )
    with pytest.raises(Exception, match="cannot convert n: one"):
        conversion.cast_columns(table("n string", ["one"]), types).collect()


def test_invalid_timestamps_raise_if_strict_and_become_null_otherwise(table):
    df = table("at string", ["2025-1-15 14:30:45", "15 January"])
    lenient_df = conversion.parse_timestamps(df, ["at"], strict=False)
    assert_rows(lenient_df, [(datetime(2025, 1, 15, 14, 30, 45),), (None,)])
    with pytest.raises(Exception, match="15 January"):
        conversion.parse_timestamps(df, ["at"], ["yyyy-M-d H:m:s"]).collect()


def test_parse_booleans_returns_null_for_missing_or_invalid_values(table):
    rows = [(2.0, "y"), (0.0, "no"), (float("nan"), "?"), (None, None)]
    df = table("n double, word string", rows)
    expected = [(True, True), (False, False), (None, None), (None, None)]
    assert_rows(conversion.parse_booleans(df, ["n", "word"]), expected)


def test_conversion_audit_counts_only_new_nulls(table):
    df = table("id int, amount string", [(1, "$1.50"), (2, "free"), (3, None)])
    audit = conversion.conversion_audit(df, {"amount": parse_currency})
    assert_rows(
        audit, [("id", "int", "int", False, 0), ("amount", "string", "double", True, 1)]
    )


def test_conform_columns_applies_defaults_only_to_missing_columns(table):
    df = table("extra int, b string, id int", [(0, None, 1)])
    target_schema = {"id": "bigint", "a": "double", "b": "string", "c": "date"}
    conformed_df = conversion.conform_columns(
        df, target_schema, {"a": F.col("id"), "b": F.lit("unused")}
    )
    assert conformed_df.dtypes == list(target_schema.items())
    assert_rows(conformed_df, [(1, 1, None, None)])


def test_standardize_schema_maps_columns_by_name_and_type(table):
    df = table(
        "Market string, `Order Time` string, Total double, `user.name` string",
        [("North", "2024-05-01 10:00", 2.5, "ann"), (None, "soon", None, None)],
    )
    assert_rows(
        conversion.standardize_schema(df, LOADED_AT, ["Total"]),
        [(datetime(2024, 5, 1, 10), 2.5, "North", "ann"), (LOADED_AT, 0, None, None)],
    )


def test_standardize_schema_uses_defaults_for_missing_columns(table):
    standardized_df = conversion.standardize_schema(
        table("x int", [9, 4]), LOADED_AT, ["x"]
    )
    expected = [
        (LOADED_AT, 4, "General", "CUST_0001"),
        (LOADED_AT, 9, "General", "CUST_0002"),
    ]
    assert_rows(standardized_df, expected)


@pytest.fixture
def gappy(table):
    return table(
        "id int, email string, amount long, kind string, seen int",
        [
            (1, "a", 100, "B", None),
            (2, "b", 250, "A", 7),
            (3, "c", 101, None, None),
            (4, "d", None, None, None),
            (5, None, 201, "C", 9),
        ],
    )


def test_imputes_median_mean_and_mode(gappy):
    def get_imputed_value(df, column):
        return df.filter("id = 4").first()[column]

    assert (
        get_imputed_value(missing.impute_mean_median(gappy, ["amount"]), "amount")
        == 151
    )
    assert (
        get_imputed_value(
            missing.impute_mean_median(gappy, ["amount"], "mean"), "amount"
        )
        == 163
    )
    assert get_imputed_value(missing.impute_mode(gappy, ["kind"]), "kind") == "A"


def test_imputation_audit_compares_against_original_input(gappy):
    strategies = {
        "email": "drop_rows",
        "amount": "median",
        "kind": "mode",
        "seen": "forward_fill",
    }
    assert_rows(
        missing.imputation_audit(
            gappy, missing.impute(gappy, strategies, order_by="id")
        ),
        [
            ("email", "drop_rows", None, 1, 0, 1),
            ("amount", "median", "101.0", 1, 0, 1),
            ("kind", "mode", "A", 2, 0, 1),
            ("seen", "forward_fill", None, 3, 1, 1),
        ],
    )


@pytest.mark.parametrize("strategy", ["guess", "forward_fill"])
def test_impute_rejects_unknown_or_misconfigured_strategy(gappy, strategy):
    with pytest.raises(ValueError):
        missing.impute(gappy, {"seen": strategy})


@pytest.fixture
def repeated(table):
    keys = ["a", "a", None, None, None, ""]
    statuses = ["x", "x", None, "y", "z", "x"]
    return table(
        "id int, key string, `the.status` string",
        list(zip(range(1, 7), keys, statuses)),
    )


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.mark.parametrize("keep, copy", [("first", [1]), ("last", [2]), ("none", [])])
def test_drops_exact_duplicates(repeated, keep, copy):
    assert ids(duplicates.drop_exact_duplicates(repeated, keep, "id")) == [
        *copy,
        3,
        4,
        5,
        6,
    ]


@pytest.mark.parametrize(
    "keep, kept",
    [("most_complete", [1, 4, 6]), ("first", [1, 3, 6]), ("last", [2, 5, 6])],
)
def test_deduplication_treats_null_keys_as_equal(repeated, keep, kept):
    assert ids(duplicates.drop_key_duplicates(repeated, ["key"], "id", keep)) == kept
    assert ids(duplicates.find_key_duplicates(repeated, ["key"])) == [1, 2, 3, 4, 5]


def test_finds_removed_duplicates_without_id_column(repeated):
    df = repeated.drop("id")
    removed_df = duplicates.find_removed_rows(df, duplicates.drop_exact_duplicates(df))
    assert_rows(removed_df, [("a", "x")])


def test_column_profile_handles_dots_and_quotes_in_names(table):
    df = strip_strings(
        table("`a.b` string, `it's {0}` double", [(" x", 0.0), ("x", -0.0)])
    )
    profile = profiling.column_profile(df).select(
        "column_name", "distinct_count", "median_value"
    )
    assert_rows(profile, [("a.b", 1, None), ("it's {0}", 1, 0)])


def test_quality_thresholds_are_exclusive(table):
    def get_issues(null_count):
        df = table(
            "id int, amount int",
            [(n, None if n < null_count else n) for n in range(10)],
        )
        return [row.issue for row in profiling.quality_issues(df).collect()]

    assert (get_issues(3), get_issues(4)) == ([], ["High nulls"])


def test_validate_dataset_reports_failure_details(table):
    df = table("amount string, note string", [("1", None), ("x", None)])
    assert_rows(
        validation.validate_dataset(df, ["amount", "date"], min_rows=2),
        [
            ("required_columns", False, "missing: date"),
            ("numeric_amounts", False, "not numbers: 1"),
            ("enough_rows", True, "rows: 2"),
            ("no_empty_columns", False, "empty: note"),
        ],
    )


def test_validate_schema_reports_status_per_column(table):
    schema = "id int, born string, seen string, n double, x int"
    df = table(schema, [(1, "2020-01-01", "?", 1.0, 1)])
    expected_types = {
        "id": "integer",
        "born": "date",
        "seen": "date",
        "n": "integer",
        "email": "text",
    }
    statuses = validation.validate_schema(df, expected_types).select(
        "column_name", "status"
    )
    assert dict(statuses.collect()) == {
        "id": "ok",
        "born": "ok",
        "seen": "bad_values",
        "n": "wrong_type",
        "email": "missing",
        "x": "extra",
    }


def test_failed_result_checks_raise(table):
    rules = {"in_range": validation.check_range("pct", 0, 100)}
    validation.assert_checks_passed(
        validation.check_result(table("pct int", [0, 100]), "funnel", rules)
    )
    for rows, expected_error in [
        ([], "not_empty"),
        ([None], "no_nulls"),
        ([101], "funnel: in_range"),
    ]:
        checks = validation.check_result(table("pct int", rows), "funnel", rules)
        with pytest.raises(CheckFailed, match=expected_error):
            validation.assert_checks_passed(checks)


def test_missing_or_out_of_tolerance_metrics_fail_reconciliation(table):
    schema = "metric string, value double"
    published_df = table(
        schema, [("close", 1000.0), ("off", 20.0), ("zero", 0.0), ("lost", 1.0)]
    )
    reference_df = table(schema, [("close", 1001.0), ("off", 21.0), ("zero", 2.0)])
    tolerances = {"close": 0.1, "off": 0.0, "zero": 50.0, "lost": 0.0}
    comparison = validation.reconcile_metrics(published_df, reference_df, tolerances)
    assert_rows(
        comparison.select("pct_difference", "status"),
        [(0.1, "PASS"), (5, "FAIL"), (100, "FAIL"), (None, "FAIL")],
    )


def test_mismatched_totals_raise(table):
    with pytest.raises(CheckFailed, match="summary"):
        validation.assert_same_totals(
            "summary", table("n int", [1]), table("n int", [2])
        )


def test_iqr_bounds_are_inclusive(table):
    df = table("x double", [0.1, 0.1, 0.2, 0.3, 0.6, None])
    bounds = outliers.compute_iqr_bounds(df, ["x"])["x"]
    assert bounds == (-0.2, 0.6)
    assert outliers.remove_outliers(df, "x", bounds).count() == 6


def test_zscore_at_threshold_is_not_flagged(table):
    scored_df = outliers.flag_zscore_outliers(
        table("x double", [0.1] * 9 + [1000.7]), "x"
    )
    assert_rows(scored_df.filter("x > 1"), [(1000.7, 3, False)])


def test_minmax_scaling_and_descending_rank(table):
    df = table("id int, x int", list(enumerate([100, 500, 250, 1000, 150])))
    ranked_rows = (
        minmax_scale(with_row_rank(df, "x", "id"), "x").orderBy("id").collect()
    )
    assert [row.x_rank for row in ranked_rows] == [5, 2, 3, 1, 4]
    assert (ranked_rows[0].x_normalized, ranked_rows[3].x_normalized) == (0, 1)


def test_scaling_constant_column_returns_null(table):
    df = table("x double", [0.1] * 21).repartition(4)
    assert_rows(
        zscore_scale(minmax_scale(df, "x"), "x").distinct(), [(0.1, None, None)]
    )
