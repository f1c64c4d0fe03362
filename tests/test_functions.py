"""Tests for column expressions on hand-picked values. Malformed strings are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyworks.functions import dates, money, numeric, parsing, text
from tests.awkward_tables import DST_GAP_TIMESTAMP


@pytest.fixture
def check(table):
    def assert_cases(column_fn, cases, dtype="string"):
        results = table(f"x {dtype}", list(cases)).select("x", column_fn("x")).collect()
        assert dict(results) == cases

    return assert_cases


def test_parse_number(check):
    valid_cases = {"1.5": 1.5, " -2 ": -2, "+.5": 0.5, "3.": 3, "1E3": 1000}
    invalid_inputs = [
        "NaN",
        "Infinity",
        "1e999",
        "12d",
        "1,5",
        "$5",
        "",
        ".",
        "5\n",
        "１",
        None,
    ]
    check(parsing.parse_number, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_currency(check):
    valid_cases = {"$150.50": 150.5, "-$1,200.50": -1200.5, "\xa0$ 8\t": 8}
    check(
        parsing.parse_currency,
        valid_cases | dict.fromkeys(["($3)", "€4", "$", "NaN", None]),
    )


def test_parse_boolean_is_case_sensitive(check):
    check(
        parsing.parse_boolean,
        {"y": True, "1": True, "no": False, "Yes": None, None: None},
    )


def test_parse_date_requires_full_match_and_valid_date(check):
    valid_cases = {"2024-2-29": date(2024, 2, 29)}
    check(
        parsing.parse_date,
        valid_cases | dict.fromkeys(["2023-02-29", "2024-01-05 ", "2024", None]),
    )


def test_parse_timestamp_ignores_session_timezone(check):
    patterns = ["yyyy-M-d H:m:s", "d.M.yyyy HH:mm"]
    cases = {
        "2025-3-9 2:30:0": DST_GAP_TIMESTAMP,
        "9.3.2025 02:30": DST_GAP_TIMESTAMP,
        "soon": None,
    }
    check(lambda column: parsing.parse_timestamp(column, patterns), cases)


def test_special_characters_are_removed_not_transliterated(check):
    cases = {
        "São Paulo": "So Paulo",
        "Montréal": "Montral",
        "New-York!": "NewYork",
        None: None,
    }
    check(text.remove_special_chars, cases)


def test_cleaning_steps_apply_in_order(check):
    cases = {"\u3000B-2-B\n": "Business", " é x ": " x", "": "", None: None}
    check(
        lambda column: text.clean_text(
            column, remove_special=True, mapping={"b2b": "Business"}
        ),
        cases,
    )


def test_normalize_case_follows_unicode_rules(check):
    check(
        text.normalize_case,
        {word: word.lower() for word in ["TITLE", "İ", "ΟΔΟΣ", "ЖИ"]},
    )


def test_bins_are_right_inclusive(check):
    cases = {
        0.0: None,
        0.1: "low",
        2.0: "low",
        2.1: "high",
        10.0: "high",
        10.1: None,
        None: None,
    }
    check(
        lambda column: numeric.bin_fixed(column, [0, 2, 10], ["low", "high"]),
        cases,
        "double",
    )


def test_clip_preserves_nulls(check):
    check(
        lambda column: numeric.clip(column, 1, 5), {0: 1, 3: 3, 9: 5, None: None}, "int"
    )


def test_rates_round_half_to_even(check):
    cases = {480: 0.12, 160: 0.38, 12_000: 0.0, 0: None}
    check(
        lambda seconds: numeric.derive_rate(F.lit(1), seconds, per=60, places=2),
        cases,
        "int",
    )


def test_money_averages_round_half_away_from_zero(check):
    cases = {201: 1.01, -201: -1.01, 535: 2.68, None: None}
    check(lambda cents: money.rounded_average_dollars(cents, F.lit(2)), cases, "bigint")


def test_week_end_returns_sunday_on_or_after_date(check):
    sunday = date(2025, 1, 5)
    cases = {
        date(2024, 12, 30): sunday,
        sunday: sunday,
        date(2025, 1, 6): date(2025, 1, 12),
    }
    check(dates.week_end, cases, "date")


def test_whole_days_between_counts_24_hour_periods(check):
    now = dates.moment(datetime(2025, 3, 10, 2))
    cases = {
        DST_GAP_TIMESTAMP: 0,
        datetime(2025, 3, 8, 2): 2,
        datetime(2025, 3, 10, 3): -1,
    }
    check(lambda column: dates.whole_days_between(column, now), cases, "timestamp_ntz")


@pytest.mark.parametrize("partitions", [1, 7])
def test_money_totals_are_exact_regardless_of_partitioning(table, partitions):
    amounts = table("x double", [0.1] * 30 + [1e9, -1e9]).repartition(partitions)
    assert tuple(amounts.agg(money.total("x"), money.sum_unrounded("x")).first()) == (
        3.0,
        3.0,
    )


def test_sum_unrounded_preserves_fractional_cents_and_large_amounts(table):
    amounts = table(
        "g int, x double", [(1, 0.001), (1, 1.0), (2, 1e300), (2, 1.0), (3, None)]
    )
    totals = dict(amounts.groupBy("g").agg(money.sum_unrounded("x")).collect())
    assert totals == {1: pytest.approx(1.001), 2: 1e300, 3: None}


def test_formats_currency_counts_and_percentages(check):
    check(
        text.format_dollars, {1200.5: "$1,200.50", -3.0: "-$3.00", None: None}, "double"
    )
    check(text.format_count, {12345.0: "12,345"}, "double")
    check(text.format_share, {0.0425: "4.25%"}, "double")
