"""Row filters for valid transactions, dashboard facets and trailing time windows."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import as_column, text_columns
from tallyworks.functions.dates import moment, month_start
from tallyworks.functions.numeric import zero_if_null
from tallyworks.functions.parsing import null_if_missing, parse_number

# Sentinel value that disables filtering on a facet.
SELECT_ALL = "All"


def validate_transactions(
    raw_df: DataFrame, passthrough_columns: Collection[str] = ("source_file",)
) -> DataFrame:
    """Parse a raw sales feed and add each row's ``outcome``: ``clean`` or the rejection reason."""
    string_columns = [
        name for name in text_columns(raw_df) if name not in passthrough_columns
    ]
    parsed_columns = {name: null_if_missing(name) for name in string_columns}
    parsed_columns["amount"] = parse_number(F.expr("string(amount)"))
    return raw_df.withColumns(parsed_columns).selectExpr(
        "*",
        """CASE WHEN customer_id IS NULL THEN 'no_customer'
                WHEN amount > 0 THEN 'clean'
                WHEN amount IS NULL THEN 'bad_amount'
                ELSE 'not_positive' END AS outcome""",
    )


def clean_transactions(raw_df: DataFrame) -> DataFrame:
    """Return the rows of a raw sales feed that have a customer id and a positive amount."""
    return validate_transactions(raw_df).filter("outcome = 'clean'").drop("outcome")


@dataclass(frozen=True)
class Facets:
    """Dashboard filter criteria. Bounds are inclusive, and unset fields apply no filter."""

    first_day: date | None = None
    last_day: date | None = None
    min_amount: float | None = None
    max_amount: float | None = None
    one_of: Mapping[str, Collection[str] | None] = field(default_factory=dict)


def filter_facets(
    df: DataFrame,
    facets: Facets,
    time: str = "transaction_date",
    amount: str = "amount",
) -> DataFrame:
    """Apply the facet filters, including all of ``last_day`` and treating null amounts as 0."""
    if facets.first_day is not None:
        df = df.filter(as_column(time) >= moment(facets.first_day))
    if facets.last_day is not None:
        df = df.filter(as_column(time) < moment(facets.last_day, 1))
    if facets.min_amount is not None:
        df = df.filter(zero_if_null(as_column(amount)) >= facets.min_amount)
    if facets.max_amount is not None:
        df = df.filter(zero_if_null(as_column(amount)) <= facets.max_amount)
    for name, selected_values in facets.one_of.items():
        if selected_values and SELECT_ALL not in selected_values:
            df = df.filter(as_column(name).isin(*selected_values))
    return df


def latest(df: DataFrame, time: str) -> date | None:
    """Return the maximum of the ``time`` column, which reports use as their reference time.

    It is collected eagerly so that date bounds become literals, enabling file and partition pruning.
    """
    return df.agg(F.max(as_column(time))).first()[0]


def filter_trailing_window(
    df: DataFrame, time: str, days: int, as_of: date | None = None
) -> DataFrame:
    """Return the rows in ``(as_of - days, as_of]``. ``as_of`` defaults to the latest timestamp."""
    as_of = as_of or latest(df, time)
    return df.filter(
        (as_column(time) > moment(as_of, -days)) & (as_column(time) <= moment(as_of))
    )


def filter_recent_months(df: DataFrame, time: str, months: int = 12) -> DataFrame:
    """Return the rows in the latest calendar month and the ``months`` full months before it."""
    return df.filter(
        as_column(time) >= F.add_months(month_start(moment(latest(df, time))), -months)
    )
