"""Money arithmetic.

Amounts are dollars with cent precision, stored as doubles. A sum of doubles depends on the
partitioning, so amounts are summed as integer cents, which is exact and cheaper than decimals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, as_column

# ``sum_unrounded`` sums amounts of this magnitude or more as doubles to avoid 64-bit overflow.
_LARGEST_EXACT_AMOUNT = 1e12


def cents(amount: ColumnOrName) -> Column:
    """Convert dollars to integer cents."""
    return F.rint(as_column(amount) * 100).cast("bigint")


def cents_to_dollars(amount_in_cents: ColumnOrName) -> Column:
    """Convert cents to dollars as a double."""
    return F.try_divide(amount_in_cents, F.lit(100))


def cents_to_decimal_dollars(amount_in_cents: ColumnOrName) -> Column:
    """Cents as ``decimal(18,2)`` dollars, for stored summaries."""
    return (as_column(amount_in_cents).cast("decimal(20,0)") / 100).cast(
        "decimal(18,2)"
    )


def sum_cents(amount: ColumnOrName) -> Column:
    """Aggregate: return the sum in cents, or 0 for empty or all-null input."""
    return F.coalesce(F.sum(cents(amount)), F.lit(0))


def total(amount: ColumnOrName) -> Column:
    """Aggregate: return the exact sum in dollars, or 0 for empty or all-null input."""
    return cents_to_dollars(sum_cents(amount))


def sum_dollars_or_null(amount: ColumnOrName) -> Column:
    """Aggregate: return the exact sum in dollars, or null for empty or all-null input."""
    return cents_to_dollars(F.sum(cents(amount)))


def mean(amount: ColumnOrName) -> Column:
    """Aggregate: return the unrounded mean in dollars, or null for empty or all-null input."""
    return cents_to_dollars(
        F.try_divide(F.sum(cents(amount)), F.count(as_column(amount)))
    )


def sum_unrounded(amount: ColumnOrName) -> Column:
    """Aggregate: sum amounts that may have fractional cents; null for empty or all-null input.

    Whole cents are summed exactly, and only the remainders are summed as doubles.
    """
    amount = as_column(amount)
    whole_cents = F.when(
        F.abs(amount) < _LARGEST_EXACT_AMOUNT, cents(amount)
    ).otherwise(0)
    return cents_to_dollars(F.sum(whole_cents)) + F.sum(
        amount - cents_to_dollars(whole_cents)
    )


def _divide_decimal(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int
) -> Column:
    dtype = "decimal(19,0)"
    quotient = F.try_divide(
        as_column(numerator).cast(dtype), as_column(denominator).cast(dtype)
    )
    return F.round(quotient, places)


def divide_rounded(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int = 2
) -> Column:
    """Divide two integers using decimal arithmetic, rounding half away from zero."""
    return _divide_decimal(numerator, denominator, places).cast("double")


def rounded_average_dollars(
    amount_in_cents: ColumnOrName, count: ColumnOrName
) -> Column:
    """Divide cents by ``count`` and return dollars, rounded to the cent half away from zero."""
    return cents_to_dollars(divide_rounded(amount_in_cents, count, places=0))


def rounded_percent(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int = 2
) -> Column:
    """Return the exact ratio of two integers as a percentage, rounded half away from zero."""
    return (_divide_decimal(numerator, denominator, places + 2) * 100).cast("double")
