"""Ratios, thresholds and binning. Division by zero returns null instead of raising an error."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, as_column

_FLOAT_TOLERANCE = 1e-12


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as an unrounded percentage of ``denominator``."""
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def percent_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percentage change from ``previous`` to ``current``."""
    return percent(as_column(current) - as_column(previous), previous)


def derive_rate(
    amount: ColumnOrName, base: ColumnOrName, per: int, places: int
) -> Column:
    """Compute ``amount`` for every ``per`` units of ``base``, rounding half to even.

    ``per=60`` on seconds gives a rate per minute, and ``per=100`` a percentage margin. Scaling is
    applied before the division so that floating-point error doesn't hide an exact tie.
    """
    scale = 10**places
    return F.rint(F.try_divide(as_column(amount) * float(per * scale), base)) / scale


def exceeds_threshold(score: ColumnOrName, threshold: float) -> Column:
    """Check whether a computed score is strictly above a threshold; false if the score is null.

    A score that mathematically equals the threshold may differ slightly in either direction,
    depending on summation order. Differences within the floating-point tolerance are ignored.
    """
    return F.coalesce(as_column(score) > threshold + _FLOAT_TOLERANCE, F.lit(False))


def clip(
    value: ColumnOrName, lower: float | None = None, upper: float | None = None
) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = as_column(value)
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def has_multiple_values(value: ColumnOrName) -> Column:
    """Aggregate: check whether there are at least two distinct values.

    Variance is unreliable here, as rounding can make it slightly positive for a constant column.
    """
    return F.min(value) < F.max(value)


def bin_fixed(
    value: ColumnOrName, edges: Sequence[float | None], labels: Sequence[str]
) -> Column:
    """Label a value by its right-closed bin ``(edges[i], edges[i + 1]]``; null if out of range."""
    if len(edges) != len(labels) + 1:
        raise ValueError(
            f"{len(labels)} labels need {len(labels) + 1} edges, not {len(edges)}"
        )
    value = as_column(value)
    binned = F.when(value <= edges[0], None)
    for upper, label in zip(edges[1:], labels):
        binned = binned.when(value <= upper, label)
    return binned
