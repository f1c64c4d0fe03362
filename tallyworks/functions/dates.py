"""Calendar arithmetic on dates and timezone-naive timestamps.

Values are never converted to timezone-aware timestamps, so results are independent of the session
time zone.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, as_column

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def moment(value: date | None, plus_days: int = 0) -> Column:
    """Build a date or timestamp literal that supports predicate pushdown; null for ``None``."""
    if value is None:
        return F.expr("CAST(NULL AS date)")
    sql_type = "TIMESTAMP_NTZ" if isinstance(value, datetime) else "DATE"
    return F.expr(f"{sql_type} '{value}' + INTERVAL '{plus_days:d}' DAY")


def current_timestamp_iso() -> Column:
    """Return the current UTC time as an ISO 8601 string literal, for report timestamps."""
    return F.lit(datetime.now(UTC).isoformat())


def day_name(weekday: ColumnOrName) -> Column:
    """Return the English name of a weekday, where Monday is 0."""
    return F.get(F.array(*map(F.lit, DAY_NAMES)), weekday)


def month_start(time: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.to_date(time), "month")


def week_end(time: ColumnOrName) -> Column:
    """Return the week-ending Sunday; a Sunday maps to itself."""
    return F.date_add(F.trunc(F.to_date(time), "week"), 6)


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count elapsed 24-hour periods, rounded down. ``date_diff`` counts calendar days instead."""
    elapsed = as_column(end).cast("timestamp_ntz") - as_column(start).cast(
        "timestamp_ntz"
    )
    truncated_days = F.extract(F.lit("DAY"), elapsed)
    return truncated_days - (elapsed < F.make_dt_interval(truncated_days)).cast("int")
