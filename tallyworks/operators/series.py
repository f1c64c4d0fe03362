"""Time series operators: gap filling, resampling, rolling aggregates and trends for many series.

A series has at most one row per day, so the size of a window partition is bounded by the number of
calendar days, regardless of the table size.
"""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyworks.functions import money
from tallyworks.functions.columns import ColumnOrName, as_column, quoted, sql
from tallyworks.functions.numeric import percent_change

Grain = Literal["day", "week", "month"]

_GRAIN_INTERVALS = {
    "day": "INTERVAL 1 DAY",
    "week": "INTERVAL 7 DAYS",
    "month": "INTERVAL 1 MONTH",
}


@dataclass(frozen=True)
class SeriesSpec:
    """The date column of a time series table and the key columns that identify each series."""

    time: str
    by: tuple[str, ...] = ()

    @property
    def in_order(self) -> WindowSpec:
        """A window partitioned by series and ordered by ascending date."""
        return Window.partitionBy(*self.by).orderBy(self.time)

    @property
    def age(self) -> Column:
        """The row number within a series by descending date; the latest row is 1."""
        return F.row_number().over(
            Window.partitionBy(*self.by).orderBy(F.desc(self.time))
        )

    def trailing(self, window_size: int) -> WindowSpec:
        """Return a window of ``window_size`` rows ending at the current row."""
        return self.in_order.rowsBetween(1 - window_size, Window.currentRow)

    def previous(self, expression: str) -> Column:
        """Return the previous non-null value of a SQL expression."""
        return F.expr(f"lag({expression}) IGNORE NULLS").over(self.in_order)

    def following(self, expression: str) -> Column:
        """Return the next non-null value of a SQL expression."""
        return F.expr(f"lead({expression}) IGNORE NULLS").over(self.in_order)


def rolling_mean(
    value: ColumnOrName, series: SeriesSpec, window_size: int, min_values: int = 1
) -> Column:
    """Return the mean of the last ``window_size`` rows if at least ``min_values`` are non-null."""
    window = series.trailing(window_size)
    mean = F.avg(value).over(window)
    return (
        mean
        if min_values <= 1
        else F.when(F.count(value).over(window) >= min_values, mean)
    )


def cumulative_sum(value: ColumnOrName, series: SeriesSpec) -> Column:
    """Return the running total. A null value yields null without resetting the total."""
    window = series.in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.when(F.isnotnull(value), F.sum(value).over(window))


def period_change(value: ColumnOrName, series: SeriesSpec) -> Column:
    """Return the percent change from the previous row; null for the first row and after a 0."""
    return percent_change(value, F.lag(value).over(series.in_order))


def nearest_known(column: str, series: SeriesSpec) -> Column:
    """Forward-fill nulls, then backward-fill any leading nulls."""
    quoted_name = quoted(column)
    return F.coalesce(
        quoted_name, series.previous(quoted_name), series.following(quoted_name)
    )


def interpolate_linear(column: str, series: SeriesSpec) -> Column:
    """Fill nulls by linear interpolation over calendar days.

    Leading nulls stay null, and trailing nulls are forward-filled.
    """
    value_expr = f"double({quoted(column)})"
    date_expr = f"if({value_expr} IS NULL, NULL, {quoted(series.time)})"
    prev_date = series.previous(date_expr)
    next_date = series.following(date_expr)
    prev_value = series.previous(value_expr)
    next_value = series.following(value_expr)
    weight = F.date_diff(series.time, prev_date) / F.date_diff(next_date, prev_date)
    return F.coalesce(
        F.expr(value_expr), prev_value + (next_value - prev_value) * weight, prev_value
    )


def complete_calendar(
    df: DataFrame, series: SeriesSpec, grain: Grain = "day"
) -> DataFrame:
    """Add a null row for each missing period within a series; flag existing rows as ``reported``.

    Weekly and monthly rows must be dated on the first day of their period.
    """
    time_col = quoted(series.time)
    value_cols = [
        quoted(name) for name in df.columns if name not in (*series.by, series.time)
    ]
    gap_end = F.coalesce(
        F.date_sub(F.lead(time_col).over(series.in_order), 1), time_col
    )
    return (
        df.withColumn("_until", gap_end)
        .selectExpr(
            "*",
            f"posexplode(sequence({time_col}, _until, {_GRAIN_INTERVALS[grain]})) AS (_gap, _day)",
        )
        .selectExpr(
            *series.by,
            f"_day AS {time_col}",
            "_gap = 0 AS reported",
            *(f"if(_gap = 0, {name}, NULL) AS {name}" for name in value_cols),
        )
    )


def fill_calendar_gaps(
    df: DataFrame, series: SeriesSpec, interpolated: tuple[str, ...] = ()
) -> DataFrame:
    """Add missing days and fill nulls by linear interpolation or by forward and backward fill."""
    value_cols = [name for name in df.columns if name not in (*series.by, series.time)]
    fill_exprs = {
        name: (interpolate_linear if name in interpolated else nearest_known)(
            name, series
        )
        for name in value_cols
    }
    return complete_calendar(df, series).withColumns(fill_exprs)


def resample(
    df: DataFrame, amount_col: str, series: SeriesSpec, grain: Grain
) -> DataFrame:
    """Aggregate amounts by series and period into ``period_end, total, count, mean, change_pct``.

    Weeks end on Sunday. Periods without rows are included, with a total and a count of 0.
    """
    day = F.to_date(series.time)
    period_spec = SeriesSpec("_start", series.by)
    totals_df = (
        df.filter(F.isnotnull(series.time))
        .groupBy(
            *series.by, (day if grain == "day" else F.trunc(day, grain)).alias("_start")
        )
        .agg(
            money.total(amount_col).alias("total"),
            F.count(as_column(amount_col)).alias("count"),
        )
    )
    return (
        complete_calendar(totals_df, period_spec, grain)
        .fillna(0, ["total", "count"])
        .select(
            *series.by,
            *sql(
                f"date(_start + {_GRAIN_INTERVALS[grain]}) - 1 AS period_end",
                "total",
                "count",
            ),
            F.try_divide("total", "count").alias("mean"),
            period_change("total", period_spec).alias("change_pct"),
        )
    )


def get_latest_rows(df: DataFrame, series: SeriesSpec, num_rows: int) -> DataFrame:
    """Return the latest ``num_rows`` rows of each series."""
    return (
        df.withColumn("_age", series.age).filter(f"_age <= {num_rows:d}").drop("_age")
    )


def summarize_trend(
    df: DataFrame, amount_col: str, series: SeriesSpec, window_size: int = 30
) -> DataFrame:
    """Summarize how the moving average of each series changed over its last ``window_size`` rows.

    Only the first and last moving averages of that range are computed. They use integer cents so
    that floating-point error never makes a flat series appear to rise.
    """
    first_avg_expr = f"""
        if(count(*) < {window_size:d}, max_by(_cents, _age),
           avg(_cents) FILTER (WHERE _age >= {window_size:d} AND _age < {2 * window_size:d}))
    """
    return (
        df.withColumns({"_cents": money.cents(amount_col), "_age": series.age})
        .groupBy(*series.by)
        .agg(
            *sql(
                "count(*) AS reports",
                f"{first_avg_expr} AS first",
                f"avg(_cents) FILTER (WHERE _age <= {window_size:d}) AS last",
                "stddev_samp(_cents) / 100 AS volatility",
                "coalesce(sum(_cents), 0) / 100 AS total",
            )
        )
        .selectExpr(
            *series.by,
            "reports",
            "first / 100 AS first_average",
            "last / 100 AS last_average",
            "if(last > first, 'up', 'down') AS direction",
            "try_divide(100 * (last - first), first) AS change_pct",
            "volatility",
            "total",
        )
    )
