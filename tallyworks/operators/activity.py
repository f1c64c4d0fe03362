"""Customer and user activity metrics by hour, day and month."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions import money
from tallyworks.functions.columns import as_column, sql
from tallyworks.functions.dates import DAY_NAMES, day_name, moment, month_start
from tallyworks.operators.filters import latest
from tallyworks.operators.profiling import SKETCH_PRECISION
from tallyworks.operators.series import SeriesSpec, complete_calendar
from tallyworks.operators.skew import group_by_shard
from tallyworks.sources.schemas import SUCCEEDED


def monthly_active_users(payments: DataFrame, segments: Mapping[str, str]) -> DataFrame:
    """Count distinct customers per month, overall and by segment.

    ``segments`` maps each output column name to a ``customer_type`` value.
    """
    segment_flags = (
        F.bool_or(F.col("customer_type") == label).alias(name)
        for name, label in segments.items()
    )
    return (
        payments.filter("transaction_date IS NOT NULL")
        .groupBy(month_start("transaction_date").alias("month"), "customer_id")
        .agg(F.isnotnull("customer_id").alias("known"), *segment_flags)
        .groupBy("month")
        .agg(
            F.count_if("known").alias("active_users"),
            *(
                F.count_if(F.col("known") & as_column(name)).alias(name)
                for name in segments
            ),
        )
    )


def daily_totals(payments: DataFrame) -> DataFrame:
    """Aggregate revenue and distinct customers for each day with payments, regardless of status."""
    return (
        payments.filter("transaction_date IS NOT NULL")
        .groupBy(F.to_date("transaction_date").alias("day"))
        .agg(
            money.total("amount").alias("revenue"),
            F.count_distinct("customer_id").alias("active_customers"),
        )
    )


def daily_activity(
    payments: DataFrame, as_of_date: date | None = None, days: int = 30
) -> DataFrame:
    """Return daily totals of successful payments for the last ``days`` calendar days.

    Days with no activity are included.
    """
    last_day = F.to_date(moment(as_of_date or latest(payments, "transaction_date")))
    first_day = F.date_sub(last_day, days - 1)
    timestamp = F.col("transaction_date")
    successful_df = payments.filter(SUCCEEDED).filter(
        (timestamp >= first_day) & (timestamp < F.date_add(last_day, 1))
    )
    date_range = F.sequence(first_day, last_day).cast("array<timestamp_ntz>")
    calendar_df = payments.sparkSession.tvf.explode(date_range).toDF("transaction_date")
    return daily_totals(
        successful_df.unionByName(calendar_df, allowMissingColumns=True)
    )


def activity_by_day_hour(
    df: DataFrame, time_col: str = "transaction_date", amount_col: str = "amount"
) -> DataFrame:
    """Aggregate volume and revenue by weekday and hour, with all seven days per active hour."""
    hourly_df = (
        df.filter(F.isnotnull(as_column(time_col)))
        .groupBy(
            F.weekday(as_column(time_col)).alias("seen_on"),
            F.hour(as_column(time_col)).alias("hour"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.count(as_column(amount_col)).alias("amounts"),
            money.sum_cents(amount_col).alias("cents"),
        )
    )
    return (
        hourly_df.selectExpr("*", "explode(sequence(0, 6)) AS weekday")
        .groupBy("weekday", "hour")
        .agg(
            *sql(
                "sum(if(weekday = seen_on, rows, 0)) AS transactions",
                "sum(if(weekday = seen_on, cents, 0)) / 100 AS revenue",
                "try_divide(revenue, sum(if(weekday = seen_on, amounts, 0))) AS avg_amount",
            )
        )
        .select(day_name("weekday").alias("day_of_week"), "*")
    )


def rank_peak_windows(activity: DataFrame, top_n: int = 3) -> DataFrame:
    """Rank the top ``activity_by_day_hour`` rows by count and by revenue, breaking ties by time."""
    ranks = {
        name: F.expr(f"row_number() OVER (ORDER BY {metric} DESC, weekday, hour)")
        for name, metric in {
            "peak_by_count": "transactions",
            "peak_by_revenue": "revenue",
        }.items()
    }
    return activity.withColumns(
        {name: F.when(rank <= top_n, rank) for name, rank in ranks.items()}
    )


def weekday_heatmap(activity: DataFrame, metric: str = "revenue") -> DataFrame:
    """Pivot an ``activity_by_day_hour`` metric to one row per hour and one column per weekday."""
    pivoted_df = (
        activity.groupBy("hour")
        .pivot("day_of_week", list(DAY_NAMES))
        .agg(F.first(metric))
    )
    return pivoted_df.toDF("hour", *(name.lower() for name in DAY_NAMES))


def approximate_active_users(
    events: DataFrame,
    user_col: str,
    time_col: str,
    window_sizes: tuple[int, ...] = (1, 7, 30),
) -> DataFrame:
    """Return each calendar day's event count and approximate distinct users per trailing window.

    Events are aggregated into one HyperLogLog sketch per day, then merged over each window.
    """
    series = SeriesSpec("day")
    dated_df = events.filter(F.isnotnull(as_column(time_col)))
    daily_df = (
        group_by_shard(dated_df, F.to_date(as_column(time_col)).alias("day"))
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg(as_column(user_col), SKETCH_PRECISION).alias("users"),
        )
        .groupBy("day")
        .agg(F.sum("events").alias("events"), F.hll_union_agg("users").alias("users"))
    )
    sketches = {
        days: F.hll_union_agg("users").over(series.trailing(days))
        for days in window_sizes
    }
    return complete_calendar(daily_df, series).select(
        *sql("day", "coalesce(events, 0) AS events"),
        *(
            F.hll_sketch_estimate(sketch).alias(f"users_{days}d")
            for days, sketch in sketches.items()
        ),
    )


def monthly_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and churn among the previous month's paying customers."""
    next_order_month = F.lead("month").over(
        SeriesSpec("month", ("customer_id",)).in_order
    )
    monthly_df = (
        orders.filter("order_date IS NOT NULL")
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.expr("bool_or(order_amount > 0 AND customer_id IS NOT NULL) AS spent"))
        .withColumn("returned", next_order_month == F.add_months("month", 1))
        .groupBy("month")
        .agg(
            *sql("count_if(spent) AS spent", "count_if(spent AND returned) AS returned")
        )
    )
    return (
        complete_calendar(monthly_df, SeriesSpec("month"), "month")
        .withColumn("month", F.expr("lead(month) OVER (ORDER BY month)"))
        .filter("month IS NOT NULL")
        .selectExpr(
            "month",
            "coalesce(spent, 0) AS previous_customers",
            "coalesce(returned, 0) AS retained",
            "previous_customers - retained AS churned",
            "coalesce(try_divide(churned, previous_customers), 0) AS churn_rate",
        )
    )


def find_churned_customers(
    orders: DataFrame, as_of_date: date | None = None
) -> DataFrame:
    """Return the IDs of customers with spend last calendar month and no orders this month."""
    this_month = month_start(moment(as_of_date or latest(orders, "order_date")))
    order_date = F.col("order_date")
    return (
        orders.filter(
            (order_date >= F.add_months(this_month, -1))
            & (order_date < F.add_months(this_month, 1))
        )
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.expr("bool_or(order_amount > 0) AS spent"),
            F.max(order_date).alias("last_order"),
        )
        .filter(F.col("spent") & (F.col("last_order") < this_month))
        .select("customer_id")
    )
