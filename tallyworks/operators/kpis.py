"""Business KPIs computed from payments.

Only successful payments make a customer active, and a null ``customer_id`` is not counted as a
customer. A period ends at ``as_of``, which defaults to the time of the latest payment of any
status. Metrics default to 0 when there is no data.
"""

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions import money
from tallyworks.functions.columns import (
    ColumnOrName,
    as_column,
    count_nulls_per_row,
    quoted,
    sql,
)
from tallyworks.functions.dates import moment
from tallyworks.operators.filters import latest
from tallyworks.operators.series import SeriesSpec, complete_calendar
from tallyworks.sources.schemas import SUCCEEDED

# Aggregates per period and customer. Catalyst prunes any that a KPI doesn't use.
_CUSTOMER_AGG_EXPRS = (
    "count(*) AS attempts",
    "count_if(succeeded) AS successes",
    "sum(paid_cents) AS paid_cents",
    "bool_or(paying) AS ever_paid",
    "bool_or(paying AND at >= opens AND at <= closes) IS TRUE AS active",
    "bool_or(paying AND at >= previous_opens AND at < opens) IS TRUE AS was_active",
    "bool_or(paying AND at < opens) IS TRUE AS paid_before",
    "count_if(recent) AS recent_attempts",
    "count_if(recent AND succeeded) AS recent_successes",
    "sum(paid_cents) FILTER (WHERE recent) AS recent_cents",
    "count(paid_cents) FILTER (WHERE recent) AS recent_orders",
)

KPI_DEFINITIONS = {
    "active_users": "count_if(active)",
    "new_customers": "count_if(active AND NOT paid_before)",
    "churn_rate": "try_divide(count_if(was_active AND NOT active), count_if(was_active))",
    "churn_pct": "try_divide(100 * count_if(was_active AND NOT active), count_if(was_active))",
    "revenue_per_customer": "try_divide(sum(paid_cents), count_if(ever_paid)) / 100",
    "payment_success_rate": "coalesce(try_divide(sum(successes), sum(attempts)), 1)",
    "revenue": "sum(recent_cents) / 100",
    "avg_order_value": "try_divide(sum(recent_cents), sum(recent_orders)) / 100",
    "satisfaction": "rint(try_divide(500 * sum(recent_successes), sum(recent_attempts))) / 100",
}

# Maps each scorecard label to its KPI name.
SCORECARD_KPIS = {
    "Revenue": "revenue",
    "Active Users": "active_users",
    "Avg Order Value": "avg_order_value",
    "Churn Rate": "churn_pct",
    "Satisfaction": "satisfaction",
}


def _explode_periods(
    payments: DataFrame,
    period_ends: Sequence[datetime | None],
    days: int,
    *extra_cols: Column,
) -> DataFrame:
    """Explode payments into one row per payment and period, with the period bounds."""
    periods = F.posexplode(F.array(*map(moment, period_ends))).alias("period", "closes")
    return (
        payments.select(
            "customer_id", "transaction_date", "amount", "payment_status", *extra_cols
        )
        .select("*", periods)
        .withColumn("cents", money.cents("amount"))
        .selectExpr(
            "*",
            "transaction_date AS at",
            f"closes - INTERVAL {days:d} DAYS AS opens",
            f"closes - INTERVAL {2 * days:d} DAYS AS previous_opens",
            f"{SUCCEEDED} AS succeeded",
            "succeeded AND customer_id IS NOT NULL AS paying",
            "if(succeeded, cents, NULL) AS paid_cents",
            "at > opens AND at <= closes AS recent",
        )
    )


def _filter_lookback(
    payments: DataFrame, as_of: datetime | None, days: int
) -> DataFrame:
    return payments.filter(F.col("transaction_date") >= moment(as_of, -days))


def _kpi_exprs(kpi_names: Sequence[str]) -> list[str]:
    return [f"coalesce({KPI_DEFINITIONS[name]}, 0) AS {name}" for name in kpi_names]


def _aggregate_by_customer(
    payments: DataFrame, as_of: datetime | None, days: int
) -> DataFrame:
    return (
        _explode_periods(payments, [as_of], days)
        .groupBy("customer_id")
        .agg(*sql(*_CUSTOMER_AGG_EXPRS))
    )


def unpivot_metrics(metrics: DataFrame) -> DataFrame:
    """Unpivot a single row of metrics into ``metric, value`` rows."""
    columns = list(map(quoted, metrics.columns))
    doubles = metrics.selectExpr(*(f"double({name}) AS {name}" for name in columns))
    return doubles.unpivot([], columns, "metric", "value")


def compute_kpis(
    payments: DataFrame,
    kpi_names: Sequence[str],
    as_of: datetime | None = None,
    days: int = 30,
) -> DataFrame:
    """Return one row with the requested ``KPI_DEFINITIONS``, computed in a single pass."""
    as_of = as_of or latest(payments, "transaction_date")
    return _aggregate_by_customer(payments, as_of, days).selectExpr(
        *_kpi_exprs(kpi_names)
    )


def active_users(
    payments: DataFrame, as_of: datetime | None = None, days: int = 30
) -> DataFrame:
    """Count the customers who paid in ``[as_of - days, as_of]``."""
    as_of = as_of or latest(payments, "transaction_date")
    return compute_kpis(
        _filter_lookback(payments, as_of, days), ["active_users"], as_of, days
    )


def churn_rate(
    payments: DataFrame, as_of: datetime | None = None, days: int = 30
) -> DataFrame:
    """Compute the fraction of the previous period's paying customers who didn't pay in this one."""
    as_of = as_of or latest(payments, "transaction_date")
    return compute_kpis(
        _filter_lookback(payments, as_of, 2 * days), ["churn_rate"], as_of, days
    )


def find_retained_customers(
    payments: DataFrame, as_of: datetime | None = None, days: int = 30
) -> DataFrame:
    """Return the IDs of customers who paid in both the previous and the current period."""
    as_of = as_of or latest(payments, "transaction_date")
    customers = _aggregate_by_customer(
        _filter_lookback(payments, as_of, 2 * days), as_of, days
    )
    return customers.filter("was_active AND active").select("customer_id")


def revenue_per_customer(payments: DataFrame) -> DataFrame:
    """Divide all revenue from successful payments by the number of customers who ever paid."""
    return _aggregate_by_customer(payments, None, 0).selectExpr(
        *_kpi_exprs(["revenue_per_customer"])
    )


def payment_success_rate(payments: DataFrame) -> DataFrame:
    """Compute the fraction of payment attempts that succeeded, or 1 if there were no attempts."""
    totals = _explode_periods(payments, [None], 0).selectExpr(*_CUSTOMER_AGG_EXPRS)
    return totals.selectExpr(*_kpi_exprs(["payment_success_rate"]))


def window_kpis(
    payments: DataFrame, as_of: datetime | None = None, days: int = 30
) -> DataFrame:
    """Compute trailing revenue, average order value and satisfaction (success rate out of 5)."""
    as_of = as_of or latest(payments, "transaction_date")
    totals = _explode_periods(
        _filter_lookback(payments, as_of, days), [as_of], days
    ).selectExpr(*_CUSTOMER_AGG_EXPRS)
    return totals.selectExpr(
        *_kpi_exprs(["revenue", "avg_order_value", "satisfaction"])
    )


def core_kpis(
    payments: DataFrame, spend: float, as_of: datetime | None = None, days: int = 30
) -> DataFrame:
    """Compute the five KPIs that have targets. ``spend`` is the period's acquisition spend."""
    base_kpis = ["revenue_per_customer", "churn_rate", "payment_success_rate"]
    metrics = compute_kpis(
        payments, ["active_users", "new_customers", *base_kpis], as_of, days
    )
    return metrics.selectExpr(
        "active_users AS mau",
        *base_kpis,
        f"coalesce(try_divide(double({spend}), new_customers), 0) AS customer_acquisition_cost",
    )


def acquisition_cost(
    payments: DataFrame, spend: float, as_of: datetime | None = None, days: int = 30
) -> DataFrame:
    """Compute the spend per customer whose first successful payment falls in the period."""
    return core_kpis(payments, spend, as_of, days).select("customer_acquisition_cost")


def kpi_trend(
    changes: DataFrame,
    lower_is_better: Collection[str] = ("Churn Rate",),
    flat_pct: float = 2,
) -> DataFrame:
    """Add ``trend``, ``assessment`` and ``change_label`` to rows of ``metric, change_pct``."""
    trend_sql = f"""
        CASE WHEN change_pct > {flat_pct} THEN 'up' WHEN change_pct < -{flat_pct} THEN 'down'
             ELSE 'flat' END
    """
    is_improving = F.expr("trend = 'down'") == F.col("metric").isin(*lower_is_better)
    assessment = F.when(F.expr("trend = 'flat'"), "neutral").when(is_improving, "good")
    return changes.withColumn("trend", F.expr(trend_sql)).withColumns(
        {
            "assessment": assessment.otherwise("bad"),
            "change_label": F.format_string("%+.1f%%", "change_pct"),
        }
    )


def kpi_scorecard(
    payments: DataFrame, as_of: datetime | None = None, days: int = 30
) -> DataFrame:
    """Compute five KPIs for the current and prior periods, with change and trend, in one scan."""
    as_of = as_of or latest(payments, "transaction_date")
    period_ends = [as_of, as_of and as_of - timedelta(days=days)]
    pivoted = (
        _explode_periods(_filter_lookback(payments, as_of, 3 * days), period_ends, days)
        .filter("at >= previous_opens AND at <= closes")
        .groupBy("period", "customer_id")
        .agg(*sql(*_CUSTOMER_AGG_EXPRS))
        .groupBy()
        .pivot("period", [0, 1])
        .agg(*sql(*_kpi_exprs(list(SCORECARD_KPIS.values()))))
    )
    stack_args = ", ".join(
        f"'{label}', double(coalesce(`0_{name}`, 0)), double(coalesce(`1_{name}`, 0))"
        for label, name in SCORECARD_KPIS.items()
    )
    change_sql = "try_divide(100 * (current_value - prior_value), abs(prior_value))"
    # The inner round removes floating-point error, so that exact ties round half to even.
    return (
        pivoted.selectExpr(
            f"stack({len(SCORECARD_KPIS)}, {stack_args}) AS (metric, current_value, prior_value)"
        )
        .selectExpr(
            "*", f"coalesce(bround(round({change_sql}, 9), 1), 0) AS change_pct"
        )
        .transform(kpi_trend)
    )


def overview_kpis(
    payments: DataFrame, as_of: datetime | None = None, days: int = 30
) -> DataFrame:
    """Return one row of dashboard overview metrics for the given payments, of any status.

    A null amount counts as 0. ``churn_rate`` is a percentage, to match the alert thresholds.
    """
    as_of = as_of or latest(payments, "transaction_date")
    cell_count_sql = f"{len(payments.columns)} * sum(attempts)"
    return (
        _explode_periods(
            payments,
            [as_of],
            days,
            count_nulls_per_row(payments.columns).alias("nulls"),
        )
        .groupBy("customer_id")
        .agg(*sql(*_CUSTOMER_AGG_EXPRS, "sum(cents) AS cents", "sum(nulls) AS nulls"))
        .selectExpr(
            "coalesce(sum(cents), 0) / 100 AS total_revenue",
            "coalesce(try_divide(sum(cents), sum(attempts)), 0) / 100 AS avg_order_value",
            "coalesce(sum(attempts), 0) AS records",
            "count(customer_id) AS customers",
            f"coalesce(try_divide(100 * sum(nulls), {cell_count_sql}), 0) AS null_percentage",
            "100 - null_percentage AS quality_score",
            f"coalesce({KPI_DEFINITIONS['churn_pct']}, 0) AS churn_rate",
        )
    )


def executive_summary(
    payments: DataFrame, group_by: Mapping[str, ColumnOrName] | None = None
) -> DataFrame:
    """Summarize row count, revenue, average order value, customer count and top segment.

    Includes payments of any status. Returns a single row, or one row per group when ``group_by``
    maps column names to grouping expressions.
    """
    keys = list(group_by or {})
    keyed_payments = payments.withColumns(
        {
            **{name: as_column(group_by[name]) for name in keys},
            "cents": money.cents("amount"),
        }
    )
    subtotals = keyed_payments.groupingSets(
        [[*keys, "customer_id"], [*keys, "customer_type"]],
        *keys,
        "customer_id",
        "customer_type",
    ).agg(
        *sql(
            "grouping(customer_id) = 1 AS per_segment",
            "count(*) AS records",
            "count(cents) AS orders",
            "coalesce(sum(cents), 0) AS cents",
        )
    )
    return subtotals.groupBy(*keys).agg(
        *sql(
            "coalesce(sum(records) FILTER (WHERE per_segment), 0) AS records",
            "coalesce(sum(cents) FILTER (WHERE per_segment), 0) / 100 AS total_revenue",
            "coalesce(try_divide(total_revenue, sum(orders) FILTER (WHERE per_segment)), 0)"
            " AS avg_order",
            "count(customer_id) AS active_customers",
            """coalesce(min_by(customer_type, struct(-cents, customer_type))
                            FILTER (WHERE customer_type IS NOT NULL), 'N/A') AS top_segment""",
        )
    )


def kpi_history(payments: DataFrame, days: int = 30) -> DataFrame:
    """Compute rolling revenue and active, prior, churned and new customer counts for every day.

    Each customer is represented by their most recent payment day. Counting payment days by the gap
    to the customer's next one therefore turns exact distinct counts into sums over a table whose
    size depends only on the date range.
    """
    window = SeriesSpec("day", ("customer_id",)).in_order
    gap_days = F.least(F.date_diff(F.lead("day").over(window), "day"), F.lit(2 * days))
    totals_by_gap = (
        payments.filter("transaction_date IS NOT NULL")
        .groupBy(
            F.expr(f"if({SUCCEEDED}, customer_id, NULL) AS customer_id"),
            F.to_date("transaction_date").alias("day"),
        )
        .agg(money.sum_cents(F.expr(f"if({SUCCEEDED}, amount, NULL)")).alias("cents"))
        .withColumns({"gap": gap_days, "is_first": F.isnull(F.lag("day").over(window))})
        .groupBy("day", "gap")
        .agg(
            *sql(
                "count(customer_id) AS customers",
                "count(customer_id) FILTER (WHERE is_first) AS newcomers",
                "sum(cents) AS cents",
            )
        )
    )
    daily_kpis = (
        totals_by_gap.selectExpr(
            "*", f"{days:d} AS span", f"explode(sequence(0, {2 * days - 1})) AS age"
        )
        .groupBy(F.date_add("day", "age").alias("day"))
        .agg(
            *sql(
                "sum(if(age < least(gap, span), customers, 0)) AS active_customers",
                "sum(if(age >= span AND age - span < gap, customers, 0)) AS prior_customers",
                "sum(if(age >= span AND age < gap, customers, 0)) AS churned_customers",
                "coalesce(try_divide(churned_customers, prior_customers), 0) AS churn_rate",
                "sum(if(age < span, newcomers, 0)) AS new_customers",
                f"sum(if(age < span, cents, 0)) / 100 AS revenue_{days:d}d",
                "bool_or(age = 0) AS has_payments",
            )
        )
    )
    return (
        complete_calendar(daily_kpis, SeriesSpec("day"))
        .withColumn("last_day", F.expr("max(if(has_payments, day, NULL)) OVER ()"))
        .filter("day <= last_day")
        .drop("reported", "has_payments", "last_day")
        .fillna(0)
    )
