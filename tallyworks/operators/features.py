"""Transaction and customer features: calendar, recency, spending rates, binning and RFM."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions import money
from tallyworks.functions.columns import as_column, quoted
from tallyworks.functions.dates import day_name, moment, whole_days_between
from tallyworks.functions.numeric import bin_fixed, clip
from tallyworks.operators.filters import latest
from tallyworks.operators.ordering import with_row_number
from tallyworks.operators.quantiles import exact_quantiles
from tallyworks.operators.skew import join_aggregate

DAYS_PER_MONTH = 30

# Orders per month: up to 2 is low engagement, up to 10 is medium, and above 10 is high.
ENGAGEMENT_EDGES = (0, 2, 10, float("inf"))
ENGAGEMENT_TIERS = ("low", "medium", "high")


def _resolve_as_of(as_of: date | None, df: DataFrame, time: str) -> Column:
    return moment(as_of) if as_of else moment(latest(df, time), plus_days=1)


def calendar_features(df: DataFrame, time: str) -> DataFrame:
    """Add the weekday name, weekday number (Monday = 0), hour and ISO week."""
    timestamp = as_column(time)
    return df.withColumns(
        {
            "day_of_week": day_name(F.weekday(timestamp)),
            "dow_numeric": F.weekday(timestamp),
            "hour": F.hour(timestamp),
            "week_num": F.weekofyear(timestamp),
        }
    )


def recency(
    df: DataFrame,
    customer: str,
    time: str,
    as_of: datetime | None = None,
    inactive_after: int = 14,
) -> DataFrame:
    """Add whole days since the transaction and the customer's last purchase, plus ``inactive``.

    ``as_of`` defaults to 24 hours after the latest transaction.
    """
    reference_time = _resolve_as_of(as_of, df, time)
    customer_recency_df = df.groupBy(quoted(customer)).agg(
        whole_days_between(F.max(as_column(time)), reference_time).alias(
            "days_since_last_purchase"
        )
    )
    return join_aggregate(df, customer_recency_df, customer, "left").select(
        *map(quoted, df.columns),
        whole_days_between(time, reference_time).alias("days_since_transaction"),
        "days_since_last_purchase",
        F.expr(f"days_since_last_purchase > {inactive_after:d} AS inactive"),
    )


def build_customer_summary(
    customers_df: DataFrame, orders_df: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Add each customer's order count, total spend, tenure and recency.

    Tenure and recency are at least one day. ``as_of`` defaults to the day after the latest order.
    Recency falls back to the signup date for customers with no last order date.
    """
    reference_time = _resolve_as_of(as_of, orders_df, "order_date")
    order_totals_df = orders_df.groupBy("customer_id").agg(
        F.count("*").alias("purchase_count"),
        money.total("order_amount").alias("total_spent"),
        F.max("order_date").alias("last_order_date"),
    )
    last_activity_date = F.coalesce("last_order_date", "signup_date")
    return (
        customers_df.join(order_totals_df, "customer_id", "left")
        .fillna(0, ["purchase_count", "total_spent"])
        .withColumns(
            {
                "days_as_customer": clip(
                    F.date_diff(reference_time, "signup_date"), lower=1
                ),
                "days_since_last_purchase": clip(
                    F.date_diff(reference_time, last_activity_date), lower=1
                ),
            }
        )
    )


def add_ratio_features(summary_df: DataFrame) -> DataFrame:
    """Filter to customers with orders and add monthly rates, average spend and engagement tier."""
    return (
        summary_df.filter("purchase_count > 0")
        .selectExpr(
            "*",
            f"{DAYS_PER_MONTH} * purchase_count / days_as_customer AS transactions_per_month",
            f"{DAYS_PER_MONTH} * total_spent / days_as_customer AS lifetime_value_per_month",
            "total_spent / purchase_count AS avg_spend_per_transaction",
        )
        .withColumn(
            "engagement_tier",
            bin_fixed("transactions_per_month", ENGAGEMENT_EDGES, ENGAGEMENT_TIERS),
        )
    )


def bin_quantile(
    df: DataFrame, column: str, labels: Sequence[str], output_column: str
) -> DataFrame:
    """Add a label for equal-frequency, right-closed bins with edges at exact quantiles.

    Equal values always share a bin, so duplicate edges leave a label unused.
    """
    probabilities = [i / len(labels) for i in range(1, len(labels))]
    edges = exact_quantiles(df, [column], probabilities)[column]
    return df.withColumn(
        output_column, bin_fixed(column, [-float("inf"), *edges, float("inf")], labels)
    )


def rfm_scores(
    df: DataFrame,
    customer: str = "customer_id",
    recency_days: str = "days_since_last_purchase",
    frequency: str = "purchase_count",
    monetary: str = "total_spent",
) -> DataFrame:
    """Return each customer's RFM measures, a score from 1 to 5 for each, and the total score.

    A score is the quintile of the customer's rank, with ties broken by id and nulls last. The
    recency score is reversed. The measures are unpivoted so all three share one distributed sort.
    """
    measures = [recency_days, frequency, monetary]
    dtypes = dict(df.dtypes)
    measures_sql = ", ".join(f"double({quoted(name)})" for name in measures)
    ranked_df = with_row_number(
        df.selectExpr(
            quoted(customer), f"posexplode(array({measures_sql})) AS (measure, value)"
        ),
        ["measure", F.asc_nulls_last("value"), quoted(customer)],
        total="ranked",
    ).selectExpr(
        "*",
        f"ranked DIV {len(measures)} AS customers",
        "position - 1 - measure * customers AS ahead",
        "int(greatest(1, ceil(try_divide(5 * ahead, customers - 1)))) AS quintile",
    )
    return (
        ranked_df.groupBy(quoted(customer))
        .agg(
            *(
                F.expr(f"max(value) FILTER (WHERE measure = {index})")
                .cast(dtypes[name])
                .alias(name)
                for index, name in enumerate(measures)
            ),
            F.expr("6 - max(quintile) FILTER (WHERE measure = 0) AS recency_score"),
            F.expr("max(quintile) FILTER (WHERE measure = 1) AS frequency_score"),
            F.expr("max(quintile) FILTER (WHERE measure = 2) AS monetary_score"),
        )
        .selectExpr(
            "*", "recency_score + frequency_score + monetary_score AS rfm_score"
        )
    )
