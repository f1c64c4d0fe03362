"""Where the revenue in payments comes from: segments, products and customers."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions import money
from tallyworks.functions.columns import as_column, quoted, sql
from tallyworks.functions.dates import moment, month_start
from tallyworks.operators.filters import filter_trailing_window
from tallyworks.operators.joins import inner_join
from tallyworks.operators.ordering import with_row_number
from tallyworks.operators.ranking import share_of_total
from tallyworks.sources.schemas import SUCCEEDED

UNKNOWN_SEGMENT = "UNKNOWN"


def segment_revenue(
    sales: DataFrame, segment: str = "segment", order: str = "order_id"
) -> DataFrame:
    """Per segment: unrounded ``revenue``, the ``orders`` that have an id, and ``avg_amount``."""
    revenue = F.coalesce(money.sum_unrounded("amount"), F.lit(0.0))
    return (
        sales.filter(F.isnotnull(as_column(segment)))
        .groupBy(quoted(segment))
        .agg(
            revenue.alias("revenue"),
            F.count(as_column(order)).alias("orders"),
            F.try_divide(revenue, F.count("amount")).alias("avg_amount"),
        )
    )


def _with_crm_segment(rows: DataFrame, customers: DataFrame) -> DataFrame:
    segments = customers.select("customer_id", "customer_type")
    return inner_join(segments, rows.drop("customer_type"), "customer_id")


def segment_month_revenue(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, revenue and customers per month and the customer's type in the CRM.

    Money and customers come from one row per customer and month. That leaves a single distinct
    count, for which no payment has to be expanded.
    """
    monthly = payments.withColumn("month", month_start("transaction_date"))
    per_customer = monthly.groupBy("customer_id", "month").agg(
        F.sum(money.cents("amount")).alias("cents"), F.count("amount").alias("amounts")
    )
    orders = (
        _with_crm_segment(monthly, customers)
        .groupBy("month", "customer_type")
        .agg(F.count_distinct("transaction_id").alias("orders"))
    )
    cents = F.sum("cents")
    payers = F.count("customer_id")
    return (
        _with_crm_segment(per_customer, customers)
        .unionByName(orders, allowMissingColumns=True)
        .groupBy("month", "customer_type")
        .agg(
            F.sum("orders").alias("order_count"),
            money.cents_to_dollars(cents).alias("monthly_revenue"),
            money.rounded_average_dollars(cents, F.sum("amounts")).alias(
                "avg_order_value"
            ),
            payers.alias("unique_customers"),
            money.rounded_average_dollars(cents, payers).alias("revenue_per_customer"),
        )
    )


def segment_transaction_metrics(
    payments: DataFrame, customers: DataFrame, since: date | None = None
) -> DataFrame:
    """Distinct transactions, mean amount and revenue per type in the CRM, from a day on."""
    if since:
        payments = payments.filter(F.col("transaction_date") >= moment(since))
    return (
        _with_crm_segment(payments, customers)
        .groupBy("customer_type")
        .agg(
            F.count_distinct("transaction_id").alias("transaction_count"),
            money.mean("amount").alias("avg_transaction_value"),
            money.sum_dollars_or_null("amount").alias("total_revenue"),
        )
    )


def revenue_mix(
    payments: DataFrame,
    dimensions: Sequence[str],
    as_of: datetime | None = None,
    days: int = 30,
) -> DataFrame:
    """Successful orders and revenue in a trailing window, by each value of each dimension."""
    combinations = (
        filter_trailing_window(payments, "transaction_date", days, as_of)
        .filter(SUCCEEDED)
        .groupBy(*dimensions)
        .agg(F.count("*").alias("orders"), money.sum_cents("amount").alias("cents"))
    )
    return (
        combinations.unpivot(
            ["orders", "cents"], list(dimensions), "dimension", "value"
        )
        .filter("value IS NOT NULL")
        .groupBy("dimension", "value")
        .agg(*sql("sum(orders) AS orders", "sum(cents) AS cents"))
        .withColumns(
            {
                "revenue": money.cents_to_dollars("cents"),
                "share_pct": share_of_total("cents", ["dimension"]),
            }
        )
        .drop("cents")
    )


def revenue_decomposition(
    payments: DataFrame, outer: str = "customer_type", inner: str = "product"
) -> DataFrame:
    """Successful revenue in total (level 1), by one label (2) and by two (3).

    A row without a label counts only in the levels above, so shares may add up to less than 100.
    """
    outer, inner = quoted(outer), quoted(inner)
    leaves = (
        payments.filter(SUCCEEDED)
        .groupBy(outer, inner)
        .agg(money.sum_cents("amount").alias("cents"))
    )
    # A rollup of no rows has no total, so an unlabelled zero is always added.
    zero = payments.sparkSession.sql("SELECT 0L AS cents")
    parent = f"""
        CASE level WHEN 2 THEN sum(if(level = 1, cents, 0)) OVER ()
                   WHEN 3 THEN sum(if(level = 2, cents, 0)) OVER (PARTITION BY {outer}) END
    """
    return (
        leaves.unionByName(zero, allowMissingColumns=True)
        .rollup(outer, inner)
        .agg(*sql("3 - bit_count(grouping_id()) AS level", "sum(cents) AS cents"))
        .filter(
            f"(level < 2 OR {outer} IS NOT NULL) AND (level < 3 OR {inner} IS NOT NULL)"
        )
        .selectExpr(
            "level",
            outer,
            inner,
            "cents / 100 AS revenue",
            f"try_divide(100D * cents, {parent}) AS pct_of_parent",
        )
    )


def revenue_concentration(payments: DataFrame) -> DataFrame:
    """The revenue of each tenth of the paying customers, from the best tenth down."""
    customers = (
        payments.filter(f"{SUCCEEDED} AND customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(money.sum_cents("amount").alias("cents"))
    )
    return (
        with_row_number(customers, [F.desc("cents"), "customer_id"], total="ranked")
        .groupBy(F.expr("int(1 + 10 * (position - 1) DIV ranked) AS decile"))
        .agg(
            *sql(
                "count(*) AS customers",
                "sum(cents) AS total",
                "sum(cents) / 100 AS revenue",
                "min(cents) / 100 AS min_value",
                "max(cents) / 100 AS max_value",
            )
        )
        .selectExpr(
            "* EXCEPT (total)",
            "100 * try_divide(total, sum(total) OVER ()) AS share_pct",
            "100 * try_divide(sum(total) OVER (ORDER BY decile), sum(total) OVER ())"
            " AS cumulative_pct",
        )
    )


def latest_segment_revenue(payments: DataFrame) -> DataFrame:
    """Successful revenue by the segment that it was booked in and the customer's latest segment.

    Payments are first reduced to a row per customer and segment, so the window that finds the
    latest segment sees a handful of rows even for the largest customer.
    """
    segment = F.coalesce("customer_type", F.lit(UNKNOWN_SEGMENT))
    booked = (
        payments.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", segment.alias("booked_segment"))
        .agg(
            *sql(
                """max(struct(transaction_date, received_at, transaction_id))
                       FILTER (WHERE customer_type IS NOT NULL) AS last_seen""",
                f"count_if({SUCCEEDED}) AS successes",
            ),
            money.sum_cents(F.expr(f"if({SUCCEEDED}, amount, NULL)")).alias("cents"),
        )
    )
    current = (
        "first(booked_segment) OVER (PARTITION BY customer_id ORDER BY last_seen DESC)"
    )
    return (
        booked.withColumn("current_segment", F.expr(current))
        .filter("successes > 0")
        .groupBy("current_segment", "booked_segment")
        .agg(
            *sql(
                "count(*) AS customers",
                "sum(successes) AS transactions",
                "sum(cents) / 100 AS revenue",
            )
        )
    )
