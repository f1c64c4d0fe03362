"""Reports on customers, orders, order lines and products."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions import money
from tallyworks.functions.columns import ColumnOrName, sql
from tallyworks.functions.dates import moment, month_start
from tallyworks.operators.filters import latest
from tallyworks.operators.joins import inner_join, left_join
from tallyworks.operators.ranking import top_k
from tallyworks.operators.series import SeriesSpec, complete_calendar
from tallyworks.operators.skew import salted_join
from tallyworks.sources.schemas import COMPLETED


def is_completed_since(since: date) -> Column:
    """Return a predicate for completed orders dated on or after ``since``, including refunds."""
    return F.expr(COMPLETED) & (F.col("order_date") >= moment(since))


def is_sale_since(since: date) -> Column:
    """Return the ``is_completed_since`` predicate, restricted to positive order amounts."""
    return is_completed_since(since) & F.expr("order_amount > 0")


def line_cents() -> Column:
    """Compute the order line total in cents, which is negative for returns."""
    return F.col("quantity") * money.cents("unit_price")


def customer_revenue(orders: DataFrame) -> DataFrame:
    """Compute order count and revenue per ``customer_id``, including the null group."""
    return orders.groupBy("customer_id").agg(
        F.count("*").alias("transaction_count"),
        money.total("order_amount").alias("revenue"),
    )


def find_high_value_customers(
    orders: DataFrame, revenue_threshold: float = 10_000, min_orders: int = 5
) -> DataFrame:
    """Return customers with revenue above the threshold and at least ``min_orders`` orders."""
    return customer_revenue(orders).filter(
        f"revenue > {revenue_threshold} AND transaction_count >= {min_orders:d}"
    )


def customer_order_totals(
    customers: DataFrame, orders: DataFrame, since: date
) -> DataFrame:
    """Compute order count and spend per customer, overall and for sales since a date; 0 if none."""
    is_sale = is_sale_since(since)
    totals = orders.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        money.total("order_amount").alias("total_spent"),
        F.count_if(is_sale).alias("completed_orders"),
        money.total(F.when(is_sale, F.col("order_amount"))).alias("completed_revenue"),
    )
    all_customers = customers.select("customer_id", "customer_type")
    return all_customers.join(totals, "customer_id", "left").fillna(
        0, totals.columns[1:]
    )


def active_customers(
    customers: DataFrame, orders: DataFrame, today: date | None = None, days: int = 30
) -> DataFrame:
    """Compute orders, revenue and recency per non-deleted customer in ``[today - days, today]``."""
    today = today or latest(orders, "order_date")
    metric_cols = [f"order_count_{days:d}d", f"revenue_{days:d}d"]
    recent_totals = (
        orders.filter(F.col("order_date").between(moment(today, -days), moment(today)))
        .groupBy("customer_id")
        .agg(F.count("*"), money.total("order_amount"), F.max("order_date"))
        .toDF("customer_id", *metric_cols, "last_order_date")
    )
    return (
        customers.filter("deleted_at IS NULL")
        .selectExpr("customer_id", "customer_name", "customer_type AS segment")
        .join(recent_totals, "customer_id", "left")
        .fillna(0, metric_cols)
        .withColumn("days_since_order", F.date_diff(moment(today), "last_order_date"))
    )


def roll_up_to_segments(
    customer_activity: DataFrame, revenue: str = "revenue_30d"
) -> DataFrame:
    """Aggregate ``active_customers`` into customer count, total and mean revenue per segment."""
    return customer_activity.groupBy("segment").agg(
        F.count("*").alias("segment_customers"),
        money.total(revenue).alias("segment_revenue"),
        money.mean(revenue).alias("segment_avg_revenue"),
    )


def _aggregate_by_customer_attributes(
    orders: DataFrame,
    customers: DataFrame,
    attributes: Sequence[str],
    period_exprs: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Aggregate orders by customer attributes.

    Pre-aggregating leaves one row per customer and period to join, however skewed the orders are,
    and turns the distinct customer count into a plain count.
    """
    metric_cols = ["orders", "amounts", "cents"]
    per_customer = orders.groupBy("customer_id", *period_exprs).agg(
        *sql("count(*) AS orders", "count(order_amount) AS amounts"),
        F.sum(money.cents("order_amount")).alias("cents"),
    )
    period_cols = per_customer.drop("customer_id", *metric_cols).columns
    return (
        per_customer.join(customers.select("customer_id", *attributes), "customer_id")
        .groupBy(*attributes, *period_cols)
        .agg(
            *sql(
                "count(*) AS customers",
                *(f"sum({name}) AS {name}" for name in metric_cols),
            )
        )
    )


def find_high_revenue_segments(
    orders: DataFrame, customers: DataFrame, revenue_threshold: float = 1_000
) -> DataFrame:
    """Return customer types above the threshold, with their share of revenue across all types."""
    return (
        _aggregate_by_customer_attributes(orders, customers, ["customer_type"])
        .withColumn("all_cents", F.expr("sum(cents) OVER ()"))
        .select(
            "customer_type",
            *sql(
                "customers AS segment_customers",
                "orders AS transaction_count",
                "cents / 100 AS segment_revenue",
            ),
            money.rounded_average_dollars("cents", "amounts").alias("avg_order_value"),
            money.rounded_percent("cents", "all_cents").alias("pct_share_of_total"),
        )
        .filter(f"segment_revenue > {revenue_threshold}")
    )


def segment_month_metrics(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute customers, orders, revenue and average order value per customer type and month."""
    month = month_start("order_date").alias("month")
    return _aggregate_by_customer_attributes(
        orders, customers, ["customer_type"], [month]
    ).selectExpr(
        "customer_type",
        "month",
        "customers AS unique_customers",
        "orders AS transaction_count",
        "cents / 100 AS monthly_revenue",
        "try_divide(cents, amounts) / 100 AS avg_transaction",
    )


def rank_segments(
    orders: DataFrame, customers: DataFrame, attributes: Sequence[str], k: int = 20
) -> DataFrame:
    """Return the top ``k`` customer attribute combinations by revenue. Ties share a rank."""
    segments = _aggregate_by_customer_attributes(orders, customers, attributes).select(
        *attributes,
        "customers",
        money.cents_to_dollars("cents").alias("total_revenue"),
        money.rounded_average_dollars("cents", "amounts").alias("avg_order"),
    )
    return top_k(
        segments, "total_revenue", k, attributes, "revenue_rank", share_ranks=True
    )


def product_performance(
    products: DataFrame, items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute orders, units, revenue, mean price and last sale date per product sold.

    Returned items are excluded.
    """
    order_dates = orders.select("order_id", "order_date")
    sales = (
        inner_join(order_dates, items.filter("quantity > 0"), "order_id")
        .groupBy("product_id")
        .agg(
            *sql(
                "count(DISTINCT order_id) AS total_orders",
                "sum(quantity) AS units_sold",
            ),
            money.cents_to_dollars(F.sum(line_cents())).alias("total_revenue"),
            money.mean("unit_price").alias("avg_unit_price"),
            F.max("order_date").alias("last_sold_date"),
        )
        .fillna(0, ["total_revenue", "avg_unit_price"])
    )
    return products.select("product_id", "product_name", "category").join(
        sales, "product_id"
    )


def order_line_detail(
    customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the customers' order lines, keeping customers without orders and empty orders."""
    customer_orders = left_join(
        customers.select("customer_id"),
        orders.select("customer_id", "order_id", "order_date"),
        "customer_id",
    )
    product_names = products.select("product_id", "product_name")
    lines = salted_join(
        left_join(customer_orders, items, "order_id"),
        product_names,
        "product_id",
        "left",
    )
    return lines.select(
        "customer_id",
        "order_id",
        "order_date",
        "item_id",
        "product_id",
        "product_name",
        "quantity",
        "unit_price",
        money.cents_to_dollars(line_cents()).alias("line_total"),
    )


def filter_lines_above(items: DataFrame, amount: float) -> DataFrame:
    """Add the line total as an ``amount`` column and keep the lines above the given amount."""
    return items.withColumn("amount", money.cents_to_dollars(line_cents())).filter(
        f"amount > {amount}"
    )


def star_join(
    lines: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich order lines with order date, customer name and product name, dropping unmatched lines.

    Filter the inputs first. Orders are joined to customers before lines, so that lines are shuffled
    only once.
    """
    customer_names = customers.select("customer_id", "customer_name")
    order_headers = orders.select("order_id", "customer_id", "order_date")
    enriched_lines = inner_join(
        inner_join(customer_names, order_headers, "customer_id"), lines, "order_id"
    )
    return inner_join(
        products.select("product_id", "product_name"), enriched_lines, "product_id"
    )


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Compute exact revenue and order count per order date, including the null group."""
    return orders.groupBy(F.col("order_date").alias("aggregation_date")).agg(
        money.cents_to_decimal_dollars(F.sum(money.cents("order_amount"))).alias(
            "total_revenue"
        ),
        F.count("*").alias("row_count"),
    )


def sales_velocity(orders: DataFrame, days: int = 30) -> DataFrame:
    """Compute completed orders and revenue per calendar day and over a rolling window."""
    series_spec = SeriesSpec("day")
    window = series_spec.trailing(days)
    daily_totals = (
        orders.filter(f"{COMPLETED} AND order_date IS NOT NULL")
        .groupBy(F.col("order_date").alias("day"))
        .agg(
            F.count("*").alias("orders"), money.sum_cents("order_amount").alias("cents")
        )
    )
    return (
        complete_calendar(daily_totals, series_spec)
        .fillna(0)
        .select(
            "day",
            "orders",
            money.cents_to_dollars("cents").alias("revenue"),
            money.cents_to_dollars(F.sum("cents").over(window)).alias(
                f"revenue_{days:d}d"
            ),
            F.avg("orders").over(window).alias("orders_per_day"),
        )
    )


def product_line_revenue(
    products: DataFrame, items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute each category's order count, revenue, share, rank and growth by month and quarter.

    Each order has a single date, so quarterly totals can be summed from monthly ones. All window
    functions run on the aggregated data.
    """
    order_dates = orders.filter("order_date IS NOT NULL").select(
        "order_id", "order_date"
    )
    lines = inner_join(products.select("product_id", "category"), items, "product_id")
    monthly_totals = (
        inner_join(order_dates, lines.filter("quantity > 0"), "order_id")
        .groupBy("category", month_start("order_date").alias("month"))
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum(line_cents()).alias("cents"),
        )
    )
    # Explode each category's first row over the full date range to fill in months without sales.
    months_sql = """if(month = min(month) OVER (PARTITION BY category),
                     sequence(min(month) OVER (), max(month) OVER (), INTERVAL 1 MONTH),
                     array(month))"""
    period_totals = (
        monthly_totals.selectExpr("*", f"{months_sql} AS months")
        .selectExpr("*", "explode(months) AS day")
        .selectExpr("*", "explode(array('month', 'quarter')) AS grain")
        .groupBy("grain", F.expr("trunc(day, grain) AS period_start"), "category")
        .agg(
            *sql(
                *(
                    f"nvl(sum(if(day = month, {n}, 0)), 0) AS {n}"
                    for n in ("orders", "cents")
                )
            )
        )
    )
    period_window = "PARTITION BY grain, period_start"
    prior_cents_sql = (
        "lag(cents) OVER (PARTITION BY grain, category ORDER BY period_start)"
    )
    return period_totals.selectExpr(
        "* EXCEPT (cents)",
        "cents / 100 AS revenue",
        f"try_divide(100D * cents, sum(cents) OVER ({period_window})) AS share_pct",
        f"rank() OVER ({period_window} ORDER BY cents DESC) AS revenue_rank",
        f"try_divide(100D * (cents - {prior_cents_sql}), abs({prior_cents_sql})) AS change_pct",
    )


def order_churn_flags(
    orders: DataFrame, horizon_days: int = 90, lookback_days: int = 30
) -> DataFrame:
    """Return each order with point-in-time customer features and a churn flag.

    The flag is null when its horizon extends past the latest order. Windows run on one row per
    customer and day, so partition size is bounded by the date range even for the largest customer.
    """
    valid_orders = orders.dropna(subset=["customer_id", "order_date"])
    join_key = F.concat_ws(" ", "customer_id", "order_date").alias("customer_day")
    customer_window = "PARTITION BY customer_id ORDER BY unix_date(order_date)"
    preceding_window = (
        f"{customer_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    lookback_window = (
        f"{customer_window} RANGE BETWEEN {lookback_days:d} PRECEDING AND 1 PRECEDING"
    )
    days_to_next_sql = (
        f"date_diff(lead(order_date) OVER ({customer_window}), order_date)"
    )
    horizon_elapsed = F.col("order_date") <= moment(
        latest(orders, "order_date"), -horizon_days
    )
    churn_flag = F.when(
        horizon_elapsed, F.expr(f"if({days_to_next_sql} <= {horizon_days:d}, 0, 1)")
    )
    history = (
        valid_orders.groupBy("customer_id", "order_date")
        .agg(
            F.count("*").alias("orders"), money.sum_cents("order_amount").alias("cents")
        )
        .select(
            join_key,
            *sql(
                f"nvl(sum(orders) OVER ({preceding_window}), 0) AS prior_orders",
                f"nvl(sum(cents) OVER ({preceding_window}), 0) / 100 AS lifetime_value",
                f"nvl(sum(cents) OVER ({lookback_window}), 0) / 100 AS revenue_{lookback_days:d}d",
                f"date_diff(order_date, lag(order_date) OVER ({customer_window})) AS days_since_order",
            ),
            churn_flag.alias(f"has_churned_{horizon_days:d}d"),
        )
    )
    keyed_orders = valid_orders.select(
        "order_id", "customer_id", "order_date", join_key
    )
    return inner_join(history, keyed_orders, "customer_day").drop("customer_day")
