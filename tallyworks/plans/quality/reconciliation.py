"""Detect drift between published metric definitions and their implementations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions import money
from tallyworks.functions.dates import moment, current_timestamp_iso
from tallyworks.functions.numeric import zero_if_null
from tallyworks.operators import validation
from tallyworks.operators.activity import find_churned_customers
from tallyworks.operators.filters import latest
from tallyworks.sources.files import write_csv
from tallyworks.sources.tables import load_table
from tallyworks.sources.workspace import materialize, resolve_output_folder

# Allowed percentage difference per metric. Counts must match exactly.
TOLERANCES = {"Active Users": 0.0, "AOV": 0.1, "Churn": 0.0}

# Spark SQL metric definitions published to analysts.
PUBLISHED_METRICS_SQL = """
    SELECT 'Active Users' AS metric, double(count(DISTINCT user_id)) AS value
    FROM {logins}
    WHERE login_date >= date_sub(:today, 30)
    UNION ALL
    SELECT 'AOV', coalesce(try_divide(double(sum(billed)), count(billed)), 0)
    FROM (SELECT CAST(order_amount AS decimal(18,2)) AS billed FROM {orders})
    UNION ALL
    SELECT 'Churn', count(customer_id)
    FROM (
        SELECT DISTINCT customer_id FROM {orders}
        WHERE order_amount > 0
          AND order_date >= add_months(trunc(:today, 'month'), -1)
          AND order_date < trunc(:today, 'month')
    ) ANTI JOIN (
        SELECT DISTINCT customer_id FROM {orders}
        WHERE order_date BETWEEN trunc(:today, 'month') AND last_day(:today)
    ) USING (customer_id)
"""


def _recompute_metrics(
    logins: DataFrame, orders: DataFrame, today: date | None
) -> DataFrame:
    """Recompute the published metrics independently with the DataFrame API.

    Uses each user's last login instead of a distinct count, and sums amounts in cents.
    """
    recent_logins = logins.filter(F.col("login_date") > moment(today, -31))
    last_logins = recent_logins.groupBy("user_id").agg(
        F.max("login_date").alias("last_login")
    )
    active_users = last_logins.filter(F.date_diff(moment(today), "last_login") <= 30)
    avg_order_value = F.try_divide(money.total("order_amount"), F.count("order_amount"))
    return (
        active_users.agg(F.lit("Active Users"), F.count("user_id").cast("double"))
        .union(orders.agg(F.lit("AOV"), zero_if_null(avg_order_value)))
        .union(find_churned_customers(orders, today).agg(F.lit("Churn"), F.count("*")))
        .toDF("metric", "value")
    )


def reconcile_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the SQL and DataFrame results for active users, average order value and churn.

    Writes the ``comparison`` CSV.
    """
    folder = resolve_output_folder(spark, "reconcile_metrics", output_dir)
    logins = load_table(spark, data_dir, "logins")
    orders = load_table(spark, data_dir, "customer_orders")
    today = latest(orders, "order_date")
    published_metrics = spark.sql(
        PUBLISHED_METRICS_SQL, {"today": today}, logins=logins, orders=orders
    )
    comparison = materialize(
        validation.reconcile_metrics(
            published_metrics, _recompute_metrics(logins, orders, today), TOLERANCES
        )
    )
    write_csv(
        comparison.withColumn("checked_at", current_timestamp_iso()),
        f"{folder}/comparison",
    )
    return comparison
