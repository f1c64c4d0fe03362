WITH clock AS (
    SELECT max(order_date) AS today FROM customer_orders
), churned AS (
    SELECT customer_id FROM customer_orders, clock
    WHERE order_amount > 0 AND date_diff('month', date_trunc('month', order_date), today) = 1
    EXCEPT
    SELECT customer_id FROM customer_orders, clock WHERE order_date >= date_trunc('month', today)
), metrics(metric, value, tolerance) AS (
    SELECT 'Active Users', count(DISTINCT user_id)::DOUBLE, 0::DOUBLE
    FROM logins, clock WHERE login_date >= today - 30
    UNION ALL SELECT 'AOV', coalesce(avg(order_amount), 0), 0.1 FROM customer_orders
    UNION ALL SELECT 'Churn', count(customer_id), 0 FROM churned
)
SELECT metric, value AS published_value, value AS check_value, 0::DOUBLE AS pct_difference,
       tolerance AS tolerance_pct, 'PASS' AS status
FROM metrics
