SELECT order_date AS aggregation_date,
       'total_revenue' AS metric_name,
       sum(order_amount::DECIMAL(18, 2))::DECIMAL(18, 2) AS metric_value,
       count(*) AS row_count
FROM customer_orders
GROUP BY order_date
