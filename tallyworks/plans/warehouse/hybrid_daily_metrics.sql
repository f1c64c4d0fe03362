SELECT order_date AS aggregation_date,
       if(order_date = max(order_date) OVER (), 'live', 'stored') AS source,
       sum(order_amount::DECIMAL(18, 2))::DECIMAL(18, 2) AS total_revenue,
       count(*) AS row_count
FROM customer_orders
WHERE order_date IS NOT NULL
GROUP BY order_date
