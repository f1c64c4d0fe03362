SELECT customer_type, date_trunc('month', order_date)::DATE AS month,
       count(DISTINCT customer_id) AS unique_customers,
       count(*) AS transaction_count,
       sum(order_amount::DECIMAL(18, 2))::DOUBLE AS monthly_revenue,
       avg(order_amount) AS avg_transaction
FROM customer_orders JOIN crm_customers USING (customer_id)
WHERE order_date >= DATE '2024-01-01' AND order_status = 'completed'
GROUP BY ALL
