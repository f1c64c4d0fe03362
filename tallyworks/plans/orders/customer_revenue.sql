SELECT customer_id, count(*) AS transaction_count,
       sum(order_amount::DECIMAL(18, 2))::DOUBLE AS revenue
FROM customer_orders
WHERE order_status = 'completed' AND order_date >= DATE '2024-01-01' AND order_amount > 0
GROUP BY customer_id
