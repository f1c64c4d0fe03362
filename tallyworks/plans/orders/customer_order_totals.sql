WITH placed AS (
    SELECT *, order_amount::DECIMAL(18, 2) AS billed,
           order_status = 'completed' AND order_amount > 0 AND year(order_date) >= 2024 AS sold
    FROM customer_orders
)
SELECT customer_id, customer_type,
       count(order_id) AS order_count,
       coalesce(sum(billed), 0)::DOUBLE AS total_spent,
       count(*) FILTER (sold) AS completed_orders,
       coalesce(sum(billed) FILTER (sold), 0)::DOUBLE AS completed_revenue
FROM crm_customers LEFT JOIN placed USING (customer_id)
GROUP BY ALL
