WITH recent AS (
    SELECT *, max(order_date) OVER () - order_date AS days_ago
    FROM customer_orders
    QUALIFY days_ago <= 30
)
SELECT customer_id, customer_name, customer_type AS segment,
       count(order_id) AS order_count_30d,
       coalesce(sum(order_amount::DECIMAL(18, 2)), 0)::DOUBLE AS revenue_30d,
       max(order_date) AS last_order_date,
       min(days_ago)::INT AS days_since_order
FROM crm_customers LEFT JOIN recent USING (customer_id)
WHERE deleted_at IS NULL
GROUP BY ALL
