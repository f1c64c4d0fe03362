SELECT 'left' AS side, count(DISTINCT customer_id) AS distinct_keys, count(*) AS total_rows
FROM crm_customers
UNION ALL
SELECT 'right', count(DISTINCT customer_id), count(*) FROM customer_orders
UNION ALL
SELECT 'left_join', count(DISTINCT customer_id), count(*)
FROM crm_customers LEFT JOIN customer_orders USING (customer_id)
