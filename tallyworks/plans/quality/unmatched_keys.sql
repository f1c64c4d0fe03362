SELECT 'orphan_order' AS kind, customer_id, order_id, order_date AS record_date, order_amount,
       100 * count(*) OVER () / (SELECT count(*) FROM customer_orders) AS unmatched_pct
FROM customer_orders ANTI JOIN crm_customers USING (customer_id)
UNION ALL
SELECT 'customer_without_orders', customer_id, NULL, signup_date, NULL,
       100 * count(*) OVER () / (SELECT count(*) FROM crm_customers)
FROM crm_customers ANTI JOIN customer_orders USING (customer_id)
