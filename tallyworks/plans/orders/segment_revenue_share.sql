WITH segments AS (
    SELECT customer_type, count(DISTINCT customer_id) AS segment_customers,
           count(*) AS transaction_count, sum(round(order_amount * 100)) AS cents
    FROM customer_orders JOIN crm_customers USING (customer_id)
    WHERE order_date >= DATE '2024-01-01' AND order_status = 'completed' AND order_amount > 0
    GROUP BY customer_type
)
SELECT customer_type, segment_customers, transaction_count,
       cents / 100 AS segment_revenue,
       round(cents / transaction_count) / 100 AS avg_order_value,
       round(10000 * cents / (SELECT sum(cents) FROM segments)) / 100 AS pct_share_of_total
FROM segments
WHERE cents > 100000
