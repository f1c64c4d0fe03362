WITH recent AS (
    SELECT * FROM customer_orders QUALIFY order_date >= max(order_date) OVER () - 30
)
SELECT customer_type AS segment,
       count(DISTINCT customer_id) AS segment_customers,
       coalesce(sum(order_amount::DECIMAL(18, 2)), 0)::DOUBLE AS segment_revenue,
       segment_revenue / segment_customers AS segment_avg_revenue
FROM crm_customers LEFT JOIN recent USING (customer_id)
WHERE deleted_at IS NULL
GROUP BY customer_type
