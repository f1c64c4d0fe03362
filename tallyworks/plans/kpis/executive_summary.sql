WITH best AS (
    SELECT customer_type FROM payments WHERE customer_type IS NOT NULL
    GROUP BY 1 ORDER BY coalesce(sum(amount::DECIMAL(18, 2)), 0) DESC, 1 LIMIT 1
)
SELECT count(*) AS records,
       coalesce(sum(amount::DECIMAL(18, 2)), 0)::DOUBLE AS total_revenue,
       coalesce(avg(amount), 0) AS avg_order,
       count(DISTINCT customer_id) AS active_customers,
       coalesce((FROM best), 'N/A') AS top_segment
FROM payments
