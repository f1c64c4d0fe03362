SELECT customer_type, industry,
       count(DISTINCT customer_id) AS customers,
       sum(order_amount::DECIMAL(18, 2))::DOUBLE AS total_revenue,
       round(sum(round(order_amount * 100)) / count(*)) / 100 AS avg_order,
       rank() OVER (ORDER BY total_revenue DESC)::INT AS revenue_rank
FROM customer_orders JOIN crm_customers USING (customer_id)
WHERE order_date >= DATE '2024-01-01' AND order_status = 'completed' AND order_amount > 0
GROUP BY customer_type, industry
ORDER BY total_revenue DESC, customer_type NULLS LAST, industry NULLS LAST
LIMIT 20
