WITH placed AS (
    SELECT *, max(order_date) OVER () + 1 AS today FROM customer_orders
), buyers AS (
    SELECT customer_id, today - coalesce(max(order_date), signup_date) AS idle,
           if(idle < 1, 1, idle)::INT AS recency_days, count(*) AS frequency,
           coalesce(sum(order_amount::DECIMAL(18, 2)), 0)::DOUBLE AS monetary,
           greatest(count(*) OVER () - 1, 1) AS steps
    FROM crm_customers JOIN placed USING (customer_id)
    GROUP BY customer_id, signup_date, today
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY recency_days NULLS LAST, customer_id) - 1 AS r,
           row_number() OVER (ORDER BY frequency, customer_id) - 1 AS f,
           row_number() OVER (ORDER BY monetary, customer_id) - 1 AS m
    FROM buyers
)
SELECT customer_id, recency_days, frequency, monetary,
       6 - greatest(1, ceil(5 * r / steps))::INT AS recency_score,
       greatest(1, ceil(5 * f / steps))::INT AS frequency_score,
       greatest(1, ceil(5 * m / steps))::INT AS monetary_score,
       recency_score + frequency_score + monetary_score AS rfm_score
FROM ranked
