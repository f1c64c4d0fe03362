WITH weekly AS (
    SELECT *, date_trunc('week', transaction_date)::DATE + 6 AS week_end
    FROM payments WHERE transaction_date IS NOT NULL
), best AS (
    SELECT week_end, customer_type AS leader
    FROM weekly WHERE customer_type IS NOT NULL
    GROUP BY week_end, customer_type
    QUALIFY row_number() OVER (
        PARTITION BY week_end
        ORDER BY coalesce(sum(amount::DECIMAL(18, 2)), 0) DESC, customer_type) = 1
)
SELECT week_end, count(*) AS records,
       coalesce(sum(amount::DECIMAL(18, 2)), 0)::DOUBLE AS total_revenue,
       coalesce(avg(amount), 0) AS avg_order,
       count(DISTINCT customer_id) AS active_customers,
       coalesce(any_value(leader), 'N/A') AS top_segment
FROM weekly LEFT JOIN best USING (week_end)
GROUP BY week_end
