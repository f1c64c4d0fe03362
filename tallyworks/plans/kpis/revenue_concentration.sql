WITH customers AS (
    SELECT customer_id, coalesce(sum(amount::DECIMAL(18, 2)), 0) AS value
    FROM payments WHERE payment_status = 'Success' AND customer_id IS NOT NULL GROUP BY 1
), ranked AS (
    SELECT value,
           1 + 10 * (row_number() OVER (ORDER BY value DESC, customer_id) - 1) // count(*) OVER ()
               AS tenth,
           nullif(sum(value) OVER (), 0)::DOUBLE AS total
    FROM customers
)
SELECT tenth::INT AS decile, count(*) AS customers, sum(value)::DOUBLE AS revenue,
       min(value)::DOUBLE AS min_value, max(value)::DOUBLE AS max_value,
       100 * revenue / total AS share_pct,
       100 * sum(sum(value)) OVER (ORDER BY tenth) / total AS cumulative_pct
FROM ranked
GROUP BY tenth, total
