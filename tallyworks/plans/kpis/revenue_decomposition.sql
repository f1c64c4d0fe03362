WITH paid AS (
    SELECT customer_type, product, coalesce(amount, 0)::DECIMAL(18, 2) AS amount
    FROM payments WHERE payment_status = 'Success'
), total AS (
    SELECT coalesce(sum(amount), 0)::DOUBLE AS whole FROM paid
), segments AS (
    SELECT customer_type, sum(amount)::DOUBLE AS part
    FROM paid WHERE customer_type IS NOT NULL GROUP BY 1
)
SELECT 1 AS level, NULL AS customer_type, NULL AS product, whole AS revenue, NULL AS pct_of_parent
FROM total
UNION ALL
SELECT 2, customer_type, NULL, part, 100 * part / nullif(whole, 0) FROM segments, total
UNION ALL
SELECT 3, customer_type, product, sum(amount)::DOUBLE, 100 * sum(amount)::DOUBLE / nullif(part, 0)
FROM paid JOIN segments USING (customer_type)
WHERE product IS NOT NULL
GROUP BY customer_type, product, part
