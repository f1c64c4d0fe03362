SELECT transaction_date::DATE AS day,
       sum(coalesce(amount, 0)::DECIMAL(18, 2))::DOUBLE AS revenue,
       count(DISTINCT customer_id) AS active_customers
FROM payments
WHERE day BETWEEN DATE '2024-10-01' AND DATE '2025-02-28'
  AND customer_type IN ('SMB', 'Startup')
  AND coalesce(amount, 0) BETWEEN 0 AND 5000
GROUP BY day
