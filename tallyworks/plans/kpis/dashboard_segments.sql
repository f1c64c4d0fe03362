SELECT customer_type, fsum(coalesce(amount, 0)) AS revenue, count(*) AS orders,
       avg(coalesce(amount, 0)) AS avg_amount
FROM payments
WHERE transaction_date::DATE BETWEEN DATE '2024-10-01' AND DATE '2025-02-28'
  AND customer_type IN ('SMB', 'Startup')
  AND coalesce(amount, 0) BETWEEN 0 AND 5000
GROUP BY customer_type
