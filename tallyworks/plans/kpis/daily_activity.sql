WITH calendar AS (
    SELECT max(transaction_date)::DATE - unnest(range(30))::INT AS day FROM payments
)
SELECT day,
       coalesce(sum(amount::DECIMAL(18, 2)), 0)::DOUBLE AS revenue,
       count(DISTINCT customer_id) AS active_customers
FROM calendar LEFT JOIN payments ON transaction_date::DATE = day AND payment_status = 'Success'
WHERE day IS NOT NULL
GROUP BY day
