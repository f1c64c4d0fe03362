WITH latest AS (
    SELECT *, payment_status = 'Success' AS paid
    FROM payments
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC) = 1
)
SELECT transaction_date::DATE AS aggregation_date, customer_type, count(*) AS row_count,
       count(*) FILTER (paid) AS successes,
       coalesce(sum(amount::DECIMAL(18, 2)) FILTER (paid), 0)::DECIMAL(18, 2) AS revenue
FROM latest
WHERE transaction_date IS NOT NULL
GROUP BY ALL
