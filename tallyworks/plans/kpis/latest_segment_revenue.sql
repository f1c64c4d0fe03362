WITH latest AS (
    SELECT customer_id, customer_type AS latest_type
    FROM payments WHERE customer_type IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY transaction_date DESC NULLS LAST, received_at DESC, transaction_id DESC) = 1
)
SELECT coalesce(latest_type, 'UNKNOWN') AS current_segment,
       coalesce(customer_type, 'UNKNOWN') AS booked_segment,
       count(DISTINCT customer_id) AS customers,
       count(*) AS transactions,
       coalesce(sum(amount::DECIMAL(18, 2)), 0)::DOUBLE AS revenue
FROM payments LEFT JOIN latest USING (customer_id)
WHERE payment_status = 'Success' AND customer_id IS NOT NULL
GROUP BY ALL
