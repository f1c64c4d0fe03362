WITH recent AS (
    SELECT amount::DECIMAL(18, 2) AS amount, payment_status = 'Success' AS paid
    FROM payments
    QUALIFY transaction_date > max(transaction_date) OVER () - INTERVAL 7 DAY
)
SELECT coalesce(sum(amount) FILTER (paid), 0)::DOUBLE AS revenue,
       coalesce(avg(amount) FILTER (paid), 0) AS avg_order_value,
       round_even(500 * count(*) FILTER (paid) / greatest(count(*), 1), 0) / 100 AS satisfaction
FROM recent
