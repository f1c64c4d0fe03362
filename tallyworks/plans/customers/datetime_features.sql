WITH clocked AS (
    SELECT *, epoch_us(max(transaction_date) OVER () + INTERVAL 1 DAY) AS now,
           CASE WHEN customer_id IS NOT NULL
                THEN max(transaction_date) OVER (PARTITION BY customer_id) END AS last_seen
    FROM payments
)
SELECT transaction_id, customer_id, transaction_date,
       dayname(transaction_date) AS day_of_week,
       (isodow(transaction_date) - 1)::INT AS dow_numeric,
       hour(transaction_date)::INT AS hour,
       week(transaction_date)::INT AS week_num,
       ((now - epoch_us(transaction_date)) // 86400000000)::INT AS days_since_transaction,
       ((now - epoch_us(last_seen)) // 86400000000)::INT AS days_since_last_purchase,
       days_since_last_purchase > 14 AS inactive
FROM clocked
