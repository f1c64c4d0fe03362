SELECT time_bucket(INTERVAL 2 MINUTE, transaction_date) AS window_start, payment_method,
       count(*) AS attempts, count(*) FILTER (payment_status = 'Failed') AS failures,
       failures / attempts AS failure_rate
FROM payments
WHERE transaction_date IS NOT NULL AND payment_method IS NOT NULL
GROUP BY 1, 2
HAVING 20 * failures > attempts
