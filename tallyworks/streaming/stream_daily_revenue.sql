SELECT transaction_date::DATE AS day, product, count(*) AS messages,
       count(*) FILTER (payment_status = 'Success') AS successes,
       coalesce(sum(amount::DECIMAL(18, 2)) FILTER (payment_status = 'Success'), 0)::DOUBLE
           AS revenue,
       successes / messages AS success_rate
FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM payments)
WHERE transaction_date IS NOT NULL
GROUP BY 1, 2
