WITH dated AS (
    SELECT *, transaction_date::DATE AS day, hour(transaction_date) AS hour,
           if(payment_status = 'Success', 1, 0) AS paid
    FROM payments WHERE transaction_date IS NOT NULL
), bad_day AS (
    SELECT day FROM (SELECT day, avg(paid) AS rate FROM dated GROUP BY day)
    ORDER BY if(rate + 1e-12 < avg(rate) OVER () - stddev_samp(rate) OVER (), -1, rate), day LIMIT 1
), bad_hour AS (
    SELECT day, hour
    FROM dated JOIN bad_day USING (day) GROUP BY day, hour ORDER BY avg(paid), hour LIMIT 1
)
SELECT error_message, count(*) AS failures, count(*) / sum(count(*)) OVER () AS share
FROM dated JOIN bad_hour USING (day, hour)
WHERE payment_status = 'Failed'
GROUP BY error_message
QUALIFY error_message IS NOT NULL
