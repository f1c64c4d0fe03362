WITH dated AS (
    SELECT *, transaction_date::DATE AS day, hour(transaction_date) AS hour,
           if(payment_status = 'Success', 1, 0) AS paid
    FROM payments WHERE transaction_date IS NOT NULL
), bad_day AS (
    SELECT day FROM (SELECT day, avg(paid) AS rate FROM dated GROUP BY day)
    ORDER BY if(rate + 1e-12 < avg(rate) OVER () - stddev_samp(rate) OVER (), -1, rate), day LIMIT 1
), bad_hour AS (
    SELECT day, hour, true AS inside
    FROM dated JOIN bad_day USING (day) GROUP BY day, hour ORDER BY avg(paid), hour LIMIT 1
)
SELECT name AS dimension, value,
       count(inside) AS incident_attempts,
       count(*) - count(inside) AS other_attempts,
       count(*) AS total_attempts,
       avg(paid) FILTER (inside) AS incident_rate,
       (incident_rate < 0.5) IS TRUE AS affected
FROM (UNPIVOT dated ON payment_method, customer_type, region, device_type)
LEFT JOIN bad_hour USING (day, hour)
GROUP BY name, ROLLUP (value)
