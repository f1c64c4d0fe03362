WITH dated AS (
    SELECT *, transaction_date::DATE AS day, hour(transaction_date)::INT AS hour,
           if(payment_status = 'Success', 1, 0) AS paid
    FROM payments WHERE transaction_date IS NOT NULL
), bad_day AS (
    SELECT day FROM (SELECT day, avg(paid) AS rate FROM dated GROUP BY day)
    ORDER BY if(rate + 1e-12 < avg(rate) OVER () - stddev_samp(rate) OVER (), -1, rate), day LIMIT 1
), bad_hour AS (
    SELECT day, hour
    FROM dated JOIN bad_day USING (day) GROUP BY day, hour ORDER BY avg(paid), hour LIMIT 1
), worst AS (
    SELECT payment_method AS affected_method
    FROM dated JOIN bad_hour USING (day, hour) WHERE payment_method IS NOT NULL
    GROUP BY 1 ORDER BY avg(paid), 1 LIMIT 1
)
SELECT day AS problem_day, hour, affected_method, count(*) AS attempts,
       100 * avg(paid) AS overall_pct,
       100 * avg(paid) FILTER (payment_method = affected_method) AS affected_pct,
       100 * avg(paid) FILTER ((payment_method = affected_method) IS NOT TRUE) AS other_pct
FROM dated JOIN bad_day USING (day) LEFT JOIN worst ON true
GROUP BY ALL
