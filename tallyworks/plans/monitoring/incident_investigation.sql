WITH dated AS (
    SELECT *, transaction_date::DATE AS day, hour(transaction_date)::INT AS hour,
           if(payment_status = 'Success', 1, 0) AS paid
    FROM payments WHERE transaction_date IS NOT NULL
), bad_day AS (
    SELECT day FROM (SELECT day, avg(paid) AS rate FROM dated GROUP BY day)
    ORDER BY if(rate + 1e-12 < avg(rate) OVER () - stddev_samp(rate) OVER (), -1, rate), day LIMIT 1
), hours AS (
    SELECT day, hour, count(*) AS attempts, avg(paid) AS rate
    FROM dated JOIN bad_day USING (day) GROUP BY day, hour
), bad_hour AS (
    SELECT * FROM hours ORDER BY rate, hour LIMIT 1
), inside AS (
    SELECT * FROM dated SEMI JOIN bad_hour USING (day, hour)
), affected AS (
    SELECT name, value
    FROM (UNPIVOT inside ON payment_method, customer_type, region, device_type)
    GROUP BY name, value HAVING avg(paid) < 0.5
    ORDER BY avg(paid),
             list_position(['payment_method', 'customer_type', 'region', 'device_type'], name),
             value
    LIMIT 1
), errors AS (
    SELECT error_message, count(*) / sum(count(*)) OVER () AS share
    FROM inside WHERE payment_status = 'Failed' GROUP BY error_message
    QUALIFY error_message IS NOT NULL
    ORDER BY share DESC, error_message LIMIT 1
)
SELECT day AS problem_day, hour AS problem_hour, attempts, rate AS success_rate,
       (SELECT rate FROM hours WHERE hour = bad_hour.hour - 1) AS rate_before,
       (SELECT rate FROM hours WHERE hour = bad_hour.hour + 1) AS rate_after,
       name AS affected_dimension, value AS affected_value,
       error_message AS top_error, share AS top_error_share
FROM bad_hour LEFT JOIN affected ON true LEFT JOIN errors ON true
