WITH aged AS (
    SELECT back, customer_id, amount::DECIMAL(18, 2) AS amount,
           (payment_status = 'Success') IS TRUE AS paid,
           epoch(max(transaction_date) OVER () - transaction_date) / 86400 - back AS age
    FROM payments, (VALUES (0), (30)) shifts(back)
), customers AS (
    SELECT back, bool_or(age BETWEEN 0 AND 30) AS active, bool_or(age > 30 AND age <= 60) AS earlier
    FROM aged WHERE paid AND customer_id IS NOT NULL GROUP BY back, customer_id
), recent AS (
    SELECT * FROM aged WHERE age >= 0 AND age < 30
), measured(metric, back, value) AS (
    SELECT 'Revenue', back, sum(amount)::DOUBLE FROM recent WHERE paid GROUP BY back
    UNION ALL SELECT 'Avg Order Value', back, avg(amount) FROM recent WHERE paid GROUP BY back
    UNION ALL
    SELECT 'Satisfaction', back, round_even(500 * count(*) FILTER (paid) / count(*), 0) / 100
    FROM recent GROUP BY back
    UNION ALL SELECT 'Active Users', back, count(*) FROM customers WHERE active GROUP BY back
    UNION ALL
    SELECT 'Churn Rate', back, 100 * avg((NOT active)::INT)
    FROM customers WHERE earlier GROUP BY back
    UNION ALL
    SELECT unnest(['Revenue', 'Avg Order Value', 'Satisfaction', 'Active Users', 'Churn Rate']),
           0, 0
)
SELECT metric,
       coalesce(sum(value) FILTER (back = 0), 0) AS current_value,
       coalesce(sum(value) FILTER (back = 30), 0) AS prior_value,
       if(prior_value = 0, 0,
          round_even(round(1000 * (current_value - prior_value) / abs(prior_value), 8), 0) / 10)
           AS change_pct,
       CASE WHEN change_pct > 2 THEN 'up' WHEN change_pct < -2 THEN 'down' ELSE 'flat' END AS trend,
       CASE WHEN trend = 'flat' THEN 'neutral'
            WHEN trend = if(metric = 'Churn Rate', 'down', 'up') THEN 'good'
            ELSE 'bad' END AS assessment
FROM measured
GROUP BY metric
