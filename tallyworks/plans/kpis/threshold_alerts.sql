WITH aged AS (
    SELECT *, 12 - list_count([UNPACK(COLUMNS(*)::VARCHAR)]) AS gaps,
           epoch(max(transaction_date) OVER () - transaction_date) / 86400 AS age
    FROM payments
), earlier AS (
    SELECT min(age) > 30 AS churned
    FROM aged WHERE payment_status = 'Success' AND customer_id IS NOT NULL
    GROUP BY customer_id HAVING bool_or(age > 30 AND age <= 60)
), rules(metric, value, direction, threshold, severity) AS (
    SELECT 'churn_rate', 100 * avg(churned::INT), 'above', 7::DOUBLE, 'critical' FROM earlier
    UNION ALL
    SELECT 'avg_order_value', coalesce(avg(coalesce(amount, 0)), 0), 'below', 30, 'warning'
    FROM aged
    UNION ALL SELECT 'null_percentage', 100 * avg(gaps) / 12, 'above', 5, 'warning' FROM aged
)
SELECT *,
       printf('%s is %.2f, %s %.1f', metric, round(value + 1e-9, 2), direction, threshold)
           AS message
FROM rules
WHERE if(direction = 'above', value > threshold, value < threshold)
