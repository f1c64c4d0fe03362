WITH chosen AS (
    SELECT *, 12 - list_count([UNPACK(COLUMNS(*)::VARCHAR)]) AS gaps,
           epoch(max(transaction_date) OVER () - transaction_date) / 86400 AS age
    FROM payments
    WHERE transaction_date::DATE BETWEEN DATE '2024-10-01' AND DATE '2025-02-28'
      AND customer_type IN ('SMB', 'Startup')
      AND coalesce(amount, 0) BETWEEN 0 AND 5000
), earlier AS (
    SELECT min(age) > 30 AS churned
    FROM chosen WHERE payment_status = 'Success' AND customer_id IS NOT NULL
    GROUP BY customer_id HAVING bool_or(age > 30 AND age <= 60)
), figures AS (
    SELECT coalesce(fsum(amount), 0) AS total_revenue,
           coalesce(avg(coalesce(amount, 0)), 0) AS avg_order_value,
           count(*)::DOUBLE AS records,
           count(DISTINCT customer_id)::DOUBLE AS customers,
           coalesce(100 * avg(gaps) / 12, 0) AS null_percentage,
           100 - null_percentage AS quality_score,
           (SELECT coalesce(100 * avg(churned::INT), 0) FROM earlier) AS churn_rate
    FROM chosen
)
SELECT metric, value,
       CASE WHEN metric = 'churn_rate' AND round(value, 10) > 7 THEN 'critical'
            WHEN metric = 'avg_order_value' AND round(value, 10) < 30 THEN 'warning'
            WHEN metric = 'null_percentage' AND round(value, 10) > 5 THEN 'warning' END AS alert
FROM (UNPIVOT figures ON COLUMNS(*) INTO NAME metric VALUE value)
