WITH aged AS (
    SELECT *, epoch(max(transaction_date) OVER () - transaction_date) / 86400 AS age FROM payments
), paid AS (
    SELECT * FROM aged WHERE payment_status = 'Success'
), customers AS (
    SELECT bool_or(age <= 30) AS active, bool_or(age > 30 AND age <= 60) AS earlier,
           max(age) <= 30 AS fresh
    FROM paid WHERE customer_id IS NOT NULL GROUP BY customer_id
), kpis(kpi_name, value, low, high) AS (
    SELECT 'mau', count(*) FILTER (active)::DOUBLE, 5000, 6000 FROM customers
    UNION ALL
    SELECT 'revenue_per_customer', fsum(amount) / nullif(count(DISTINCT customer_id), 0), 90, 110
    FROM paid
    UNION ALL SELECT 'churn_rate', avg((NOT active)::INT), 0, 0.05 FROM customers WHERE earlier
    UNION ALL
    SELECT 'payment_success_rate', coalesce(avg(if(payment_status = 'Success', 1, 0)), 1), 0.95, 1
    FROM payments
    UNION ALL
    SELECT 'customer_acquisition_cost', 120000 / nullif(count(*), 0), 0, 50
    FROM customers WHERE fresh
)
SELECT kpi_name, coalesce(value, 0) AS actual_value, low::DOUBLE AS target_min,
       high::DOUBLE AS target_max,
       if(actual_value BETWEEN target_min AND target_max, 'PASS', 'ALERT') AS status
FROM kpis
