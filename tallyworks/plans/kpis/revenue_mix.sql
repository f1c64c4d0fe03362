WITH recent AS (
    SELECT * FROM payments
    QUALIFY transaction_date > max(transaction_date) OVER () - INTERVAL 30 DAY
), totals AS (
    SELECT dimension, value, count(*) AS orders, coalesce(sum(amount::DECIMAL(18, 2)), 0) AS paid
    FROM (UNPIVOT recent ON customer_type, product INTO NAME dimension VALUE value)
    WHERE payment_status = 'Success'
    GROUP BY ALL
)
SELECT dimension, value, orders, paid::DOUBLE AS revenue,
       100 * revenue / nullif(sum(paid) OVER (PARTITION BY dimension), 0) AS share_pct
FROM totals
