WITH marked AS (
    SELECT customer_id, transaction_date, amount,
           transaction_date - INTERVAL 360 HOUR >= lag(transaction_date) OVER (
               PARTITION BY customer_id ORDER BY transaction_date) AS after_break
    FROM payments
    WHERE payment_status = 'Success' AND customer_id IS NOT NULL AND transaction_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (
                  PARTITION BY customer_id ORDER BY transaction_date) AS spell
    FROM marked
)
SELECT customer_id, min(transaction_date) AS spell_start, max(transaction_date) AS spell_end,
       count(*) AS transactions, coalesce(sum(amount::DECIMAL(18, 2)), 0)::DOUBLE AS revenue
FROM numbered
GROUP BY customer_id, spell
