WITH aged AS (
    SELECT *, epoch(max(transaction_date) OVER () - transaction_date) / 86400 AS age FROM payments
), paid AS (
    SELECT * FROM aged WHERE payment_status = 'Success' AND customer_id IS NOT NULL
)
SELECT customer_id FROM paid WHERE age <= 30
INTERSECT
SELECT customer_id FROM paid WHERE age > 30 AND age <= 60
