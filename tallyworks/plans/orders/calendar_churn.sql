WITH aged AS (
    SELECT *, date_diff('month', date_trunc('month', order_date), max(order_date) OVER ()) AS age
    FROM customer_orders
)
SELECT customer_id FROM aged WHERE age = 1 AND order_amount > 0 AND customer_id IS NOT NULL
EXCEPT
SELECT customer_id FROM aged WHERE age = 0
