SELECT transaction_id, received_at, customer_id, amount, payment_status, copies,
       sum(copies) OVER (PARTITION BY transaction_id)::BIGINT AS key_rows
FROM (SELECT *, count(*) AS copies FROM payments GROUP BY ALL)
QUALIFY key_rows > 1
