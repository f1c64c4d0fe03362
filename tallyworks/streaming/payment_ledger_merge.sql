SELECT transaction_id, customer_id, transaction_date, amount, payment_status, received_at,
       min(received_at) OVER (PARTITION BY transaction_id) AS first_received_at
FROM payments
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC) = 1
