SELECT row_no, customer_id, transaction_date, email, amount,
       count(*) OVER (PARTITION BY customer_id, transaction_date) AS key_rows
FROM intake_records
QUALIFY key_rows > 1
