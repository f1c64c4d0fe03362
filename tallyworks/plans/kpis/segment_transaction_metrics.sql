SELECT crm.customer_type,
       count(DISTINCT transaction_id) AS transaction_count,
       avg(amount) AS avg_transaction_value,
       sum(amount::DECIMAL(18, 2))::DOUBLE AS total_revenue
FROM payments JOIN crm_customers crm USING (customer_id)
WHERE transaction_date >= DATE '2024-01-01'
GROUP BY ALL
