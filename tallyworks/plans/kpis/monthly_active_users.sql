SELECT date_trunc('month', transaction_date)::DATE AS month,
       count(DISTINCT customer_id) AS active_users,
       count(DISTINCT customer_id) FILTER (customer_type = 'Enterprise') AS enterprise_users,
       count(DISTINCT customer_id) FILTER (customer_type = 'SMB') AS smb_users
FROM payments
WHERE transaction_date >= (
    SELECT date_trunc('month', max(transaction_date)) - INTERVAL 12 MONTH FROM payments)
GROUP BY ALL
