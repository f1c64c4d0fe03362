SELECT date_trunc('month', transaction_date)::DATE AS month, crm.customer_type,
       count(DISTINCT transaction_id) AS order_count,
       sum(amount::DECIMAL(18, 2))::DOUBLE AS monthly_revenue,
       round(sum(round(amount * 100)) / count(amount)) / 100 AS avg_order_value,
       count(DISTINCT customer_id) AS unique_customers,
       round(sum(round(amount * 100)) / unique_customers) / 100 AS revenue_per_customer,
       (crm.customer_type IS NOT NULL AND monthly_revenue > 0) IS TRUE AS valid
FROM payments JOIN crm_customers crm USING (customer_id)
WHERE transaction_date >= (
    SELECT date_trunc('month', max(transaction_date)) - INTERVAL 12 MONTH FROM payments)
GROUP BY 1, 2
