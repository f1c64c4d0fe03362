SELECT order_id, order_date, order_amount, customer_id, customer_name, country, customer_type
FROM customer_orders JOIN crm_customers USING (customer_id)
WHERE year(order_date) = 2024
