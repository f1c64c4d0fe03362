SELECT customer_id, customer_name, signup_date, order_id, order_date, order_amount
FROM crm_customers LEFT JOIN customer_orders USING (customer_id)
