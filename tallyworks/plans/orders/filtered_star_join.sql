SELECT item_id, order_id, order_date,
       (quantity * line.unit_price::DECIMAL(18, 2))::DOUBLE AS amount, customer_name, product_name
FROM order_items line
JOIN customer_orders USING (order_id)
JOIN crm_customers USING (customer_id)
JOIN products USING (product_id)
WHERE amount > 100 AND order_date >= DATE '2024-01-01' AND country = 'USA'
