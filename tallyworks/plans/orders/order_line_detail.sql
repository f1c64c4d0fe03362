SELECT customer_id, order_id, order_date, item_id, product_id, product_name, quantity,
       line.unit_price, (quantity * line.unit_price::DECIMAL(18, 2))::DOUBLE AS line_total
FROM crm_customers
LEFT JOIN customer_orders USING (customer_id)
LEFT JOIN order_items line USING (order_id)
LEFT JOIN products USING (product_id)
WHERE customer_type = 'Enterprise'
