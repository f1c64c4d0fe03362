SELECT customer_id, order_id, order_amount,
       CASE WHEN c.customer_id IS NULL THEN 'orphan_order'
            WHEN order_id IS NULL THEN 'customer_without_orders'
            ELSE 'matched' END AS kind
FROM crm_customers c FULL JOIN customer_orders USING (customer_id)
