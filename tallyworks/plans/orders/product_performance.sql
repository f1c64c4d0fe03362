SELECT product_id, product_name, category,
       count(DISTINCT order_id) AS total_orders,
       sum(quantity)::BIGINT AS units_sold,
       coalesce(sum(quantity * line.unit_price::DECIMAL(18, 2)), 0)::DOUBLE AS total_revenue,
       coalesce(avg(line.unit_price), 0) AS avg_unit_price,
       max(order_date) AS last_sold_date
FROM order_items line JOIN customer_orders USING (order_id) JOIN products USING (product_id)
WHERE quantity > 0
GROUP BY ALL
